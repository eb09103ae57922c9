"""Every operator on odd rows, on an empty table, and beside extra columns with the names it uses itself."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailhouse.llm import (
    fingerprints,
    infilling,
    mixing,
    near_duplicates,
    packing,
    perplexity,
    personal_data,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
)

CLASHING = ["component_id", "kept", "size", "shard", "slot", "spans", "strict", "vector", "slice", "draw", "target",
            "rank", "length", "piece", "perplexity", "quality", "node", "label", "_copy"]


def operators(labels):
    folder = os.environ["TOKENIZER_DIR"]
    return {
        "quality": lambda docs: quality_rules.quality_report(docs, quality_rules.fit(docs, labels)),
        "near_duplicates": near_duplicates.near_duplicates,
        "packing": lambda docs: packing.pack_documents(docs, f"{folder}/byte_bpe_50k.json").where("piece = 0"),
        "tokens": lambda docs: token_counts.token_counts(docs, f"{folder}/piece_bpe_32k.model"),
        "sharding": sharding.shard_documents,
        "personal_data": personal_data.personal_data_report,
        "fingerprints": fingerprints.fingerprint_edits,
        "mixing": mixing.mix_report,
        "perplexity": lambda docs: perplexity.classify(docs, labels),
        "toxicity": lambda docs: toxicity.toxicity_report(docs, labels),
        "infilling": infilling.infilling_report,
    }


NAMES = ["quality", "near_duplicates", "packing", "tokens", "sharding", "personal_data", "fingerprints", "mixing",
         "perplexity", "toxicity", "infilling"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_per_document_whatever_it_holds(odd_docs, odd_rows, labels, name):
    apply = operators(labels)[name]
    plain = apply(odd_docs).collect()
    assert Counter(row.doc_id for row in plain) == Counter(row[0] for row in odd_rows)
    crowded = odd_docs.withColumns({c: F.lit("taken") for c in CLASHING})
    with_extra = apply(crowded).collect()
    if name in ("quality", "perplexity"):  # sums of floats depend on the order of rows
        assert [r.doc_id for r in sorted(with_extra)] == [r.doc_id for r in sorted(plain)]
    elif name != "packing":
        assert Counter(map(str, with_extra)) == Counter(map(str, plain))


@pytest.mark.parametrize("name", NAMES)
def test_an_empty_table_gives_an_empty_result(no_docs, labels, name):
    assert operators(labels)[name](no_docs).collect() == []


@pytest.mark.parametrize("change", [near_duplicates.drop_near_duplicates, personal_data.redact_documents,
                                    mixing.mix_documents])
def test_changes_keep_the_columns(odd_docs, no_docs, change):
    crowded = odd_docs.withColumns({c: F.lit("taken") for c in CLASHING})
    assert change(crowded).columns == crowded.columns
    assert change(crowded).count() > 0
    assert change(no_docs).collect() == []
