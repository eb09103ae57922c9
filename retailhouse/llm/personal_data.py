"""Personal data: spans that match strict formats, and further ones that boosted trees choose.

Strict spans (e-mail and IP addresses, card and phone numbers that pass their
checks) always count.  Looser patterns propose more, such as phone numbers
without a country code.  Trees fitted on labelled examples score those by
format and context; a threshold decides, set on examples that the trees have
not seen.  The trees become one SQL expression, so all texts are searched
inside Spark.
"""

from __future__ import annotations

from functools import cache, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.llm import boosting
from retailhouse.llm.text import text_or_empty

KINDS = ["email", "ip", "card", "phone"]
SPAN = "struct<start: int, place: int, end: int, kind: string>"

# Each pattern starts only where a run of its characters does, or right after the previous match (\G), and
# takes runs whole (++), so long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
             r"(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]++|\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![A-Za-z0-9._+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,5}){1,4}(?![A-Za-z0-9])",
}
OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
# Characters before a candidate that decide with it.
CONTEXT = 48
# A word of calling or writing, then anything but numbers, or only numbers that are listed one after the other.
CALL_WORDS = (r"(?i)(?<![a-z])(?:phone|tel|call|mobile|mobil|cell|fax|whatsapp|ring|text|sms|llam|appel|anruf|ruf|m[oó]vil|mail|"
              r"contact|kontakt|reach|write|dial)[^0-9]*+(?:[0-9][0-9 ()./+-]*+(?:[,;/\s]|or|and|oder|und|ou|et|o|y)*+)*+$")
OTHER_WORDS = (r"(?i)(?<![a-z])(?:isbn|issn|order|invoice|version|part|item|ref|page|pages|year|years|total|price|no|nr|num|id|"
               r"number|code|build|between|from|in|about|serial|account|case|grant|patent|ticket|of|over)[^0-9A-Za-z]*$")
FEATURES = {  # name -> direction in which it may move the score, 0 for either
    "is_email": 1, "digits": 0, "separators": 0, "bracket": 1, "leading_zero": 1, "three_three_four": 1, "year_first": -1,
    "thousands": -1, "number_before": -1, "call_word": 1, "other_word": -1, "money_or_unit": -1}

# Made-up sentences and numbers.  A phone number is personal data after a call or on its own, not as an order or a
# part; dates and versions never are; other numbers are not, and after a call they are left out as unclear.
CALLS = ["Call me on {} tonight", "phone: {}", "Tel. {}", "my mobile is {}", "fax {}", "You can ring {}", "WhatsApp {} por favor",
         "appelez le {}", "Anruf unter {}", "contact {} for details", "cell {}", "Tel. 555 301 2244 or {}", "Text Maria at {}",
         "reach us at {}", "Telefon: {}", "llama al {}", "her phone number is {}", "dial {} and wait", "write to {}", "Call number {}"]
ALONE = ["Anna Smith, {}", "{} (evenings)", "Questions? {}", "- {}", "Front desk {}", "Dr. Lee | {}"]
OTHERS = ["ISBN {}", "order {} has shipped", "invoice {}", "version {} is out", "pages {} of the book", "item {} in stock",
          "a total of {} euros", "price {} USD", "part {}", "build {}", "ref {}", "about {} people came", "id {}", "no. {}",
          "code {}", "over {} entries", "serial {}", "in {} and later", "account {}", "case {}", "patent {}"]
PHONES = ["(555) 201-3344", "555-201-3344", "020 7946 0018", "07700 900 123", "030 1234 5678", "555 867 5309", "612 345 678",
          "01 23 45 67 89", "030/901820", "415.555.2671", "0171 555 0199", "(212) 555 0187", "0662 123456", "(020) 7946 0321"]
DATES = ["2021-04-12", "1998-2004", "2019 2020", "2023-100-4456", "2024-118-334", "12.10.2021", "2021 11 30", "1914/1918"]
NUMBERS = ["978 3 16 148410 0", "0306 40615 2", "4455 6677", "12 500 000", "8841-2290-11", "20240 1123", "21-19 21-17",
           "100 200 300", "1234-5678-9012", "1 000 000 000", "250 000 000", "10.250.000", "31415 92653", "17 250 400"]
EMAILS = ["jane.doe [at] example [dot] org", "bob(at)example.com", "amy.li [at] mail.example.com", "sales (at) example (dot) net"]


def examples() -> list[tuple[str, int, bool]]:
    """Made-up sentences: text, whether its candidate is personal data, and whether the trees are fitted on it.

    Every third context and every third number is kept from the trees, to set the threshold on.
    """
    kinds = [(CALLS, PHONES, 1), (ALONE, PHONES, 1), (OTHERS, PHONES, 0), (CALLS + ALONE + OTHERS, DATES, 0),
             (ALONE + OTHERS, NUMBERS, 0), (CALLS + ALONE, EMAILS, 1)]
    return [(context.format(value), label, i % 3 != 2 and j % 3 != 2) for contexts, values, label in kinds
            for i, context in enumerate(contexts) for j, value in enumerate(values)]


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, as structs of start, end (in characters), before, value, after.

    The pieces between matches give the positions.  ``before`` holds the last
    characters of the text before the match, earlier matches included, and
    ``after`` the text up to the next match.
    """
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0))).alias("after"))
    parts = F.filter(parts, lambda x: x["value"].isNotNull())
    nothing = F.from_json(F.lit("[]"), "array<struct<start: int, end: int, before: string, value: string, "
                                       "after: string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        before = F.right(F.concat(state["tail"], part["before"]), F.lit(CONTEXT))
        found = F.struct(start.alias("start"), end.alias("end"), before.alias("before"),
                         part["value"].alias("value"), part["after"].alias("after"))
        tail = F.right(F.concat(state["tail"], part["before"], part["value"]), F.lit(CONTEXT))
        return F.struct(end.alias("at"), tail.alias("tail"), F.concat(state["found"], F.array(found)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), nothing.alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _passes(kind: str, found: Column) -> Column:
    """Whether a match of a strict pattern is valid."""
    value = found["value"]
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    return _digits(value).between(10, 15) if kind == "phone" else F.lit(True)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"),
                                                 x["end"].alias("end"), F.lit(kind).alias("kind")))


def _found(text: Column, pattern: str, spans: Column) -> Column:
    """The spans of one pattern; texts without the characters it needs are not searched."""
    needs = {STRICT["email"]: "@", STRICT["phone"]: r"\+[0-9]", LOOSE["email"]: r"[\[(]at[\])]"}.get(pattern, "[0-9]")
    return F.when(text.rlike(needs), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def strict_spans(text: Column) -> Column:
    """All valid strict spans by start, then kind, as structs of start, place (of the kind), end and kind."""
    found = [_found(text, pattern, _spans(F.filter(matches(text, pattern), partial(_passes, kind)), kind))
             for kind, pattern in STRICT.items()]
    return F.array_sort(F.concat(*found))


def features(kind: str, candidate: Column) -> Column:
    """What the trees see of a candidate, as an array in the order of FEATURES: its format, and the words around it."""
    value, before, after = candidate["value"], candidate["before"], candidate["after"]
    tests = [value.startswith("("), value.rlike("^[(]?0"), value.rlike(r"^[(]?[0-9]{3}[)]?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
             value.rlike(r"^(?:19|20)[0-9]{2}(?![0-9])|[./-](?:19|20)[0-9]{2}$"), value.rlike(r"^[0-9]{2,3}(?:[ .][0-9]{3})+$"),
             before.rlike(r"(?<![0-9])[0-9]{1,3}[ .,]$"), before.rlike(CALL_WORDS), before.rlike(OTHER_WORDS),
             before.rlike(r"[$€£#]\s?$") | after.rlike(r"(?i)^\s?(?:[$€£%]|euro|usd|people|km|kg|entries|rows|users)")]
    return F.array(F.lit(int(kind == "email")), _digits(value), F.length(F.regexp_replace(value, "[^ ./-]", "")),
                   *[test.cast("int") for test in tests])


def _candidates(text: Column, kind: str) -> Column:
    """The matches of a loose pattern with their features, each worked out once."""
    found = matches(text, LOOSE[kind])
    if kind == "phone":
        found = F.filter(found, lambda x: _digits(x["value"]).between(7, 13))
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                 features(kind, x).alias("features")))


@cache
def _fitted(spark: SparkSession) -> tuple[boosting.Trees, float]:
    """The trees, and the lowest score at which 19 of 20 chosen examples that they have not seen are personal data."""
    sentences = spark.createDataFrame(examples(), "text string, label int, fitted boolean")
    found = F.explode(F.concat(*[_candidates(F.col("text"), kind) for kind in LOOSE])).alias("x")
    rows = sentences.select("label", "fitted", found).select("fitted", "label", "x.features").collect()
    table = np.array(sorted((r.fitted, r.label, *r.features) for r in rows), dtype=float)
    seen, unseen = table[table[:, 0] == 1], table[table[:, 0] == 0]
    trees = boosting.fit(seen[:, 2:], seen[:, 1], trees=20, depth=3,
                         monotone={i: way for i, way in enumerate(FEATURES.values()) if way})
    scores = trees.log_odds(unseen[:, 2:])
    precise = [score for score in np.unique(scores) if unseen[scores >= score, 1].mean() >= 0.95]
    return trees, float(min(precise, default=np.inf))


def log_odds(trees: boosting.Trees, values: Column) -> Column:
    """The score of flat trees as a SQL expression."""
    def node(tree: int, i: int) -> Column:
        inner = trees.feature.shape[1]
        if i >= inner:
            return F.lit(float(trees.leaf[tree, i - inner]))
        if np.isinf(trees.threshold[tree, i]):
            return node(tree, 2 * i + 1)
        above = values[trees.feature[tree, i]] > float(trees.threshold[tree, i])
        return F.when(above, node(tree, 2 * i + 2)).otherwise(node(tree, 2 * i + 1))

    return reduce(lambda a, b: a + b, [node(t, 0) for t in range(len(trees.feature))], F.lit(trees.base))


def further_spans(text: Column, strict: Column, spark: SparkSession) -> Column:
    """Spans of the loose patterns that the trees choose and that touch no strict span."""
    trees, threshold = _fitted(spark)

    found = [_found(text, pattern, _spans(F.filter(_candidates(text, kind), lambda x: log_odds(
        trees, x["features"]) >= threshold), kind)) for kind, pattern in LOOSE.items()]
    return F.filter(F.concat(*found), lambda new: ~F.exists(
        strict, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `strict` and `spans` to documents with a text: the strict spans, and all spans, by start and kind.

    Positions count characters from 0; the end is exclusive.  A missing or
    empty text has no spans.
    """
    text = text_or_empty("text")
    docs = docs.withColumn("strict", strict_spans(text))
    return docs.withColumn("spans", F.array_sort(F.concat("strict", further_spans(text, F.col("strict"),
                                                                                  docs.sparkSession))))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the number of strict spans by kind, base_sha256 over them, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    kinds = F.transform("strict", lambda x: x["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("strict")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; spans that overlap are replaced as one."""
    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.struct(span["end"].alias("at"),
                       F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("out"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(longer)

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in their text and n_chars adjusted; a missing text stays missing."""
    columns = docs.columns
    found = find_personal_data(docs.select(F.struct(*columns).alias("doc"), F.col("text")))
    clean = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    found = found.select("doc", clean.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])
