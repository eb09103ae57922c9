"""CSV text held in a column: split into records, validate and type them.

Landed files keep their text in one cell.  Splitting honours quoting, so
it cannot be done with ``split`` on line breaks: a quoted field may hold
commas, doubled quotes and line breaks.  Splitting is the one step that
runs in Python, one Arrow batch of files at a time inside ``mapInPandas``;
everything after it (validation, typing, staging) is built-in Spark.

Rules: fields are comma-separated; a field opening with a double quote
runs to the matching closing quote, a doubled quote inside it is one
quote; outside quotes LF or CR LF ends a record; a final line break starts
no record; a blank line is a record with zero fields.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.functions import ts_literal
from retailhouse.operators.merge import assign_ids


LONE_RETURN = re.compile(r"\r(?!\n)")


def split_records(text: str | None) -> list[list[str]]:
    """Split CSV text into records of field texts (quotes removed).

    The standard reader ends a record at a CR without LF, which is content
    here, so texts with one are split character by character.
    """
    if not text:
        return []
    if LONE_RETURN.search(text):
        return split_characters(text)
    csv.field_size_limit(sys.maxsize)
    return list(csv.reader(io.StringIO(text, newline="")))


def split_characters(text: str) -> list[list[str]]:
    """Split CSV text by the same rules, whatever its line ends."""
    records: list[list[str]] = []
    fields: list[str] = []
    buf: list[str] = []
    touched = False      # the current field has content or quotes
    in_quotes = False
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(ch)
            i += 1
            continue
        if ch == '"' and not buf and not touched:
            in_quotes = True
            touched = True
        elif ch == ",":
            fields.append("".join(buf))
            buf, touched = [], False
        elif ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            if fields or buf or touched:
                fields.append("".join(buf))
            records.append(fields)
            fields, buf, touched = [], [], False
            if ch == "\r":
                i += 1
        else:
            buf.append(ch)
            touched = True
        i += 1
    if fields or buf or touched or in_quotes:
        fields.append("".join(buf))
        records.append(fields)
    return records


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, positions, out = [], [], []
        for file_id, text in zip(pdf["id"], pdf["data"]):
            for pos, rec in enumerate(split_records(text)[1:]):
                ids.append(file_id)
                positions.append(pos)
                out.append(rec)
        yield pd.DataFrame({"id": pd.Series(ids, dtype="int64"), "pos": pd.Series(positions, dtype="int32"),
                            "fields": pd.Series(out, dtype="object")})


def split_csv_records(files: DataFrame) -> DataFrame:
    """Every record after the header of every file: (id, pos, fields).

    ``files`` has ``id`` and ``data``.  Ragged records and blank lines stay;
    empty and header-only files give no rows.
    """
    return files.select("id", "data").mapInPandas(_split_batches, "id bigint, pos int, fields array<string>")


# A record is a sale when it has 5 or 6 fields with these shapes.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\z"


def typed_sale_columns() -> dict[str, F.Column]:
    """Typed columns of a sale record, NULL where a field does not parse."""
    f = F.col("fields")
    n = F.size(f)
    first = F.get(f, 0)
    sale_date = (F.when(first.rlike(ISO_DATE), F.try_to_timestamp(first, F.lit("yyyy-MM-dd")))
                 .when(first.rlike(DOTTED_DATE), F.try_to_timestamp(first, F.lit("dd.MM.yyyy")))).cast("date")
    qty_text = F.get(f, 3)
    qty = F.when(qty_text.rlike(INTEGER), qty_text.try_cast("int"))
    price_text = F.get(f, 4)
    exact = F.when(price_text.rlike(DECIMAL),
                   F.regexp_extract(F.regexp_replace(price_text, ",", "."), r"^[+-]?[0-9]*\.?[0-9]{0,3}", 0)
                   .try_cast("decimal(38,3)"))  # later decimals never change how the second one rounds
    price = F.when(F.abs(F.round(exact, 2)) < F.lit(10_000_000_000), F.round(exact, 2)).cast("decimal(12,2)")
    note = F.when(n == 6, F.nullif(F.get(f, 5), F.lit("")))
    return {"n": n, "sale_date": sale_date, "sku": F.get(f, 1), "store": F.get(f, 2), "qty": qty,
            "price": price, "note": note}


def validate_sale_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed sales and a quarantine of the rest.

    Valid: 5 or 6 fields; a real date as yyyy-mm-dd or dd.mm.yyyy; non-empty
    sku and store; an integer quantity in int range; a price with '.' or ','
    that fits decimal(12,2) after rounding half up.  Fields are not trimmed.
    Returns (valid rows, quarantined records).
    """
    cols = typed_sale_columns()
    typed = records.select("id", "pos", "fields", *[c.alias(k) for k, c in cols.items()])
    ok = (F.col("n").isin(5, 6) & F.col("sale_date").isNotNull() & (F.length("sku") > 0)
          & (F.length("store") > 0) & F.col("qty").isNotNull() & F.col("price").isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    valid = typed.where(ok).select("id", "pos", "sale_date", "sku", "store", "qty", "price", "note")
    quarantine = typed.where(~ok).select("id", "pos", "fields")
    return valid, quarantine


def stage_sku_rows(records: DataFrame, load_ts: dt.datetime, first_id: int, limit: int | None = 5,
                   sale_date: str = "2025-01-01", store_id: str = "store_1", price: str = "9.99") -> DataFrame:
    """Placeholder SKU rows for the first ``limit`` records of each file.

    Record i becomes ``sku_i`` with quantity 1+i and fixed date, store and
    price; the record's cells are not read.  ``limit=None`` keeps every
    record.
    """
    picked = records if limit is None else records.where(F.col("pos") < limit)
    rows = picked.select(
        F.lit(sale_date).cast("date").alias("sale_date"),
        F.concat(F.lit("sku_"), F.col("pos").cast("string")).alias("sku"),
        F.lit(store_id).alias("store_id"),
        (F.col("pos") + 1).cast("int").alias("qty"),
        F.lit(price).cast("decimal(12,2)").alias("price"),
        ts_literal(load_ts, ntz=False).alias("created_at"))
    return assign_ids(rows, "id", first_id)
