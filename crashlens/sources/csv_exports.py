"""Tables of whole CSV files, as downloads deliver them.

Each row holds one headed CSV file as text.  Files name their columns in
their own header, in any order, and write missing values in several ways.
Records are cut and read with column functions, one file per row, so many
files are read in parallel and a bad record never stops the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# A record ends at a line break outside quotes, a field at a comma outside quotes.
# A quote that is never closed takes the rest of the file.
RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))++'
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
LEADING_COMMENTS = r"\A(?:#[^\n]*+(?:\n|\z))++"
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def split_fields(record: Column) -> Column:
    """The record's fields without their quotes."""
    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, r'^"|"$', "")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1)), unquote)


def not_a_number(text: Column) -> Column:
    return F.coalesce(~text.rlike(NUMBER), F.lit(False))


def read_exports(files: DataFrame, columns: Sequence[str], faults: Mapping[str, Column],
                 skip_comments: bool = False) -> DataFrame:
    """One row per record of all ``files`` with ``columns`` as text, and why it is rejected.

    ``files`` has ``file_id``, ``file_name`` and ``content``.  The result adds
    ``line`` (the record's place in its file, from 1), ``record`` (its text)
    and ``reason``, which is null for good records.  ``faults`` maps further
    reasons to conditions over ``columns``; the first that holds is given.  A
    file whose header lacks a column gives one row without a ``line``.  Files
    without records give none.
    """
    content = F.col("content")
    if skip_comments:
        content = F.regexp_replace(content, LEADING_COMMENTS, "")
    records = F.filter(F.transform(F.regexp_extract_all(content, F.lit(RECORD), F.lit(0)),
                                   lambda r: F.regexp_replace(r, r"\r\z", "")), lambda r: r != "")
    wanted = F.array(*map(F.lit, columns))
    opened = (files.select("file_id", "file_name", records.alias("records"))
              .withColumn("header", F.coalesce(split_fields(F.get("records", F.lit(0))), F.array().cast("array<string>")))
              .withColumn("lacks", F.array_except(wanted, "header")))
    body = F.when(F.size("lacks") == 0, F.slice("records", F.lit(2), F.greatest(F.size("records") - 1, F.lit(0))))
    lines = (opened.select("file_id", "file_name", "header", "lacks", F.posexplode_outer(body).alias("at", "record"))
             .filter((F.size("lacks") > 0) | F.col("at").isNotNull())
             .withColumn("fields", split_fields(F.col("record"))))

    def value(name: str) -> Column:
        text = F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
        return F.when(~text.isin(*NULL_TOKENS), text).alias(name)

    lacking = F.when(F.size("lacks") > 0, F.concat(F.lit("header lacks "), F.array_join("lacks", ", ")))
    uneven = F.when(F.size("fields") != F.size("header"), F.lit("field count differs from header"))
    read = lines.select("file_id", "file_name", (F.col("at") + 1).alias("line"), "record",
                        F.coalesce(lacking, uneven).alias("_form"), *map(value, columns))
    reasons = [F.when(condition, F.lit(reason)) for reason, condition in faults.items()]
    return read.select("file_id", "file_name", "line", "record", F.coalesce("_form", *reasons).alias("reason"), *columns)
