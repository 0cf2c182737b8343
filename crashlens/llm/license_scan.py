"""License scans as an exact set-similarity join of text blocks with notice templates.

Notices are often wrapped over several lines.  A block is therefore a line and
as many of the words after it as a notice that begins in the line can need.

Tokens are ordered by how often the corpus holds them, rarest first.  A
block that holds enough of a template's tokens must hold one of the template's
first few, so only blocks with such a prefix token are joined.  The number of
tokens the block shares with the template vocabulary (length filter) and what
is left of both after the shared token (positional filter) rule out most of
the rest before sets are compared.  Fixed phrases are found in whole texts
beside that.  Everything is built-in column functions.

Defined cases: null texts count as empty; a text without a phrase has no first
or last word; rows that share an id share its notices.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINMENT = 0.9
PIECE = 8  # words of a line in which a notice may begin; it goes on for as many words as its template has

# Words of a phrase and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Labels and the notices that licenses ask to be put into works.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
           " that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                " associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

# Letters and digits of ASCII and everything beyond it make words.  Java tests a class of
# single characters by one lookup, but a class of ranges range by range.
APART = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
WORD, BETWEEN = f"[^{APART}]", f"[{APART}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A notice as ranks of its tokens in the corpus order, rarest first."""

    label: str
    ranks: tuple[int, ...]
    needed: int
    n_words: int

    @property
    def prefix(self) -> tuple[int, ...]:
        return self.ranks[:len(self.ranks) - self.needed + 1]


def _whole_words(words: Sequence[str]) -> str:
    return f"(?i)(?<!{WORD})(?:{'|'.join(words)})(?!{WORD})"


def _mentions(text: Column, words: Sequence[str]) -> Column:
    """Whether the words occur at all, even inside others: a cheap test before any pattern."""
    return reduce(or_, [F.lower(text).contains(word) for word in words])


def words_of(text: Column) -> Column:
    """All words of a text in lower case (A-Z only)."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0)), lambda w: F.translate(w, UPPER, LOWER))


def order_templates(docs: DataFrame, templates: Mapping[str, str], containment: float,
                    text: str = "text") -> tuple[list[str], list[Template]]:
    """Template tokens by frequency in all of ``docs``, and the templates in that order.

    Only one count per template token reaches the driver.
    """
    tokens = {label: sorted(set(re.findall(f"{WORD}+", notice.lower()))) for label, notice in templates.items()}
    vocabulary = sorted({t for words in tokens.values() for t in words})
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), BETWEEN)).alias("token"))
    counts = words.filter(F.col("token").isin(vocabulary)).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    seen = {row["token"]: row["n"] for row in counts.collect()}
    order = sorted(vocabulary, key=lambda t: (seen.get(t, 0), t))
    rank = {token: i for i, token in enumerate(order)}
    return order, [Template(label, tuple(sorted(rank[t] for t in words)), -int(-containment * len(words) // 1),
                            len(re.findall(f"{WORD}+", templates[label])))
                   for label, words in tokens.items()]


def match_templates(docs: DataFrame, templates: Mapping[str, str], containment: float = CONTAINMENT,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``line``, ``label`` and ``containment`` of every block that holds enough of a template.

    ``line`` (from 0) is the one that the block begins with.
    """
    order, ordered = order_templates(docs, templates, containment, text)
    prefix_ranks = sorted({r for t in ordered for r in t.prefix})
    prefix_words = [order[r] for r in prefix_ranks]
    notices = docs.sparkSession.createDataFrame(
        [(t.label, list(t.ranks), t.needed, t.n_words, rank, i) for t in ordered for i, rank in enumerate(t.prefix)],
        "label string, ranks array<int>, needed int, n_words int, rank int, place int")

    # Every word as its rank, or -1 outside the templates.  Lines are cut into pieces of few words, so that
    # words far apart in a long line never make a notice; lines without words drop out.
    rank_of = F.array(*map(F.lit, order))
    ranks = lambda line: F.transform(words_of(line), lambda w: F.array_position(rank_of, w).cast("int") - 1)
    lines = (docs.filter(_mentions(F.col(text), prefix_words) & F.col(text).rlike(_whole_words(prefix_words)))
             .select(F.col(doc_id).alias("doc_id"), F.filter(
                 F.transform(F.split(F.col(text), "\n"), lambda line, i: F.struct(i.alias("line"), ranks(line).alias("own"))),
                 lambda line: F.size(line.own) > 0).alias("whole"))
             .select("doc_id", F.flatten(F.transform("whole", lambda line: F.transform(
                 F.sequence(F.lit(1), F.size(line.own), F.lit(PIECE)),
                 lambda at: F.struct(line.line.alias("line"), F.slice(line.own, at, PIECE).alias("own"))))).alias("lines")))
    # A notice that begins in a line has at most this many words after it, on as many lines.
    longest = max(t.n_words for t in ordered) - 1
    starts = lines.select("doc_id", "lines", F.transform(
        "lines", lambda line: F.slice(line.own, 1, longest)).alias("starts"))
    blocks = starts.select("doc_id", F.explode(F.transform("lines", lambda line, i: F.struct(
        line.line.alias("line"), line.own.alias("own"),
        F.slice(F.flatten(F.slice("starts", i + 2, longest)), 1, longest).alias("after")))).alias("b")).select("doc_id", "b.*")
    known = (blocks.withColumn("held", F.array_sort(F.filter(F.array_union("own", "after"), lambda r: r >= 0)))
             .filter(F.arrays_overlap("held", F.array(*map(F.lit, prefix_ranks))))
             .select("doc_id", "line", "own", "after", "held", F.posexplode("held").alias("at", "rank")))
    left = F.least(F.size("ranks") - F.col("place"), F.size("held") - F.col("at"))
    near = known.join(F.broadcast(notices), "rank").filter(
        (F.size("held") >= F.col("needed")) & (left + F.least("place", "at") >= F.col("needed")))
    block = F.array_union("own", F.slice("after", F.lit(1), F.col("n_words") - 1))
    shared = F.size(F.array_intersect("ranks", block))
    return (near.withColumn("shared", shared).filter(F.col("shared") >= F.col("needed"))
            .groupBy("doc_id", "line", "label").agg(F.max(F.col("shared") / F.size("ranks")).alias("containment")))


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, phrases: Mapping[str, str] | None = None,
                  containment: float = CONTAINMENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Phrase places and labels per row: ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``,
    ``labels`` (phrases and templates) and ``score`` (1 for a phrase, else the best containment)."""
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    spelled = [phrase.split() for phrase in phrases]
    # Texts without any phrase are recognised by one pattern and never split into words.
    body = F.coalesce(F.col(text), F.lit(""))
    candidate = _mentions(body, [max(words, key=len) for words in spelled]) & body.rlike(_whole_words([BETWEEN.join(words) for words in spelled]))

    def places(words: list[str]) -> Column:
        def stands(i: Column) -> Column:
            found = F.lit(True)
            for n, word in enumerate(words):
                found = found & F.coalesce(F.get("_words", i + n) == word, F.lit(False))
            return found

        return F.filter(F.sequence(F.lit(0), F.size("_words")), stands)

    scanned = (docs.select(F.col(doc_id).alias("doc_id"),
                           F.regexp_count(body, F.lit(f"{WORD}+")).cast("bigint").alias("n_words"),
                           F.when(candidate, words_of(body)).alias("_words"))
               .withColumn("_places", F.when(F.col("_words").isNotNull(), F.array(*map(places, spelled)))))
    starts = F.flatten("_places")
    base = F.array(*[F.when(F.size(F.get("_places", F.lit(i))) > 0, label) for i, label in enumerate(phrases.values())])
    based = scanned.select(
        "doc_id", "n_words", F.coalesce(F.size(starts), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_distinct(F.array_sort(F.filter(base, lambda x: x.isNotNull()))).alias("_base"))

    matches = (match_templates(docs, templates, containment, doc_id, text).groupBy(F.col("doc_id").alias("_id"))
               .agg(F.collect_set("label").alias("_found"), F.max("containment").alias("_best")))
    every = F.array_sort(F.array_union("_base", F.coalesce("_found", F.array().cast("array<string>"))))
    return (based.join(matches, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("_base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_best", F.lit(0.0))).alias("score")))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans the whole ``documents`` table for license phrases and notices."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
