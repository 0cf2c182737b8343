"""Personal data: detection, and sanitisation of the terms that disclose it.

Patterns find the protected entities: e-mail addresses, IP addresses, payment
cards and phone numbers.  Words near them can give an entity away even when it
is cut out.  How strongly is estimated from the whole corpus: with the
information content ``IC(e) = -log p(e)`` and the pointwise mutual information
``PMI(e, t) = log p(e, t) / (p(e) p(t))``, a term discloses the share
``PMI / IC`` of the entity: 0 when unrelated, 1 when seeing the term is seeing
the entity.  Terms above the threshold are removed wherever they stand in a
text that holds the entity; the entities themselves are generalised to their
kind.

All probabilities are shares of the distinct texts, so an entity mentioned once
is judged like any other, and copies of a text change nothing.

Defined cases: null texts count as empty; a passage with term and entity that
is copied into other texts counts once for this pair; repeated rows are treated
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from crashlens.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")
DISCLOSURE = 0.9  # share of an entity's information that a term may give away
NEARBY_WORDS = 8

LOCAL = r"[A-Za-z0-9._%+-]"
DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL_HERE = re.compile(rf"{LOCAL}+{DOMAIN}")
# Starting only where a run of characters starts keeps the search linear.
EMAIL = re.compile(rf"(?<!{LOCAL}){LOCAL}+{DOMAIN}")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
NO_WORD = r"[^\p{L}\p{Nl}\p{No}]+"  # what stands between such words, as a Java pattern

Span = tuple[int, int, int]  # index in KINDS, start, end (exclusive), in code points


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    # A match may end inside a run, and the next one may start right there.
    while found := (EMAIL_HERE.match(text, at) if at else None) or EMAIL.search(text, at):
        yield found.span()
        at = found.end()


def find_entities(text: str | None) -> list[Span]:
    """Every entity by start, then kind; matches of one kind never overlap."""
    if not text:
        return []
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                spans.append((3, *found.span()))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def entity_name(text: str, span: Span) -> str:
    kind, start, end = span
    return f"{KINDS[kind]}:{text[start:end].lower()}"


def words_outside(text: str, spans: list[Span], low: int = 0, high: int | None = None) -> Iterator[re.Match]:
    """Words between ``low`` and ``high`` that touch no entity; ``spans`` are in order of their start."""
    at, covered = 0, 0
    for word in WORD.finditer(text, low, len(text) if high is None else high):
        while at < len(spans) and spans[at][1] < word.end():
            covered = max(covered, spans[at][2])
            at += 1
        if covered <= word.start():
            yield word


def nearby_terms(text: str, spans: list[Span]) -> Iterator[tuple[str, str | None, int | None]]:
    """Every entity with the lower-case terms close to it and a hash of each term's neighbours.

    Each entity also comes once without a term.
    """
    for span in spans:
        _, start, end = span
        entity = entity_name(text, span)
        yield entity, None, None
        # 30 characters per word bound the text that is searched around one entity.
        low, high = max(0, start - 30 * NEARBY_WORDS), min(len(text), end + 30 * NEARBY_WORDS)
        # Words that the bound would cut are taken whole, up to as many characters again.
        low = next((i for i in range(low, max(0, low - 30 * NEARBY_WORDS), -1) if not text[i - 1].isalnum()), low)
        high = next((i for i in range(high, min(len(text), high + 30 * NEARBY_WORDS)) if not text[i].isalnum()), high)
        around = [*list(words_outside(text, spans, low, start))[-NEARBY_WORDS:],
                  *list(words_outside(text, spans, end, high))[:NEARBY_WORDS]]
        words = ["", *(m[0].lower() for m in around), ""]
        for i in range(1, len(words) - 1):
            yield entity, words[i], xxhash.xxh64_intdigest(f"{words[i - 1]} {words[i + 1]}") >> 1


def _text_id(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``text_id``, ``entity``, ``term`` and ``between`` (its neighbours) of the terms near entities."""
    @F.pandas_udf("array<struct<entity:string,term:string,between:bigint>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("entity", "term", "between"), t)) for t in nearby_terms(body, spans)]
                          if (spans := find_entities(body)) else None for body in texts], dtype=object)

    return (docs.select(_text_id(text).alias("text_id"), F.explode(found(F.col(text))).alias("t"))
            .select("text_id", "t.*").distinct())


def disclosing_terms(docs: DataFrame, terms: DataFrame, text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """Pairs of ``entity`` and ``term`` where the term gives away at least ``disclosure``.

    ``terms`` has the terms seen near entities.  Document frequencies come
    from all of ``docs``, but only for terms that could still qualify.
    """
    terms = terms.filter("term IS NOT NULL")
    together = (terms.groupBy("entity", "term")
                .agg(F.count_distinct("text_id").alias("texts"), F.count_distinct("between").alias("places"))
                .withColumn("both", F.least("texts", "places")))
    near = terms.groupBy("term").agg(F.count_distinct("text_id").alias("near"))
    mentions = together.groupBy("entity").agg(F.max("both").alias("mentions"))
    bodies = docs.select(_text_id(text).alias("text_id"), F.col(text).alias("text"))
    n_texts = max(2, bodies.select("text_id").distinct().count())
    information = -F.ln(F.col("mentions") / F.lit(float(n_texts)))

    def share(seen: Column) -> Column:
        # Texts that repeat a passage with both are left out of both counts.
        return 1 - F.try_divide(F.ln((seen - F.col("texts") + F.col("both")) / F.col("both")), information)

    # Seen anywhere, a term is at least as frequent as near entities, so its share of disclosed
    # information can only fall from here on.
    likely = materialize(together.join(near, "term").join(mentions, "entity").filter(share(F.col("near")) >= disclosure))
    wanted = likely.select("term").distinct()
    n_wanted = wanted.count()
    # The copies of a text share one count, so terms can be counted where they are read.
    copied = bodies.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    words = (bodies.join(broadcast_if_small(materialize(copied)), "text_id", "left")
             .select(F.explode(F.array_distinct(F.split(F.lower("text"), NO_WORD))).alias("term"),
                     F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("part")))
    if n_wanted <= BROADCAST_MAX_ROWS:
        words = words.join(F.broadcast(wanted), "term", "left_semi")
    seen = words.groupBy("term").agg(F.round(F.sum("part")).alias("seen"))
    return (likely.join(seen, "term", "left").filter(share(F.greatest("near", "seen")) >= disclosure)
            .select("entity", "term"))


def find_personal_data(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` without the text, plus ``entities`` and ``spans`` (entities and disclosing terms), replacing such columns.

    Both are arrays of ``kind`` (index in ``KINDS``), ``start`` and ``end``, in order of start and kind.
    """
    terms = materialize(scan(docs, text))
    pairs = broadcast_if_small(materialize(disclosing_terms(docs, terms, text, disclosure)))
    disclosed = materialize(terms.select("text_id", "entity").distinct().join(pairs, "entity")
                            .groupBy(F.col("text_id").alias("_text_id")).agg(F.collect_set("term").alias("_terms")))

    @F.pandas_udf("entities array<struct<kind:int,start:int,end:int>>, spans array<struct<kind:int,start:int,end:int>>")
    def mark(texts: pd.Series, disclosed_terms: pd.Series) -> pd.DataFrame:
        rows = []
        for body, words in zip(texts, disclosed_terms):
            entities = spans = find_entities(body)
            if words is not None:
                words = set(words)
                found = [(TERM, *m.span()) for m in words_outside(body, entities) if m[0].lower() in words]
                spans = sorted(entities + found, key=lambda s: (s[1], s[0]))
            rows.append([[dict(zip(("kind", "start", "end"), s)) for s in part] for part in (entities, spans)])
        return pd.DataFrame(rows, columns=["entities", "spans"])

    kept = [c for c in docs.columns if c not in (text, "entities", "spans")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(None).alias("none")]).alias("row"),
                       F.col(text).alias("text"), _text_id(text).alias("_text_id"))
    return (rows.join(broadcast_if_small(disclosed), "_text_id", "left")
            .select("row", mark("text", "_terms").alias("found"))
            .select(*[F.col(f"row.`{c}`") for c in kept], "found.*"))


def remove_personal_data(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with sanitised texts: entities generalised to their kind, disclosing terms removed."""
    clean = F.pandas_udf(lambda texts, spans: pd.Series([sanitize(t, s) for t, s in zip(texts, spans)], dtype=object), "string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    found = find_personal_data(rows.withColumn("body", F.col("text")), "body", disclosure)
    return (found.select("row", clean("text", "spans").alias("clean"))
            .select(*[F.col("clean").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]))


def sanitize(text: str | None, spans) -> str | None:
    """The text with entities generalised to their kind and disclosing terms removed."""
    if text is None:
        return None
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], "" if KINDS[span["kind"]] == "term" else f"[{KINDS[span['kind']]}]"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def _digest(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def _count(spans: str, kind: int) -> Column:
    # The function takes one argument: Spark would pass an element's position as a second one.
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds personal data and the terms that disclose it in the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = [_count("entities", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:4])]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(_digest("entities"), 256).alias("base_sha256"), _digest("spans").alias("spans"))
