"""How two tokenizers' ids correspond, counted over a whole corpus.

Both tokenizers encode a space and the text.  Places where tokens of both end
cut them into groups, and tokens whose bytes overlap are linked.  How many
documents link a pair of ids tells which ids stand for the same text.

1. Documents are aligned, and every task counts its linked pairs.
2. The distinct pairs get a minimal perfect hash, so that counts fit dense
   vectors without keys.  The tasks' vectors are summed in a tree.
3. Documents are aligned again and look up the counts of their links.  The
   pairs kept beside the counts verify every lookup.

The number of distinct pairs is bounded by the two vocabularies, not by the
corpus, since overlapping tokens must agree in the bytes that they share.
That bounds the counts sent to the executors.

Neither tokenizer has tokens across the start of a word, so texts are aligned
word by word, and a worker remembers the words it has aligned.  Tokenizers
without this property align whole texts.

Defined cases: null and empty texts have no tokens, nor have texts that one of
the tokenizers does not give back byte by byte; repeated rows count as often
as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import batched, chain, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.perfect_hash import PerfectHash
from crashlens.session import materialize

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICES = 16  # parts of the distinct pairs, each hashed in one task
FAN_IN = 32  # count vectors that one task of the tree adds
ROWS = 500  # documents aligned at once
MARK = "▁"
PLAIN = re.compile(rf" (?!{MARK})\S(?:[^{MARK}]*[^\s{MARK}])?")
WORDS = 5000  # words encoded at once
KEPT_CHARACTERS = 5_000_000  # of words that a worker remembers
PENDING_PAIRS = 2_000_000  # counted pairs before equal ones are added up
WORD_STARTS = re.compile(r"(?<=[^ ])(?= \S)")
# How byte-level vocabularies cut texts before merging: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ACROSS = re.compile(r"[^ ] (?!\s)")  # finds tokens that hold the start of a word inside
STATS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes.

    Visible Latin-1 characters stand for themselves, the other bytes in order for those from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


def distinct(values: np.ndarray) -> np.ndarray:
    """Different values in order; joining sorted stretches takes one pass."""
    values = np.sort(values, kind="stable")
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def byte_level_encoding(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level merge vocabulary, without its special tokens, and the bytes of every id.

    The ids must follow the order of the merges, so that merging by id gives the same tokens.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    split, special = data["pre_tokenizer"], {token["id"] for token in data["added_tokens"]}
    alphabet = byte_alphabet()
    spelled = {i: bytes(map(alphabet.__getitem__, token)) for token, i in data["model"]["vocab"].items() if i not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in data["model"]["merges"]]
    order = [data["model"]["vocab"][token] for token in merged]
    if (split["type"] != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)
            or data["normalizer"] or order != sorted(order)):
        raise ValueError(f"{path} is no plain byte-level vocabulary with ids in merging order")
    encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                                 mergeable_ranks={token: i for i, token in spelled.items()})
    return encoding, [spelled.get(i, b"") for i in range(max(spelled) + 1)]


class Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class PairCounts:
    """Documents per linked pair, by perfect hash."""

    def __init__(self, slices: pd.DataFrame, n_a: int, n_b: int):
        self.slices = {r.slice: (PerfectHash(r.levels), np.frombuffer(r.pairs, np.int64), np.frombuffer(r.counts, np.int64))
                       for r in slices.itertuples()}
        self.best, self.n_b = np.zeros(n_a, np.int64), n_b
        for _, pairs, counts in self.slices.values():
            np.maximum.at(self.best, pairs // n_b, counts)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of pairs, 0 for pairs that were not counted, and whether they are the highest of the first id."""
        out = np.zeros(len(pairs), np.int64)
        for part, (places, known, counts) in self.slices.items():
            own = np.flatnonzero(pairs % SLICES == part)
            at = places.places(pairs[own])
            out[own] = np.where(known[at] == pairs[own], counts[at], 0)
        return out, out == self.best[pairs // self.n_b]


class Aligner:
    """Aligns texts in the tokens of both files and remembers words."""

    def __init__(self, a_path: str, b_path: str, counts: PairCounts | None = None):
        self.a, self.a_bytes = byte_level_encoding(a_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.counts = counts
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in range(self.b.vocab_size())]
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        self.by_word = not any(ACROSS.search(t.decode(errors="ignore")) for t in self.a_bytes + self.b_bytes)
        self.forget()

    def forget(self) -> None:
        self.places = Places()
        self.characters = 0
        self.stats = np.zeros((0, len(STATS)), np.int64)
        self.whole = self.counted = np.zeros(0, bool)
        self.groups: list[str] = []
        self.pairs, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """A text's ids of both tokenizers, unless one of them doesn't restore it."""
        a, b, spelled = self.a.encode_ordinary(text), self.b.encode(text[1:]), text.encode()
        if all(b"".join(map(tokens.__getitem__, ids)) == spelled for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return a, b
        return None

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for all words, and every word's length in bytes, 0 if it isn't restored."""
        a, b, sizes = [], [], []
        for plain, run in groupby(words, lambda word: self.by_word and PLAIN.fullmatch(word) is not None):
            # Plain words may be joined: both tokenizers part them again.
            for part in batched(run, WORDS if plain else 1):
                found = self._ids("".join(part))
                for word in [part] if found else zip(part):
                    ids = found or self._ids(word[0])
                    sizes += [len(w.encode()) if ids else 0 for w in word]
                    a.append(ids[0] if ids else [])
                    b.append(ids[1] if ids else [])
        return (*(np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b)), np.array(sizes, np.int64))

    def learn(self, words: list[str]) -> None:
        """Aligns new words, all in one go."""
        a, b, sizes = self._encode(words)
        a_ends, b_ends, word_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum(), sizes.cumsum()
        a_word, b_word = (np.searchsorted(word_ends, ends) for ends in (a_ends, b_ends))
        # Between two neighbouring ends lies a stretch of exactly one token of each kind.
        stretches = distinct(np.concatenate([a_ends, b_ends]))
        a_at, b_at = np.searchsorted(a_ends, stretches), np.searchsorted(b_ends, stretches)
        pairs = a[a_at] * len(self.b_bytes) + b[b_at]
        n_links = np.bincount(a_word[a_at], minlength=len(words))
        common = a_ends[b_ends[np.minimum(np.searchsorted(b_ends, a_ends), len(b_ends) - 1)] == a_ends] if len(a_ends) else a_ends
        a_cuts = np.searchsorted(a_ends, common) + 1
        n_groups = np.bincount(a_word[a_cuts - 1], minlength=len(words))
        n_best = count_sum = np.zeros(len(words), np.int64)
        if self.counts is not None:
            counts, best = self.counts.look_up(pairs)
            link_ends = np.concatenate([[0], n_links.cumsum()])
            uncounted = np.concatenate([[0], (counts == 0).cumsum()])[link_ends]
            self.counted = np.concatenate([self.counted, np.diff(uncounted) == 0])
            count_sum, n_best = (np.diff(np.concatenate([[0], values.cumsum()])[link_ends]) for values in (counts, best))
            b_cuts = np.searchsorted(b_ends, common) + 1
            a_text, b_text = [*map(str, a.tolist())], [*map(str, b.tolist())]
            written = [f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}" for i, j, k, m in zip(
                [0, *a_cuts[:-1].tolist()], a_cuts.tolist(), [0, *b_cuts[:-1].tolist()], b_cuts.tolist())]
            ends = n_groups.cumsum().tolist()
            self.groups += [";".join(written[i:j]) for i, j in zip([0, *ends[:-1]], ends)]
        else:
            self.pairs = np.concatenate([self.pairs, pairs])
            self.starts = np.concatenate([self.starts, self.starts[-1] + n_links.cumsum()])
        a_counts, b_counts = (np.bincount(word, minlength=len(words)) for word in (a_word, b_word))
        self.characters += sum(map(len, words))
        self.stats = np.vstack([self.stats, np.stack([a_counts, b_counts, n_groups, n_links, n_best, count_sum], 1)])
        self.whole = np.concatenate([self.whole, sizes > 0])

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The places of all texts' words, one after another, and where each text's words end."""
        if self.characters > KEPT_CHARACTERS:
            self.forget()
        cut = WORD_STARTS.split if self.by_word else lambda text: [text]
        parts = [cut(" " + text) if text else [] for text in texts]
        known = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(parts)), np.int64)
        if len(self.places) > known:
            self.learn([*islice(self.places, known, None)])
        return at, np.cumsum([0, *map(len, parts)])

    def linked_pairs(self, texts: list[str | None]) -> np.ndarray:
        """Every text's distinct linked pairs."""
        at, ends = self.words(texts)
        row = np.repeat(np.arange(len(texts)), np.diff(ends))
        broken = distinct(row[~self.whole[at]])
        word = distinct(row * len(self.places) + at)
        row, at = np.divmod(word, max(1, len(self.places)))
        keep = ~np.isin(row, broken)
        row, at = row[keep], at[keep]
        sizes = self.starts[at + 1] - self.starts[at]
        link = np.arange(sizes.sum()) + np.repeat(self.starts[at] - (sizes.cumsum() - sizes), sizes)
        n_pairs = len(self.a_bytes) * len(self.b_bytes)
        return distinct(np.repeat(row, sizes) * n_pairs + self.pairs[link]) % n_pairs

    def describe(self, texts: list[str | None]) -> tuple[np.ndarray, list[str]]:
        """Every text's ``STATS`` and groups."""
        at, ends = self.words(texts)
        sums = np.vstack([np.zeros((1, len(STATS)), np.int64), self.stats[at].cumsum(axis=0)])
        broken = np.concatenate([[0], (~self.whole[at]).cumsum()])
        stats, whole = np.diff(sums[ends], axis=0), np.diff(broken[ends]) == 0
        stats[~whole] = 0
        # Words of texts that aren't restored were not counted; other texts have only counted ones.
        if not self.counted[at].all() and not self.counted[at[np.repeat(whole, np.diff(ends))]].all():
            raise KeyError("a pair of tokens was not counted; the documents changed while they were read")
        groups = [";".join([self.groups[i] for i in at[start:end]]) if ok else ""
                  for start, end, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), whole)]
        return stats, groups


def _aligner(a_path: str, b_path: str, counts: PairCounts | None = None) -> Aligner:
    """An aligner from the files that Spark sent to the executor."""
    return Aligner(*(SparkFiles.get(os.path.basename(path)) for path in (a_path, b_path)), counts)


def _slices(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs and in how many texts they are linked; a pair may come again later."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            held.append(aligner.linked_pairs(batch["text"].slice(start, ROWS).to_pylist()))
            size += len(held[-1])
            if size > PENDING_PAIRS:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def count_pairs(docs: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """One row per slice of the distinct linked pairs: the hash's ``levels``, and ``pairs`` and ``counts`` in its order.

    A pair is ``a * size of vocabulary B + b``.  Its slice is its remainder by ``SLICES``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, counts in _slices(batches, _aligner(a_path, b_path)):
            slices = [pairs % SLICES == n for n in range(SLICES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), *(
                    pa.array([values[own] for own in slices], pa.list_(pa.int64())) for values in (pairs, counts))],
                names=["slice", "pairs", "counts"])

    counted = materialize(docs.select(F.col(text).alias("text")).mapInArrow(
        count, "slice int, pairs array<bigint>, counts array<bigint>")
        .withColumn("part", F.spark_partition_id()).filter(F.size("pairs") > 0))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["pair"].to_numpy()
        levels = PerfectHash.build(keys)
        pairs = np.zeros(len(keys), np.int64)
        pairs[PerfectHash(levels).places(keys)] = keys
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "levels": [levels], "pairs": [pairs.tobytes()]})

    hashes = materialize(counted.select("slice", F.explode("pairs").alias("pair")).distinct()
                         .groupBy("slice").applyInPandas(build, "slice int, levels array<binary>, pairs binary"))

    def dense(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        places = PerfectHash(known["levels"].iloc[0])
        total = np.zeros(places.size, np.int64)
        for pairs, counts in zip(rows["pairs"], rows["counts"]):
            total[places.places(pairs)] += counts
        return vector(rows, total)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(rows["counts"].iloc[0], np.int64).copy()
        for counts in rows["counts"].iloc[1:]:
            total += np.frombuffer(counts, np.int64)
        return vector(rows, total)

    def vector(rows: pd.DataFrame, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"slice": rows["slice"].iloc[:1].to_numpy(), "part": rows["part"].iloc[:1].to_numpy(),
                             "counts": [total.tobytes()]})

    n_parts = (counted.agg(F.max("part")).first()[0] or 0) // FAN_IN + 1
    groups = counted.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
    spread = hashes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    shape = "slice int, part int, counts binary"
    vectors = groups.groupBy("slice", "part").cogroup(spread.groupBy("slice", "part")).applyInPandas(
        lambda rows, known: dense(rows, known) if len(rows) else pd.DataFrame(columns=["slice", "part", "counts"]), shape)
    while n_parts > 1:
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy(
            "slice", "part").applyInPandas(add, shape)
        n_parts = -(-n_parts // FAN_IN)
    return hashes.join(vectors.drop("part"), "slice")


def align_tokens(docs: DataFrame, a_path: str, b_path: str, text: str = "text", alignment: str = "alignment") -> DataFrame:
    """``docs`` with a column ``alignment`` (replaced if it exists): ``STATS`` and ``groups``.

    ``groups`` holds the ids of A and B in order, as in ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    for path in (a_path, b_path):
        spark.sparkContext.addFile(path)
    slices = count_pairs(docs, a_path, b_path, text).toPandas()
    sizes = len(byte_level_encoding(a_path)[1]), sentencepiece.SentencePieceProcessor(model_file=b_path).vocab_size()
    counts = spark.sparkContext.broadcast(PairCounts(slices, *sizes))
    added = T.StructType([*[T.StructField(n, T.LongType()) for n in STATS], T.StructField("groups", T.StringType())])
    columns = [c for c in docs.columns if c != alignment]
    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField(alignment, added)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_path, b_path, counts.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                stats, groups = aligner.describe(part[text].to_pylist())
                found = pa.StructArray.from_arrays([*map(pa.array, stats.T), pa.array(groups, pa.string())], [*STATS, "groups"])
                yield pa.RecordBatch.from_arrays([*[part[c] for c in columns], found], names=[*columns, alignment])

    return docs.mapInArrow(describe, schema)


def run_token_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Aligns every text of the whole ``documents`` table in a byte-level and a SentencePiece vocabulary.

    The files are looked up in ``folder``, by default the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
    digest = F.when(F.col("alignment.n_a") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    return aligned.select("doc_id", *[f"alignment.{n}" for n in STATS], digest.alias("groups_sha256"))
