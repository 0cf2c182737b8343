"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model file is compiled once per task into a transducer over the pieces:
reading a piece's characters writes its id, and a character without a piece
writes its UTF-8 bytes (byte fallback).  Composing it with a text gives a
lattice whose shortest path in the tropical semiring (weights add along a
path, the smallest path wins) is the encoding.

* Unigram models weigh a piece by its negative log probability.
* Merge (BPE) models weigh pairs: two neighbouring pieces cost nothing when
  merging their joined characters would leave exactly these two, and infinity
  otherwise.  Only one path of finite weight remains, and it is the one that
  merging finds.

No piece spans the start of a word, so the lattice falls apart into one
lattice per word and each distinct word is solved once while it is in memory.
A Python worker keeps its transducer and the solved words from task to task,
the words packed in Arrow arrays.

Defined cases: a null text encodes to null and an empty one to no ids; the
model's own word mark (U+2581) decodes to a space; every other text comes
back unchanged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from crashlens.llm.memory import release_memory

MARK = "▁"
KEPT_RESULTS = 250_000  # times two: words that a worker remembers, and pairs of pieces during a task
KEPT_LENGTH = 64  # longer words are solved anew each time
MODEL_NAME = "piece_bpe_32k.model"
# Where a text is cut into lattices: before word marks, and also between letters
# and other characters if no piece of the model holds both.
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
RUNS = re.compile(rf"{MARK}*(?:[^\W_¹²³]+|(?:[^\w{MARK}]|[_¹²³])+)|{MARK}+")
MIXED = re.compile(r"[^\W_¹²³][\W_¹²³]|[\W_¹²³][^\W_¹²³]")


class Remembered(dict):
    """Results of ``solve`` by text; when as many as ``KEPT_RESULTS`` are new, the older ones go."""

    def __init__(self, solve: Callable):
        super().__init__()
        self.solve, self.older = solve, {}

    def __missing__(self, key):
        result = self.older.get(key)
        if result is None:
            result = self.solve(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT_RESULTS:
                self.older = dict(self)
                self.clear()
            self[key] = result
        return result


class SolvedWords:
    """Ids of the words met last, at most twice ``KEPT_RESULTS``, in some 40 bytes a word."""

    def __init__(self, solve: Callable[[str], list[int]]):
        self.solve = solve
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Ids of each of some different words."""
        known = len(self.words)
        at = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().copy()
        new = at < 0
        solved = pa.array(map(self.solve, words.filter(pa.array(new)).to_pylist()), self.ids.type)
        at[new] = np.arange(known, known + len(solved))
        ids = pa.concat_arrays([self.ids, solved]).take(pa.array(at))
        rest = np.ones(known, bool)
        rest[at[~new]] = False
        short = pc.less_equal(pc.utf8_length(words), KEPT_LENGTH)
        self.words, self.ids = (
            pa.concat_arrays([old.filter(pa.array(rest)), met.filter(short)])[-2 * KEPT_RESULTS:]
            for old, met in ((self.words, words), (self.ids, ids)))
        return ids


class PieceTransducer:
    """Encoder and decoder compiled from a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = model_pb2.ModelProto.SentencePiece
        normalizer = proto.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError(f"normaliser {normalizer.name!r} changes texts; only identity models are supported")
        self.merges = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        self.prefix = MARK if normalizer.add_dummy_prefix else ""
        self.ids, self.scores, self.out = {}, {}, []
        self.bytes = {}
        for number, piece in enumerate(proto.pieces):
            self.out.append(b"")
            if piece.type == kinds.BYTE:
                value = int(piece.piece.strip("<>"), 16)
                self.bytes[value] = number
                self.out[number] = bytes([value])
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[piece.piece] = number
                self.scores[piece.piece] = piece.score
                self.out[number] = piece.piece.replace(MARK, " ").encode()
        self.out.append(b"")  # for ids that are null, given as -1
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback, so it cannot encode every text")
        if any(MARK in p.lstrip(MARK) or (p[:2] == MARK * 2 and p.strip(MARK)) for p in self.ids):
            raise ValueError("pieces span several words")
        self.cuts = WORDS if any(MIXED.search(p.lstrip(MARK)) for p in self.ids) else RUNS
        # Longest piece by its first three characters; without an entry, no piece is longer than two.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            if len(piece) > 2:
                self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 3))
        self.unknown = 10.0 - min(self.scores.values())
        # By both pieces with a space between, which no piece holds: one string takes less memory than a pair.
        self.may_follow = Remembered(lambda pair: self._merged(pair.replace(" ", "")) == pair.split(" "))
        self.words = SolvedWords(self._encode_word)

    def _merged(self, text: str) -> list[str]:
        """Pieces left when the best-scored neighbours merge until none can."""
        score, none = self.scores.get, float("-inf")
        parts = list(text)
        gains = [score(a + b, none) for a, b in pairwise(parts)]
        while gains and (best := max(gains)) > none:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def shortest_path(self, word: str) -> list[str]:
        """Pieces and unknown characters along the lightest path through one word."""
        return self._only_path(word) if self.merges else self._lightest_path(word)

    def _only_path(self, word: str) -> list[str]:
        """Depth-first search, longest pieces first, for the one path of finite weight.

        A position can be reached by one such path only, so one that led
        nowhere is never tried again.
        """
        ids, reach, may_follow, size, path = self.ids, self.reach, self.may_follow, len(word), []
        start, end, dead = 0, min(size, reach.get(word[:3], 2)), set()
        while start < size:
            while end > start:
                piece = word[start:end]
                if ((piece in ids or end - start == 1) and end not in dead
                        and (not path or may_follow[f"{path[-1]} {piece}"])):
                    break
                end -= 1
            if end > start:
                path.append(piece)
                start = end
                end = min(size, start + reach.get(word[start:start + 3], 2))
            else:
                dead.add(start)
                end = start - 1
                start -= len(path.pop())
        return path

    def _lightest_path(self, word: str) -> list[str]:
        weight, last = [0.0] + [float("inf")] * len(word), [""] * (len(word) + 1)
        for start in range(len(word)):
            for end in range(start + 1, min(len(word), start + self.reach.get(word[start:start + 3], 2)) + 1):
                piece = word[start:end]
                if piece in self.ids or end - start == 1:
                    total = weight[start] - self.scores.get(piece, -self.unknown)
                    if total < weight[end]:
                        weight[end], last[end] = total, piece
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _encode_word(self, word: str) -> list[int]:
        out = []
        for piece in self.shortest_path(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.bytes[b] for b in piece.encode())
        return out

    def _cut(self, text: str | None) -> pa.Array:
        """Words of a text, each a lattice of its own."""
        return pa.array(self.cuts.findall(self.prefix + text.replace(" ", MARK)) if text else [], pa.large_string())

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join([self.out[i] for i in ids]).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def encode_column(self, texts: pa.Array) -> pa.Array:
        cut = [self._cut(text) for text in texts.to_pylist()]
        words = pa.concat_arrays([self._cut(None), *cut]).dictionary_encode()
        ids = self.words.encode(words.dictionary).take(words.indices)
        ends = ids.offsets.take(pa.array(accumulate(map(len, cut), initial=0), pa.int64()))
        return pa.ListArray.from_arrays(ends, ids.values, mask=texts.is_null())

    def forget_pairs(self) -> None:
        """Only new words need pairs of pieces, and later tasks bring few."""
        self.may_follow.clear()
        self.may_follow.older = {}

    def decode_column(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; a null id writes nothing."""
        values = ids.flatten().fill_null(-1).to_numpy().tolist()
        sizes, texts, at = ids.value_lengths().to_pylist(), [], 0
        for size in sizes:
            texts.append(None if size is None else self.decode(values[at:at + size]))
            at += size or 0
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, kept by the Python worker for its next tasks."""
    return PieceTransducer(model)


def _with_model(docs: DataFrame, model_path: str, added: T.StructField, convert) -> DataFrame:
    """``docs`` plus a column that ``convert(transducer, batch)`` fills.

    The model file travels to the executors through Spark, so only the driver
    needs to see ``model_path``.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]
    columns = [c for c in docs.columns if c != added.name]
    schema = T.StructType([*[docs.schema[c] for c in columns], added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            transducer = compiled(file.read())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*[part[c] for c in columns], convert(transducer, part)],
                                                 names=[*columns, added.name])
                release_memory()
        transducer.forget_pairs()
        release_memory()

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of every whole text; a column named ``ids`` is replaced."""
    return _with_model(
        docs, model_path, T.StructField(ids, T.ArrayType(T.IntegerType())),
        lambda transducer, rows: transducer.encode_column(rows[text]))


def decode_ids(tokens: DataFrame, model_path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text that the piece ids spell; a column named ``text`` is replaced."""
    return _with_model(
        tokens, model_path, T.StructField(text, T.StringType()),
        lambda transducer, rows: transducer.decode_column(rows[ids]))


def default_model() -> str:
    """The 32,000-piece merge model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def run_sentencepiece(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encodes every text of the whole ``documents`` table and checks that the ids decode to it."""
    model = model_path or default_model()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, model), model, text="decoded").select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
