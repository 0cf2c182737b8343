"""Near-duplicate texts by an exact Jaccard join over word n-grams.

The global order of all n-grams (by 64-bit hash) is cut into fragments, and
every text's set is cut with it.

1. Two sets this similar differ in fewer n-grams than there are fragments, so
   some fragment is equal in both.  Texts that share an equal fragment form a
   family; no link leaves one, and unrelated texts are in none.
2. Within a family, overlaps are counted fragment by fragment and summed per
   pair.  Large families are cut into blocks, and every pair of blocks is a
   task of its own.  Tasks return a spanning forest of the links they find,
   not the pairs.

Equal sets are joined as one, so copies cost nothing.  Each task also sends at
most one row per fragment and batch of names, however many texts share it.

Defined cases: null texts and texts without words have an empty set and link
with nothing; a text shorter than an n-gram is one n-gram; rows without an id
join their group but never name it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.memory import release_memory
from crashlens.operators.joins import broadcast_if_small
from crashlens.session import materialize

SIMILARITY = 85  # least Jaccard similarity of a link, in percent
N_WORDS = 4
SPARE_FRAGMENTS = 0.4  # equal fragments beyond the first, as a share of those that may differ
SMALL_SET = 24  # below this, single n-grams take the place of fragments
BLOCK = 1024  # sets of a family that one side of a task holds
WORDS_IN_MEMORY = 100_000
NAMES_AT_ONCE = 1 << 18  # names of fragments that a task holds before it sends them on


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_IN_MEMORY:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def ngram_set(text: str | None, words: _WordHashes, n: int = N_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; case counts only beyond A-Z."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(n, len(hashes))
    grams = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(_mix(grams))


def set_name(grams: np.ndarray) -> np.uint64:
    return _mix(np.array([_mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))]))[0]


def fragment_names(grams: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Names of the set's fragments, such that linked sets share at least one.

    Size classes fix how many fragments both sides of a pair use.  A set also
    takes the fragments of the next class, where larger partners may be.
    """
    size, t = len(grams), similarity / 100
    own = int(np.log(size) / -np.log(t))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(grams), dtype=np.uint64)])
    names = []
    for level in (own, own + 1):
        largest = t ** -(level + 1)
        differ = int(2 * largest * (1 - t) / (1 + t) + 1e-9)
        if largest < SMALL_SET:
            found = _mix(grams[:size - -(-similarity * size // 100) + 1])
        else:
            # Linked sets share more fragments than the spare ones, so each may leave out that
            # many: the smallest, which unrelated texts with a common passage share by chance.
            spare = 4 + int(differ * SPARE_FRAGMENTS)
            count = differ + 1 + spare
            cuts = (np.arange(count + 1, dtype=np.float64) * (2.0 ** 64 / count))
            ends = np.searchsorted(grams, np.minimum(cuts, 2.0 ** 64 - 2049).astype(np.uint64))
            ends[-1] = size
            found = _mix(sums[ends[1:]] - sums[ends[:-1]] + np.arange(count, dtype=np.uint64))
            found = found[np.lexsort((found, np.diff(ends)))[spare:]]
        names.append(_mix(found + np.uint64(level + 1)))
    return np.concatenate(names)


def _fragment_rows(sets: dict[np.uint64, np.ndarray]) -> pd.DataFrame:
    names = np.concatenate(list(sets.values()))
    owner = np.repeat(np.array(list(sets), np.uint64), [len(f) for f in sets.values()])
    order = np.argsort(names, kind="stable")
    names, owner = names[order], owner[order]
    repeats = np.concatenate([[False], names[1:] == names[:-1]])
    links = np.unique(np.stack([owner[1:][repeats[1:]], owner[:-1][repeats[1:]]]), axis=1)
    return pd.DataFrame({
        "name": np.concatenate([names[~repeats], _mix(links[0] ^ _mix(links[1]))]).view(np.int64),
        "set": np.concatenate([owner[~repeats], links[0]]).view(np.int64),
        "other": np.concatenate([owner[~repeats], links[1]]).view(np.int64)})


def _shared_fragments(batches: Iterator[pd.DataFrame], n: int, similarity: int) -> Iterator[pd.DataFrame]:
    """Rows of a fragment's name and a set; ``other`` differs from ``set`` where a link is already known."""
    words = _WordHashes()
    for batch in batches:
        sets, held = {}, 0
        for text in batch["text"]:
            grams = ngram_set(text, words, n)
            if len(grams) and (name := set_name(grams)) not in sets:
                sets[name] = fragment_names(grams, similarity)
                held += len(sets[name])
            if held >= NAMES_AT_ONCE:
                yield _fragment_rows(sets)
                sets, held = {}, 0
        if sets:
            yield _fragment_rows(sets)
        del batch, sets
    words.clear()
    release_memory()


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap of every pair, summed over fragments of the n-gram order."""
    sides = []
    # Only n-grams that both sides hold, and more than one set if they are the same, can add to an overlap.
    held, times = np.unique(np.concatenate(left), return_counts=True)
    grams = held[times > 1] if left is right else np.intersect1d(held, np.concatenate(right))
    for sets in (left, right):
        row, every = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        column = np.searchsorted(grams, every)
        shared = column < len(grams)
        shared[shared] = grams[column[shared]] == every[shared]
        row, column = row[shared], column[shared]
        order = np.argsort(column, kind="stable")
        sides.append((row[order], column[order]))
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(4096, (1 << 22) // (len(left) + len(right)))
    for start in range(0, len(grams), width):
        parts = []
        for sets, (row, column) in zip((left, right), sides):
            low, high = np.searchsorted(column, [start, start + width])
            part = np.zeros((len(sets), min(width, len(grams) - start)), np.float32)
            part[row[low:high], column[low:high] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few edges that connect what the bipartite link matrix connects."""
    rows, columns = linked.shape
    left, right = np.arange(rows), np.full(columns, rows)
    while True:
        right_next = np.minimum(right, np.where(linked, left[:, None], rows).min(axis=0))
        left_next = np.minimum(left, np.where(linked, right_next[None, :], rows).min(axis=1))
        if (left_next == left).all() and (right_next == right).all():
            return left, right
        left, right = left_next, right_next


def _links(texts: pd.DataFrame, n: int, similarity: int) -> pd.DataFrame:
    words, found = _WordHashes(), []
    grams = pd.Series([ngram_set(text, words, n) for text in texts["text"]], texts.index, object)
    sets = texts.drop(columns="text").assign(grams=grams)
    for _, family in sets.groupby("family"):
        blocks = [block for _, block in family.groupby("block")]
        if family["i"].iloc[0] != family["j"].iloc[0] and len(blocks) < 2:
            continue
        names = [b["set"].to_numpy() for b in (blocks[0], blocks[-1])]
        first = list(blocks[0]["grams"])
        grams = [first, first if len(blocks) == 1 else list(blocks[-1]["grams"])]
        sizes = [np.array([len(g) for g in side], np.float64) for side in grams]
        overlap = count_overlaps(*grams).astype(np.float64)
        if len(blocks) == 1:
            np.fill_diagonal(overlap, 0)  # the diagonal counts shared n-grams only, and says nothing
        linked = 100 * overlap >= similarity * (sizes[0][:, None] + sizes[1][None, :] - overlap)
        left, right = _forest(linked)
        reached = right < len(left)
        found += [np.stack([names[0], names[0][left]]), np.stack([names[1][reached], names[0][right[reached]]])]
    edges = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    edges = edges[:, edges[0] != edges[1]]
    release_memory()
    return pd.DataFrame({"u": edges[0], "v": edges[1]})


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = N_WORDS,
                          similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) per row."""
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("n_shingles bigint, name bigint")
    def describe(bodies: pd.Series) -> pd.DataFrame:
        words = _WordHashes()
        sizes, names = np.zeros(len(bodies), np.int64), np.zeros(len(bodies), np.uint64)
        for i, body in enumerate(bodies):
            grams = ngram_set(body, words, n)
            sizes[i], names[i] = len(grams), set_name(grams)
        words.clear()
        release_memory()
        return pd.DataFrame({"n_shingles": sizes, "name": names.view(np.int64)})

    named = materialize(texts.select("doc_id", F.xxhash64("text").alias("digest"), describe("text").alias("d"))
                        .select("doc_id", "digest", "d.*"))
    sets = named.filter("n_shingles > 0").groupBy("name").agg(
        F.min("doc_id").alias("first"), F.min_by("digest", "doc_id").alias("digest"),
        F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("size"))

    shared = texts.select("text").mapInPandas(lambda b: _shared_fragments(b, n, similarity),
                                              "name bigint, set bigint, other bigint")
    previous = F.lag("set").over(Window.partitionBy("name").orderBy("set"))
    pairs = shared.select("set", F.when(F.col("set") != F.col("other"), F.col("other")).otherwise(previous).alias("other"))
    families = connected_components(pairs.filter("set != other").select(F.col("set").alias("u"), F.col("other").alias("v")))

    # Length filter: linked sets are of the same size class or of neighbouring ones, so a family
    # is compared two classes at a time.
    level = F.floor(F.ln("size") / -math.log(similarity / 100))
    classed = (families.join(sets, families["node"] == sets["name"])
               .select(F.col("first").alias("doc_id"), "digest", F.col("node").alias("set"), "root",
                       F.explode(F.array(level, level - 1)).alias("level"))
               .withColumn("family", F.xxhash64("root", "level")).select("doc_id", "digest", "set", "family"))
    sizes = classed.groupBy("family").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "family", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = materialize(classed.join(sizes, "family"))
    bins = max(1, members.count() // BLOCK)

    # Texts are sent, not their n-grams, which take more room. Other texts may have the same id.
    loaded = (texts.withColumn("digest", F.xxhash64("text")).join(broadcast_if_small(members), ["doc_id", "digest"])
              .select("text", "family", "set", "blocks"))
    # A small family shares a task with others; a large one has a task per pair of its blocks.
    block = F.pmod(F.xxhash64("set"), F.col("blocks"))
    cells = (loaded.withColumn("block", block)
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("i", F.least("block", "partner")).withColumn("j", F.greatest("block", "partner"))
             .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins)))
                         .otherwise(F.col("family"))))
    edges = cells.groupBy("bin", "i", "j").applyInPandas(lambda rows: _links(rows, n, similarity), "u bigint, v bigint")
    linked = connected_components(edges)

    roots = sets.join(linked, sets["name"] == linked["node"], "left").select(
        "name", "first", "n", F.coalesce("root", "name").alias("root"), F.col("root").isNotNull().alias("linked"))
    smallest = (roots.filter("linked").groupBy("root").agg(F.min("first").alias("component_id")))
    grouped = (roots.filter("linked OR n > 1").join(smallest, "root", "left")
               .select("name", F.coalesce("component_id", "first").alias("component_id")))
    return (named.join(broadcast_if_small(materialize(grouped)), "name", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
                    .cast(id_type).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = N_WORDS,
                         similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose id names their group; rows without an id stay."""
    groups = near_duplicate_groups(docs, doc_id, text, n, similarity)
    later = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(broadcast_if_small(materialize(later)), doc_id, "left_anti").select(docs.columns)


def run_ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups near-duplicate texts of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
