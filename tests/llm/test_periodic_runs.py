"""Periodic runs against trying every period."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import periodic_runs


def _expected(words):
    runs = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(24, 3 * q):
                runs.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def _collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _made_up(rng):
    """Words with periods inside periods, cut off and disturbed at random places."""
    words = []
    for _ in range(rng.integers(1, 5)):
        part = [str(w) for w in rng.integers(0, rng.choice([2, 3, 50]), rng.integers(1, 40))]
        for _ in range(rng.integers(0, 3)):
            part = (part * int(rng.integers(1, 7)))[:rng.integers(1, 400)] + [str(w) for w in rng.integers(0, 3, rng.integers(0, 3))]
        words += part
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_all_periods(seed):
    rng = np.random.default_rng(seed)
    texts = [_made_up(rng) for _ in range(60)]
    runs, collapsed = periodic_runs._search([[w.encode() for w in words] for words in texts])
    for words, found, left in zip(texts, runs, collapsed):
        expected = _expected(words)
        assert found == expected, words
        assert left == _collapsed(words, expected)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    texts = [None, "", " \n\t", "one", "la " * 23, "la " * 24, "la la " * 8 + "la\x1cla\n" * 30, "a b c d e f g h i\n" * 3,
             "la " * 24, "x" * 50_000, "tick tock " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    out = periodic_runs.periodic_runs(rows.withColumns({n: F.lit("kept") for n in ("runs", "collapsed", "start")}))
    assert out.columns == ["doc_id", "text", "runs", "collapsed", "start", "periodic"]
    for r in out.orderBy("doc_id").collect():
        words = [w.decode() for w in (r["text"] or "").encode().split()]
        expected = _expected(words) if len(words) < 1000 else [(0, 40_000, 2)]
        assert [tuple(run) for run in r["periodic"]["runs"]] == expected
        assert r["periodic"]["collapsed"] == _collapsed(words, expected) and r["runs"] == "kept"
    assert periodic_runs.periodic_runs(rows.limit(0)).count() == 0
