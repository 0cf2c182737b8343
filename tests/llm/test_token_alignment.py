"""Token alignment against the public tokenizer libraries and plain counting."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import token_alignment
from crashlens.llm.perfect_hash import PerfectHash

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = (os.path.join(FOLDER, name) for name in (token_alignment.BYTE_LEVEL, token_alignment.PIECES))
# All texts are made up for these tests.
TEXTS = ["plain words, plain words", None, "", " ", "  two  spaces \n\n then\nlines\t\ttabs  ", "don't <|endoftext|> </s> <s>",
         "ÉCOLE 日本語 👩‍💻    wide", "has the mark ▁ inside", "▁", "x" * 20_000, "a" * 3 + "\n" * 400, "tail \x1c \x85 end ",
         "plain words, plain words", "word " * 3000, "\r\nline\r\n  indented\r\n", "12345 6,789.00 +1-2"]


def _expected(texts):
    """Statistics and groups of every text, from the libraries' ids and byte ranges."""
    a_lib, b_lib = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_lib.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    aligned = []
    for text in texts:
        spelled = (" " + (text or "")).encode()
        a = a_lib.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_lib.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in a_lib.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i)
                   else b_lib.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != spelled or b"".join(b_bytes) != spelled:
            aligned.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i], b[j]))
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        cuts = sorted(set(a_ends) & set(b_ends))
        groups, start = [], 0
        for cut in cuts:
            groups.append(",".join(str(t) for t, e in zip(a, a_ends) if start < e <= cut) + "|"
                          + ",".join(str(t) for t, e in zip(b, b_ends) if start < e <= cut) if len(a) < 2000 else "")
            start = cut
        aligned.append((a, b, links, groups))
    counts = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), ";".join(groups)) for a, b, links, groups in aligned]


def _aligned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    docs = docs.withColumns({n: F.lit("kept") for n in ("n_a", "groups", "pair", "slice")})
    out = token_alignment.align_tokens(docs, A, B)
    assert out.columns == [*docs.columns, "alignment"]
    return [(r["doc_id"], tuple(r["alignment"])) for r in out.orderBy("doc_id").collect()]


@pytest.mark.parametrize("kept", [token_alignment.KEPT_CHARACTERS, 10])
def test_alignment_equals_the_libraries(spark, monkeypatch, kept):
    monkeypatch.setattr(token_alignment, "KEPT_CHARACTERS", kept)
    monkeypatch.setattr(token_alignment, "ROWS", 4)
    for (n, found), expected in zip(_aligned(spark, TEXTS), _expected(TEXTS), strict=True):
        assert found[:6] == expected[:6], TEXTS[n]
        if expected[0] < 2000:
            assert found[6] == expected[6], TEXTS[n]


def test_many_tasks_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # three levels of sums over three tasks
    texts = ["left right", "right left", "left"] * 4
    assert [found for _, found in _aligned(spark, texts)] == _expected(texts)
    assert _aligned(spark, [None, ""]) == [(0, (0,) * 6 + ("",)), (1, (0,) * 6 + ("",))]
    assert token_alignment.align_tokens(spark.createDataFrame([], "text string"), A, B).count() == 0


def test_query_over_odd_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").filter("length(text) < 700 OR text IS NULL")
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    aligned = _expected(list(texts.values()))
    found = {r["doc_id"]: r for r in token_alignment.run_token_alignment(spark, folder).collect()}
    for doc_id, expected in zip(texts, aligned):
        assert tuple(found[doc_id])[1:5] == expected[:4]
        assert found[doc_id]["groups_sha256"] == (hashlib.sha256(expected[6].encode()).hexdigest() if expected[0] else "")


def test_every_token_is_what_its_own_text_encodes_to():
    """Then merging by id reaches the same tokens as merging by the list of merges."""
    library = Tokenizer.from_file(A)
    vocabulary = {token: i for token, i in library.get_vocab().items() if i < 50256}
    assert all([t.id for t in library.model.tokenize(token)] == [i] for token, i in vocabulary.items())


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 40, 5000))
    for some in (keys, keys[:1], keys[:0]):
        places = PerfectHash(PerfectHash.build(some)).places(some)
        assert sorted(places) == list(range(len(some)))
