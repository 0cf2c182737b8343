"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones."""

import itertools
import os
import re
import tracemalloc

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from crashlens.llm import (exact_dedup, language_id, license_scan, line_runs, mixing, ngram_join, personal_data,
                           sentencepiece_fst, sharding, vector_index)
from crashlens.session import new_output_path

# All texts, addresses and numbers below are made up for these tests.
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch".split()
LONG = " ".join(WORDS[i * i % 12] + str(i) for i in range(60))
TEXTS = [
    (1, LONG, "en", "a"), (2, LONG, "en", "a"), (3, LONG.replace("jetty15", "other"), "en", "b"), (4, None, None, None),
    (5, "", "en", "a"), (6, "one two", "en", None), (7, "one  two", "fr", "b"), (8, "!!! ...", None, "a"),
    (9, f"first line here\n\n{LONG}\nlast line", "en", "c"), (9, "repeated id", "en", "c"), (None, "no id", "en", "c"),
    (11, "x" * 50_000, "en", "a"), (12, "ÉCOLE À 日本 👩‍💻\tend ", "fr", "b"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the operators also use inside."""
    return (spark.createDataFrame(TEXTS, SCHEMA)
            .withColumns({n: F.lit(-1) for n in ("row", "size", "copies", "digest", "draw", "place", "id")}))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, empty):
    out = {(r["doc_id"], r["text_sha256"]): r for r in exact_dedup.mark_duplicates(docs).collect()}
    assert len(out) == len(TEXTS)
    by_id = {r["doc_id"]: r for r in out.values()}
    assert (by_id[1]["keep_id"], by_id[1]["kept"], by_id[2]["kept"], by_id[1]["group_size"]) == (2, False, True, 2)
    assert by_id[4]["keep_id"] == 5 and by_id[6]["kept"] and by_id[7]["kept"]
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for _, t, *_ in TEXTS})
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_exact_duplicates_against_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.run_exact_dedup(spark, folder).collect())) == sorted(expected)


def _similar(a, b):
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for t in (a, b)]
    return bool(sets[0] and sets[1]) and 100 * len(sets[0] & sets[1]) >= 85 * len(sets[0] | sets[1])


def test_near_duplicates_against_all_pairs(spark, empty):
    rng = np.random.default_rng(5)
    rows = []
    for family in range(12):
        words = [f"w{n}" for n in rng.integers(0, 400, 12 * family + 3)]
        for _ in range(8):
            edited = list(words)
            for at in rng.integers(0, len(words), rng.integers(0, 4)):
                edited[at] = f"e{rng.integers(0, 9)}"
            rows.append((len(rows), " ".join(edited)))
    root = list(range(len(rows)))
    for _ in rows:
        for (a, s), (b, t) in itertools.combinations(rows, 2):
            if root[a] != root[b] and _similar(s, t):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
        break
    out = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == dict(enumerate(root))
    assert ngram_join.near_duplicate_groups(empty).count() == 0


def test_near_copies_are_compared_from_their_texts(spark):
    texts = [LONG, f"{LONG} end", " ".join(WORDS)]
    names = [int(ngram_join.set_name(ngram_join.ngram_set(t, ngram_join._WordHashes())).view(np.int64)) for t in texts]
    sent = pd.DataFrame({"text": texts, "set": names, "family": 1, "block": 0, "i": 0, "j": 0})
    assert {frozenset(e) for e in ngram_join._links(sent, 4, 85).itertuples(index=False)} == {frozenset(names[:2])}
    rows = [(1, texts[0]), (1, texts[2]), (2, texts[1]), (3, f"{texts[2]} end")]  # two texts have the same id
    out = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in out) == [(1, 1), (1, 1), (2, 1), (3, 1)]


def test_names_of_fragments_are_sent_in_bounded_parts():
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 9999, 1000)) for _ in range(1500)]
    texts.append(f"{texts[0]} end")  # nearly equal texts share a name although far apart
    parts = list(ngram_join._shared_fragments(iter([pd.DataFrame({"text": texts})]), 4, 85))
    assert len(parts) > 1 and max(map(len, parts)) <= ngram_join.NAMES_AT_ONCE + 1000
    assert set(parts[0]["name"]) & set(parts[-1]["name"])


def test_tokens_equal_the_library_and_decode_exactly(docs):
    path = sentencepiece_fst.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_fst.encode_texts(docs.filter("doc_id != 11"), path)
    for r in sentencepiece_fst.decode_ids(encoded, path, text="decoded").collect():
        assert r["decoded"] == r["text"]
        assert r["token_ids"] == (None if r["text"] is None else library.encode(r["text"]))


def test_tokens_outlive_forgotten_words_slices_and_null_ids(monkeypatch):
    monkeypatch.setattr(sentencepiece_fst, "KEPT_RESULTS", 3)
    path = sentencepiece_fst.default_model()
    with open(path, "rb") as file:
        transducer = sentencepiece_fst.PieceTransducer(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [text for _, text, _, _ in TEXTS if text is None or len(text) < 1000]
    ids = transducer.encode_column(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [None if text is None else library.encode(text) for text in texts]
    assert transducer.decode_column(ids[2:7]).to_pylist() == texts[2:7]
    assert transducer.decode_column(pa.array([[None, *library.encode("one two")], [None]], ids.type)).to_pylist() == [
        "one two", ""]


def test_remembered_words_take_little_memory():
    with open(sentencepiece_fst.default_model(), "rb") as file:
        transducer = sentencepiece_fst.PieceTransducer(file.read())
    texts = pa.array([" ".join(f"{WORDS[n % 12]}{WORDS[n // 12 % 12]}{chr(97 + n // 144 % 26)}{chr(97 + n // 3744)}"
                               for n in range(20_000))])
    tracemalloc.start()
    packed = pa.total_allocated_bytes()
    transducer.encode_column(texts)
    transducer.forget_pairs()
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - packed
    tracemalloc.stop()
    assert len(transducer.words.words) == 20_000
    assert held < 100 * 20_000


def test_shards_hold_every_row_once(spark, docs):
    rows = docs.filter("doc_id IS NOT NULL")
    out = sharding.write_shards(rows, new_output_path(spark, "shards"), n_shards=5, bucket_bytes=2000).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in out) == sorted((i, t or "") for i, t, *_ in TEXTS if i)
    slots = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_meets_targets(spark, docs):
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 4) AS source", "id % 97 + 1 AS words")
    out = mixing.mix_sources(rows, (5, 2, 1), size="words").toPandas()
    taken = (out["words"] * out["copies"]).groupby(out["source"]).sum()
    target = out.groupby("source")["target"].first()
    assert np.allclose(taken, target, rtol=0.02) and out["copies"].max() <= 3
    assert mixing.mix_sources(docs.withColumn("words", mixing.word_count()), (5, 2, 1), size="words").count() == len(TEXTS)


def test_repeated_runs_go_once(docs, empty):
    out = {(r["doc_id"], r["lines_removed"]): r["text"] for r in line_runs.drop_repeated_runs(docs).collect()}
    assert out[(1, 0)] == LONG and out[(2, 1)] == "" and out[(9, 1)] == "first line here\n\nlast line"
    assert (3, 0) in out and line_runs.drop_repeated_runs(empty).count() == 0


def test_license_places_and_notices(spark, empty):
    rows = [(1, "CC-BY cc.by ccby\nall  RIGHTS\nreserved"), (2, None), (3, "intro\nReleased under the MIT License."),
            (4, "Éall rights reserved"), (5, "all rights reserved all rights reserved")]
    out = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id")
    assert [tuple(r)[1:] for r in out.collect()] == [
        (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0), (0, 0, None, None, "", "", 0.0),
        (6, 0, None, None, "", "mit", 1.0), (3, 0, None, None, "", "", 0.0), (6, 2, 0, 3, "reserved", "reserved", 1.0)]
    assert license_scan.scan_licenses(empty).count() == 0


def test_notices_wrapped_over_lines(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n#\n"
           "# modification, are permitted provided that the following conditions\n# are met:")
    apart = "Released under the\n" + "one two three four five\n" * 3 + "MIT License"
    rows = [(1, f"intro\n\n{mit}\nend"), (2, bsd), (3, f"{bsd}\n{mit}"), (4, "\n".join(mit.split())), (5, apart)]
    out = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in out} == {1: "mit-text", 2: "bsd", 3: "bsd,mit-text", 4: "mit-text", 5: ""}


@pytest.mark.parametrize("text", ["a@b.c_x@y.zz@q.ww", "1.2.3.4.5.6.7.8 1.2.3.256", "4111 1111 1111 1111-5",
                                  "+1 (017) 555-7713 +1+222 333 4444", "a@b..c@d.e", "", None])
def test_entities_equal_the_plain_patterns(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}",
                r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]
    valid = [lambda m: True, lambda m: max(map(int, m.split("."))) <= 255,
             lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and personal_data.passes_luhn(d),
             lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15]
    expected = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if valid[k](m[0])]
    assert personal_data.find_entities(text) == sorted(expected, key=lambda s: (s[1], s[0]))


def test_entities_are_counted_by_kind(spark):
    text = "+1 555 010 7713 or 10.0.0.1, 10.0.0.2 and 4111 1111 1111 1111, then a@mail.example"  # all made up
    path = new_output_path(spark, "private")
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    out = personal_data.run_personal_data(spark, path).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, out.collect())) == [(1, 1, 2, 1, 1), (2, 0, 0, 0, 0)]


def test_terms_that_disclose_an_entity(spark):
    # made-up people: one name always stands near one address, in different sentences
    around = list(itertools.permutations(["letter", "office", "garden", "window"], 2))
    rows = [(i, f"{a} zebulon {b} z@mail.example") for i, (a, b) in enumerate(around)]
    rows += [(100 + i, f"{a} and {b} only") for i, (a, b) in enumerate(around * 20)]
    out = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).filter("doc_id = 0")
    spans = out.first()["spans"]
    assert personal_data.sanitize(rows[0][1], spans) == "letter  office [email]"


def _sanitized(spark, rows):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    return [personal_data.sanitize(text, spans[i]) for i, text in enumerate(rows)]


# made-up people and addresses
KNOWN = [f"{a} zebulon {b} z@mail.example" for a, b in itertools.permutations(["letter", "office", "garden", "window"], 2)]
PLAIN = [f"letter from office garden window at {a} or {b}" for a, b in itertools.permutations(WORDS, 2)]


def test_disclosing_terms_go_from_the_whole_text(spark):
    between = " ".join(WORDS * 5)
    rows = [f"{KNOWN[0]} {between} Zebulon", *KNOWN[1:], *PLAIN]
    assert _sanitized(spark, rows)[0] == f"letter  office [email] {between} "


def test_copies_change_no_disclosing_term(spark):
    rows = [*KNOWN, *PLAIN, "window zebulon garden"]
    expected = _sanitized(spark, rows)
    assert expected[0] == "letter  office [email]"
    for copied in (rows[0], rows[-1]):
        assert _sanitized(spark, rows + [copied] * 40)[:len(rows)] == expected


def test_terms_near_an_entity_mentioned_once(spark):
    once = "letter from zebulon at z@mail.example or +1 555 010 7713"
    assert _sanitized(spark, [once, *PLAIN])[0] == "letter from  at [email] or [phone]"


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    parts = {"xa": ["ba", "do", "mi", "lu"], "xb": ["krz", "sch", "eft", "orn"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)), lang)
            for i, lang in enumerate(["xa", "xb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.filter("doc_id % 3 != 1"))
    out = docs.select("doc_id", "lang", language_id.predict(docs, model).alias("f")).select("doc_id", "lang", "f.*").collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in out if r["doc_id"] < 900)
    assert all(r["lang_pred"] == "und" and r["rejected"] for r in out if r["doc_id"] >= 900)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(1500, 16)).astype(np.float32)
    data[100:400] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    index = vector_index.build_index(vectors, shard_rows=500)
    out = vector_index.search(index, vectors.filter("vec_id % 20 = 0")).toPandas()
    found, total = 0, 0
    for query, hits in out.groupby("query_id"):
        scores = data.astype(float) @ data[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(data)), -scores))[:20]
        found, total = found + len(set(best) & set(hits["vec_id"])), total + 20
        assert len(hits) == 20 and query not in set(hits["vec_id"])
        hits = hits.sort_values("rank")
        assert list(hits["rank"]) == list(range(1, 21))
        assert np.allclose(hits["score"], scores[hits["vec_id"]], rtol=1e-12)
        assert list(hits["vec_id"]) == list(hits.sort_values(["score", "vec_id"], ascending=[False, True])["vec_id"])
    assert total == 75 * 20 and found / total >= 0.9


def test_words_far_apart_in_one_line_are_no_notice(spark):
    apart = " filler".join(f"{'  word' * 100} {w}" for w in "released under the mit license".split())
    near = "word " * 300 + "Released under the MIT License" + " word" * 300
    out = license_scan.scan_licenses(spark.createDataFrame([(1, apart), (2, near)], "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in out} == {1: ("", 0.0), 2: ("mit", 1.0)}


def test_emoji_are_no_letters():
    assert language_id.trigram_counts("🎉🎉 👍🏽 123") is None
    assert language_id.trigram_counts("𐐷") is not None and language_id.trigram_counts("字🎉") is not None


def _clashing(spark, names):
    """Made-up rows whose extra columns are called like those that an operator uses."""
    rows = spark.createDataFrame([(1, LONG, "a"), (2, LONG, "b"), (3, "write to z@mail.example", None)],
                                 "doc_id bigint, text string, source string")
    return rows.withColumns({name: F.lit(f"own {name}") for name in names})


def test_extra_columns_keep_their_values(spark):
    shards = _clashing(spark, ["shard", "slot", "bucket", "offset", "_bucket", "n"])
    out = sharding.write_shards(shards, new_output_path(spark, "shards"), n_shards=2)
    assert {(r["bucket"], r["offset"], r["_bucket"], r["n"]) for r in out.collect()} == {
        ("own bucket", "own offset", "own _bucket", "own n")}
    private = _clashing(spark, ["entities", "spans", "row", "_text_id", "found"])
    assert {(r["row"], r["_text_id"], r["found"], len(r["entities"])) for r in
            personal_data.find_personal_data(private).collect()} == {("own row", "own _text_id", "own found", n) for n in (0, 1)}
    clean = personal_data.remove_personal_data(private)
    assert clean.columns == private.columns
    assert {r["doc_id"]: (r["text"], r["spans"]) for r in clean.collect()}[3] == ("  [email]", "own spans")
    runs = _clashing(spark, ["_runs", "_id", "_body", "_cut", "body"])
    assert {(r["_runs"], r["_id"], r["_body"], r["_cut"]) for r in line_runs.drop_repeated_runs(runs).collect()} == {
        ("own _runs", "own _id", "own _body", "own _cut")}
