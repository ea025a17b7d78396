"""Pieces, token shards, code search, URL lists and classifiers against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import hamming_search, piece_lattice, quality, toxicity, url_lists, wavelet_tokens
from strata.llm.tokenizer_files import vocabulary
from strata.operators.materialize import scratch_path

ODD = ["", None, " ", "a", "  a \n\n b\t\tc ", "▁x ▁▁ y", "€　𝔘x² _a.b", "z" * 3000, "\n", "It's. İx ΑΣ é <|endoftext|> 12.5", "The cat sat. " * 400]


def test_pieces_decode_to_the_text_and_depend_on_the_key_only(spark):
    rows = [(i, t, "own") for i, t in enumerate(ODD)] + [(3, "a", "own"), (None, "the same text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    model = vocabulary("piece_bpe_32k.model")
    found = piece_lattice.decode_pieces(piece_lattice.encode_pieces(docs, model), model).collect()
    assert all(r.decoded == r.text for r in found) and len(found) == len(rows)
    again = piece_lattice.encode_pieces(docs.repartition(3), model).collect()
    assert {(r.doc_id, tuple(r.pieces or ())) for r in found} == {(r.doc_id, tuple(r.pieces or ())) for r in again}


def test_sampled_paths_have_their_exact_probability():
    lattice = piece_lattice.PieceLattice(vocabulary("piece_bpe_32k.model"))
    piece = {b.decode(): i for i, b in enumerate(lattice.bytes_of) if i > 258}
    word = " the"

    def paths(rest):
        return [[]] if not rest else [[piece[rest[:n]], *p] for n in range(1, len(rest) + 1) if rest[:n] in piece for p in paths(rest[n:])]

    weight = {tuple(p): np.exp(sum(lattice.log_weight[i] for i in p)) for p in paths(word)}
    ids, sizes = lattice.sample(["the"] * 20000, np.arange(20000))
    drawn = {}
    for part in np.split(ids, np.cumsum(sizes)[:-1]):
        drawn[tuple(part.tolist())] = drawn.get(tuple(part.tolist()), 0) + 1
    assert set(drawn) <= set(weight)
    for path, w in weight.items():
        assert drawn.get(path, 0) / 20000 == pytest.approx(w / sum(weight.values()), abs=0.015)


def test_words_kept_between_texts_change_nothing(monkeypatch):
    model = vocabulary("piece_bpe_32k.model")
    texts = [f"the word{k} and {k * 7919} ünder_{k % 5}  the" for k in range(60)] + [""]
    keys = np.arange(len(texts))
    whole, sizes = piece_lattice.PieceLattice(model).sample(texts, keys)
    # So few words are kept that every call but the first has to start again.
    monkeypatch.setattr(piece_lattice, "KEPT_WORDS", 15)
    lattice = piece_lattice.PieceLattice(model)
    parts = [lattice.sample(texts[k : k + 4], keys[k : k + 4]) for k in range(0, len(texts), 4)]
    assert np.array_equal(np.concatenate([p for p, _ in parts]), whole) and np.array_equal(np.concatenate([n for _, n in parts]), sizes)


def test_pieces_are_spelled_without_a_python_object_for_each():
    spelled = [b" a", b"b", "é".encode()]
    lists = pa.array([[0, 1], None, [], [2], [0, 2] * 200_000], pa.list_(pa.int32()))
    assert piece_lattice.spelled_texts(lists.slice(0, 4), spelled) == ["ab", None, "", ""]
    assert piece_lattice.spelled_texts(lists.slice(1, 2), spelled) == [None, ""]

    def seconds(f):
        start = time.process_time()
        f()
        return time.process_time() - start

    # Arrow makes an object of its own for each number of a list that it turns into Python's.
    assert min(seconds(lambda: piece_lattice.spelled_texts(lists, spelled)) for _ in range(3)) < min(seconds(lambda: [x.as_py() for x in lists]) for _ in range(3))


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(0)
    for values in (rng.integers(0, 49408, 3000), rng.integers(0, 3, 1500), np.zeros(600, int), np.zeros(0, int), np.array([70000, 1])):
        plain = values.astype(np.uint32)
        matrix = wavelet_tokens.WaveletMatrix.from_bytes(wavelet_tokens.WaveletMatrix.build(plain).to_bytes())
        assert (matrix.values() == plain).all() and matrix.count(99999) == 0
        for i in range(0, len(plain), 97):
            v, places = int(plain[i]), np.flatnonzero(plain == plain[i])
            assert matrix[i] == v and matrix.count(v) == len(places) and matrix.count(v, i) == (places < i).sum()
            assert matrix.locate(v, int((places < i).sum())) == i


def test_shards_hold_what_the_tokenizer_says(spark):
    from tokenizers import Tokenizer

    definition = vocabulary("word_bpe_49k.json").decode()
    rows = [(50 - i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (7, "twice"), (7, "twice")]
    path = scratch_path(spark, "test-shards")
    wavelet_tokens.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), definition, path, shard_tokens=100)
    got = sorted(wavelet_tokens.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    tokenizer, place = Tokenizer.from_str(definition), 0
    text = dict(rows)
    for r in got:
        ids = [*tokenizer.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (place, len(ids), ids)
        place += len(ids)


def test_texts_may_hold_more_words_than_are_kept(monkeypatch):
    definition = vocabulary("word_bpe_49k.json").decode()
    texts = [["a few words"], [f"one{chr(97 + k)} {k} few" for k in range(20)], ["few words"]]
    wanted = [wavelet_tokens.WordTokenizer(definition).encode(t)[0].tolist() for t in texts]
    monkeypatch.setattr(wavelet_tokens.WordTokenizer, "KEPT_WORDS", 5)
    tokenizer = wavelet_tokens.WordTokenizer(definition)
    assert [tokenizer.encode(t)[0].tolist() for t in texts] == wanted
    assert len(tokenizer.number) == 2


def test_frequent_words_stay_known_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(wavelet_tokens.WordTokenizer, "KEPT_WORDS", 4)
    words = wavelet_tokens.WordTokenizer(vocabulary("word_bpe_49k.json").decode())
    plain, asked = words.tokenizer, []

    class Recorded:
        def encode(self, text, **options):
            asked.extend(text.split(" "))
            return plain.encode(text, **options)

        def encode_batch(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch(texts, **options)

    words.tokenizer = Recorded()
    for k in range(97, 117):
        ids, sizes = words.encode([f"often often rare{chr(k)} {k}"])
        assert ids.tolist() == [*plain.encode(f"often often rare{chr(k)} {k}", add_special_tokens=False).ids, 1] and sizes.tolist() == [len(ids)]
    assert asked.count("often") == 1 and len(words.number) < 8


def test_words_are_learnt_without_the_signs_behind_them():
    words = wavelet_tokens.WordTokenizer(vocabulary("word_bpe_49k.json").decode())
    signs = [".", "...", "***", "!?", "(1)", "'s"]
    texts = [f"{word}{sign}\tпривет{sign}" for word in ("often", "Seldom", "never") for sign in ["", *signs]]
    ids, _ = words.encode(texts)
    assert ids.tolist() == [i for t in texts for i in (*words.normalizing.encode(t, add_special_tokens=False).ids, 1)]
    assert len(words.number) == 4 + len(signs)


def test_letters_with_several_forms_get_the_tokenizers_ids():
    words = wavelet_tokens.WordTokenizer(vocabulary("word_bpe_49k.json").decode())
    for text in ["J\u030c, j\u030c.", "İ, i\u0307!", "E\u0301. É.", "ΑΣ. ας", "<|ENDOFTEXT|> A.", "A.<|endoftext|>B."]:
        assert words.encode([text])[0].tolist() == [*words.normalizing.encode(text, add_special_tokens=False).ids, 1]


def test_nearest_codes_match_a_full_scan(spark):
    rng = random.Random(6)
    codes = [rng.getrandbits(64) for _ in range(300)]
    codes += [codes[0]] * 30 + [c ^ 1 << rng.randrange(64) for c in codes[:60]]
    signed = [(i, c - (1 << 63)) for i, c in enumerate(codes)]
    table = spark.createDataFrame(signed, "id long, code long")
    got = hamming_search.nearest_codes(table, table.where("id % 40 = 0"), k=5).collect()
    want = set()
    for q, a in signed[::40]:
        others = sorted((((a ^ b) & (1 << 64) - 1).bit_count(), i) for i, b in signed if i != q)
        want |= {(q, n, i, d) for n, (d, i) in enumerate(others[:5], 1)}
    assert {tuple(r) for r in got} == want
    few = table.where("id < 3")
    assert hamming_search.nearest_codes(few, few.where("id = 0"), k=5).count() == 2
    assert hamming_search.nearest_codes(few.limit(0), few.limit(0)).count() == 0


@pytest.mark.parametrize("many", [1_000_000, 100])
def test_far_neighbours_are_found_in_few_jobs(spark, monkeypatch, many):
    for name, value in {"FIRST_SAMPLE": 60, "GROWTH": 4, "BLOCK_ROWS": 2500, "PAIRS_AT_ONCE": 1000, "MANY_CODES": many}.items():
        monkeypatch.setattr(hamming_search, name, value, raising=False)
    rng = random.Random(7)
    # Half of the codes share their last 16 bits.
    signed = [(i, (rng.getrandbits(64) >> 16 << 16 if i % 2 else rng.getrandbits(64)) - (1 << 63)) for i in range(1500)]
    table = spark.createDataFrame(signed, "id long, code long")
    spark.sparkContext.setJobGroup(f"far-{many}", "")
    try:
        got = hamming_search.nearest_codes(table, table.where("id % 50 = 0"), k=4).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    want = set()
    for q, a in signed[::50]:
        others = sorted((((a ^ b) & (1 << 64) - 1).bit_count(), i) for i, b in signed if i != q)
        want |= {(q, n, i, d) for n, (d, i) in enumerate(others[:4], 1)}
    assert {tuple(r) for r in got} == want
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"far-{many}")) < 50


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    entries = [("bad", "Evil.example", "add", day(3)), ("bad", "evil.example", "add", day(4)), ("bad", "evil.example", "remove", day(10)), ("ads", "http://ok.example/ads/", "add", day(1)), (None, None, "add", day(1)), ("bad", "x.example", None, day(1))]
    captures = [
        ("https://www.evil.example:8080/a?b", day(2), []),
        ("https://www.evil.example:8080/a?b", day(3), ["bad"]),
        ("http://user@EVIL.example", day(9), ["bad"]),
        ("http://evil.example/", day(10), []),
        ("http://notevil.example/", day(5), []),
        ("https://ok.example/ads/1.html", day(5), ["ads"]),
        ("https://ok.example/adsense", day(5), []),
        (None, day(5), []),
        ("http://evil.example/", None, []),
    ]
    rows = spark.createDataFrame([(u, t, k) for k, (u, t, _) in enumerate(captures)] * 2, "url string, fetched_at timestamp, value long")
    log = spark.createDataFrame(entries, "list string, value string, action string, dated timestamp")
    got = url_lists.apply_lists(rows, log).collect()
    assert len(got) == 2 * len(captures) and all(r.blocked_by == captures[r.value][2] for r in got)
    assert url_lists.apply_lists(rows, log.limit(0)).where(F.size("blocked_by") > 0).count() == 0


def test_toxic_stems_are_learnt(spark):
    """Made-up words stand for insults."""
    rng = random.Random(8)
    plain = lambda n: " ".join("".join(rng.choices(["ka", "to", "mi", "ru", "sel"], k=3)) for _ in range(n))
    rows = [(i, f"{plain(40)} grumf{plain(1)} {plain(40)}" if i % 3 == 0 else plain(90)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "Grumfka")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (401, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()}
    assert all((score[i] >= 0.3) == (i % 3 == 0) for i in range(400, 600)) and score[900] == score[901] < 0.3
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 1")) is None


def test_rare_toxic_stems_are_learnt(spark):
    """Made-up words stand for insults; each is in a tenth of the toxic documents."""
    rng = random.Random(12)
    plain = lambda n: " ".join("".join(rng.choices(["ka", "to", "mi", "ru", "sel"], k=3)) for _ in range(n))
    stems = ["grumf", "blozz", "wexny", "chulp", "dwabb", "fyngo", "jaxxy", "quold", "vhipp", "zeggy"]
    rows = [(i, f"{plain(20)} {stems[i // 3 % 10]} {plain(20)}" if i % 3 == 0 else plain(41)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int"))
    scores = model.scores([t for _, t in rows[400:]])
    assert [s >= 0.3 for s in scores] == [i % 3 == 0 for i in range(400, 600)]


def test_quality_of_held_out_documents(spark):
    rng = random.Random(9)
    good = lambda: " ".join("".join(rng.choices(["ka", "to", "mi"], k=rng.randint(1, 4))) for _ in range(60)) + "."
    rows = [(i, good() if i % 2 else "BUY!! NOW!! | " * rng.randint(20, 60), f"s{i % 2 if i % 5 else 2}", "en", 500) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 401 and all((got[i].score >= 0.5) == bool(i % 2) for i in range(200, 400))
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_repeated_slashes_and_clashing_columns_change_no_verdict(spark):
    at = "2024-05-01 00:00:00"
    rows = [("https://ok.example/a//b/c", at, "own", "own"), ("https://ok.example/a/b", at, "own", "own"), ("https://ok.example/a", at, "own", None)]
    captures = spark.createDataFrame(rows, "url string, fetched_at string, _url string, _lists string")
    entries = spark.createDataFrame([("ads", "ok.example/a//b", "add", "2024-01-01")], "list string, value string, action string, dated string")
    found = url_lists.apply_lists(captures, entries)
    assert found.columns == [*captures.columns, "blocked_by"]
    assert {r.url: r.blocked_by for r in found.collect()} == {rows[0][0]: ["ads"], rows[1][0]: ["ads"], rows[2][0]: []}
