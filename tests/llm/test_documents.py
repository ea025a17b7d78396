"""Language identification, SimHash groups, repeated passages and decontamination against plain versions."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
import xxhash

from strata.llm import decontamination, language_id, passages, simhash
from strata.operators.materialize import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, words string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, lang="x"):
    """Rows with a column that clashes with names inside the operators."""
    return spark.createDataFrame([(i, t, lang, "own") for i, t in texts], SCHEMA)


def test_decontamination_matches_a_plain_scan(spark):
    rng = random.Random(1)
    items = [(k, prose(rng, n)) for k, n in enumerate((25, 10, 3, 1, 12, 0))] + [(9, None), (10, "W1, w2; W3")]
    texts = [prose(rng, 60) for _ in range(12)] + ["", None, "   ", "x " + items[0][1].upper() + " y", items[2][1], items[4][1][5:], prose(rng, 5000)]
    docs = [(k, t) for k, t in enumerate(texts)] + [(15, texts[15]), (15, texts[15]), (None, texts[15]), (None, "é É W1 w2 w3")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lowered = lambda t: word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))

    def plain(text):
        words, hit, found = lowered(text), set(), set()
        for item, t in items:
            w = lowered(t)
            for run in {tuple(w[i : i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
                for i in range(len(words) - len(run) + 1):
                    if tuple(words[i : i + len(run)]) == run:
                        hit.update(range(i, i + len(run)))
                        found.add(str(item))
        return len(words), len(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination_report(documents(spark, docs), benchmark).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(r) for r in got), key=key) == sorted(((i, *plain(t)) for i, t in docs), key=key)

    kept = decontamination.remove_contaminated(documents(spark, docs), benchmark)
    assert kept.count() == sum(plain(t)[1] == 0 for _, t in docs) and kept.columns == ["doc_id", "text", "lang", "words"]
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(documents(spark, docs[:16]), benchmark).collect()}
    assert all(len(lowered(cut[i])) == len(lowered(t)) - plain(t)[1] for i, t in docs[:16])


def test_simhash_matches_its_definition():
    for text in ("one two  THREE\tfour five one two three", "a b", "Ünï \x0b cödé x y"):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint_of(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


def test_close_pairs_match_all_pairs(spark):
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in list(codes)[:80]:
        for _ in range(3):
            codes.add(code ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = sorted(simhash._signed(c) for c in codes)
    got = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(c,) for c in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    text, other = prose(rng, 300), prose(rng, 300)
    rows = [(7, text), (3, text), (3, text), (5, other), (None, text), (8, None), (9, ""), (None, prose(rng, 50))]
    docs = documents(spark, rows)
    grouped = {(r.doc_id, r.component_id) for r in simhash.group_near_copies(docs).collect()}
    assert {(7, 3), (3, 3), (None, 3), (5, 5), (8, 8), (9, 8), (None, None)} == grouped
    kept = simhash.keep_one_of_each(docs)
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 3, 5, 8] and kept.columns == docs.columns
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_groups_that_share_an_id_keep_a_document_each(spark):
    rng = random.Random(13)
    one, other = prose(rng, 300), prose(rng, 300)
    # One word less moves few bits or none.
    nameless = next((a, b) for a, b in ((t, t.rsplit(" ", 1)[0]) for t in (prose(rng, 2000) for _ in range(50))) if 0 < (simhash.fingerprint_of(a) ^ simhash.fingerprint_of(b)).bit_count() <= 3)
    rows = [(1, one), (1, other), (2, one), (3, other), *((None, t) for t in nameless)]
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(documents(spark, rows)).collect()]
    assert len(kept) == 3 and {(1, one), (1, other)} < set(kept)


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    shared = [prose(rng, n, 10**6) for n in (51, 60, 120)]
    short = prose(rng, 40, 10**6)
    rows, holders = [], set()
    for i in range(60):
        parts = [prose(rng, rng.randrange(5, 200), 10**6)]
        if i % 3 == 0:
            parts += [shared[i // 3 % 3], prose(rng, rng.randrange(5, 90), 10**6)]
            holders.add(i)
        elif i % 3 == 1:
            parts += [short, prose(rng, 30, 10**6)]
        rows.append((i, " ".join(parts)))
    rows += [(100, None), (101, ""), (None, shared[2]), (102, "same " * 3000), (5, rows[5][1])]
    docs = documents(spark, rows)
    found = passages.passage_groups(docs).collect()
    assert {r.doc_id for r in found} | {r.first_doc_id for r in found} == holders
    cleaned = passages.remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    texts = [r.text or "" for r in cleaned.where("doc_id is not null").collect()]
    # At most the words beside a passage that happen to agree go with it.
    assert [sum(s in t for t in texts) for s in shared] == [1, 1, 1] and sum(short in t for t in texts) == 20
    assert passages.passage_groups(docs.limit(0)).count() == 0


def test_every_repeated_window_is_in_a_passage(spark):
    rng = random.Random(17)
    pool = [[f"p{k}w{i}" for i in range(rng.randrange(50, 110))] for k in range(12)]
    texts = []
    for i in range(90):
        words = []
        for passage in rng.sample(pool, 3):
            # Some documents quote a part only, of any length.
            cut = rng.randrange(0, len(passage) - 20) if rng.random() < 0.5 else 0
            stop = rng.randrange(cut + 20, len(passage) + 1) if rng.random() < 0.5 else len(passage)
            words += [f"d{i}x{rng.random()}" for _ in range(rng.randrange(1, 40))] + passage[cut:stop]
        texts.append(words)
    covered = {}
    for r in passages.repeated_passages(documents(spark, [(i, " ".join(w)) for i, w in enumerate(texts)])).collect():
        covered.setdefault(r.doc_id, []).append((r.start, r.stop))
    seen, missed, repeated = set(), 0, 0
    for i, words in enumerate(texts):
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        for k, window in enumerate(windows):
            if window in seen:
                repeated += 1
                missed += any(not any(a <= w < b for a, b in covered.get(i, ())) for w in range(k, k + 50))
        seen.update(windows)
    assert repeated > 1000 and missed == 0


def test_every_copy_within_a_document_goes(spark):
    rng = random.Random(15)
    rows, fresh = [], lambda n: prose(rng, n, 10**6)
    for k in range(20):
        passage = fresh(60)
        rows += [(k, f"{fresh(70)} {passage} {fresh(70)}"), (100 + k, f"{passage} {fresh(300)} {passage} {fresh(200)} {passage}")]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert {(r.doc_id, r.start, r.stop, r.first_doc_id) for r in found} == {(100 + k, at, at + 60, k) for k in range(20) for at in (0, 360, 620)}


def test_only_the_passages_stay_on_disk(spark):
    rng = random.Random(18)
    passage = prose(rng, 60, 10**6)
    docs = documents(spark, [(k, f"{prose(rng, 70, 10**6)} {passage} {prose(rng, 70, 10**6)}") for k in range(6)])
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    found = passages.repeated_passages(docs)
    assert [x.name.split("-")[0] for x in set(folder.iterdir()) - before] == ["found"]
    assert {(r.doc_id, r.start, r.stop) for r in found.collect()} == {(k, 70, 130) for k in range(1, 6)}


def test_a_passage_is_found_though_an_earlier_document_quotes_part_of_it(spark):
    rng = random.Random(16)
    rows, fresh = [], lambda n: prose(rng, n, 10**6)
    for k in range(60):
        passage = fresh(60)
        quote = " ".join(passage.split()[6:46])
        rows += [(k, f"{fresh(60)} {quote} {fresh(60)}"), *((n + k, f"{fresh(60)} {passage} {fresh(60)}") for n in (100, 200, 300))]
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert {(r.doc_id, r.start, r.stop) for r in found} == {(n + k, 60, 120) for k in range(60) for n in (200, 300)}


def test_near_copies_of_a_passage_need_the_similarity():
    words = [f"a{k}" for k in range(100)]
    one_off, many_off = list(words), list(words)
    one_off[50] = "x"
    many_off[10:100:8] = ["y"] * 12
    assert passages.shared_spans(words, one_off) == [(0, 100)]
    assert passages.shared_spans(words, many_off) == []
    assert passages.bands_for(0.95, 0.8) == 2


def test_near_copies_may_have_words_inserted_or_deleted():
    words = [f"a{k}" for k in range(60)]
    longer = [*words[:30], "x", *words[30:]]
    before, after = [f"b{k}" for k in range(40)], [f"c{k}" for k in range(30)]
    assert passages.shared_spans(longer, words) == [(0, 61)]
    assert passages.shared_spans([*before, *words, *after], [*after, *longer, *before]) == [(40, 100)]
    assert passages.shared_spans(words * 2, longer) == [(0, 60), (60, 120)]
    assert passages.shared_spans(["same"] * 3000, ["same"] * 2000)[0] == (0, 2000)


def test_parts_of_a_stretch_count_by_themselves():
    words = [f"a{k}" for k in range(120)]
    x, y = ([f"{c}{k}" for k in range(15)] for c in "xy")
    assert passages.shared_spans([*words[:60], *x, *words[60:]], [*words[:60], *y, *words[60:]]) == [(0, 60), (75, 135)]
    assert passages.shared_spans([*words[:60], *x, *words[60:65]], [*words[:60], *y, *words[60:65]]) == [(0, 60)]
    rng = random.Random(14)
    for _ in range(200):
        runs, at = [], 0
        for k in range(rng.randint(1, 9)):
            gap, n = rng.randint(1, 30) if k else 0, rng.randint(1, 60)
            runs.append((at + gap, at + gap + n, 0, 2 * gap))
            at += gap + n
        passing = {
            (runs[i][0], runs[j][1] + 4)
            for i in range(len(runs))
            for j in range(i, len(runs))
            if runs[j][1] + 4 - runs[i][0] >= 50 and 5 * (n := sum(r[1] - r[0] for r in runs[i : j + 1])) >= 4 * (n + sum(r[3] for r in runs[i + 1 : j + 1]))
        }
        longest = {(a, b) for a, b in passing if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in passing)}
        assert set(passages._similar_parts(passages.np.array(runs), 50, 0.8)) == longest


@pytest.fixture(scope="module")
def languages():
    """Two made-up languages with syllables of their own."""
    rng = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "pf"]}
    return lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))


def test_languages_of_held_out_texts(spark, languages):
    rows = [(i, languages(lang, 60), lang, "") for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language_id.learn_languages(spark.createDataFrame([*rows[:80], (900, None, "aa", ""), (901, "1", "cc", "")], SCHEMA))
    odd = [(500, None, "aa", ""), (501, "", "aa", ""), (502, "12 !?", "bb", ""), (None, languages("bb", 4000), "bb", "")]
    got = {r.doc_id: r.language for r in language_id.identify(spark.createDataFrame([*rows[80:], *odd], SCHEMA), model).collect()}
    assert sum(got[i].lang == lang for i, _, lang, _ in rows[80:]) >= 39
    assert [got[i].lang for i in (500, 501, 502, None)] == ["und", "und", "und", "bb"]
    assert all(0 <= x.score <= 1 for x in got.values())
    assert language_id.learn_languages(spark.createDataFrame([], SCHEMA)) is None


def test_gradients_match_differences(languages):
    import numpy as np

    model = language_id.ByteGru.fresh(["aa", "bb"], 3, 1)
    model.emit, model.recur = [e.astype(np.float64) for e in model.emit], [r.astype(np.float64) for r in model.recur]
    x, wanted = np.random.default_rng(0).integers(97, 110, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        p = model.position_probabilities(x)
        return -np.log(p[:, wanted, np.arange(4)]).mean()

    weights = [model.out, model.bias, model.emit[0], model.recur[0], model.emit[1], model.recur[1]]
    for w, g in zip(weights, model.gradients(x, wanted), strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept = w[at]
        w[at] = kept + 1e-2
        up = loss()
        w[at] = kept - 1e-2
        down = loss()
        w[at] = kept
        assert abs((up - down) / 2e-2 - g[at]) < 0.02 * abs(g[at]) + 1e-4
