"""The Merkle manifest, importance resampling and personal data against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle, personal_data, resampling

DOCS = "doc_id long, source string, text string, root string, spans int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree over runs of three, and the siblings of each node on its way up."""
    beside, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, k in enumerate(at):
            run = level[k - k % 3 : k - k % 3 + 3]
            beside[i].append(("".join(run[: k % 3]), "".join(run[k % 3 + 1 :])))
            at[i] = k // 3
        level = [digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], beside


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2, "b": 1, "ä": 9, "c": 10}, {"a": 244, "b": 730, None: 243}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rng = random.Random(4)
    rows = [(rng.randrange(10**9), source, rng.choice([None, "", "tëxt\n", "x" * 50]), "own", 1) for source, n in sizes.items() for _ in range(n)]
    rows += [(None, next(iter(sizes)), "no id", "own", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = merkle.manifest(docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))))
    got = Counter((r.leaf, tuple(map(tuple, r.proof)), r.subroot, r.root, r.spans) for r in found.collect())

    groups, want = {}, Counter()
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:3]))):
        groups.setdefault(row[1], []).append(leaf_of(row[:3]))
    trees = [plain_tree(groups[s]) for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    root, beside = plain_tree([top for top, _ in trees])
    for (top, inner), outer in zip(trees, beside, strict=True):
        leaves = groups[next(s for s in groups if plain_tree(groups[s])[0] == top)]
        want.update((leaf, tuple(own + outer), top, root, 1) for leaf, own in zip(leaves, inner, strict=True))
    assert got == want
    assert found.where(merkle.folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    changed = merkle.folded_root(merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.lit("changed")), F.col("proof"))
    assert found.where(changed == F.col("root")).count() == 0


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    assert merkle.manifest(spark.createDataFrame([], DOCS).withColumn("leaf", leaf)).count() == 0
    same = spark.createDataFrame([(1, "a", "t", "", 0)] * 4, DOCS).withColumn("leaf", leaf)
    rows = merkle.manifest(same).collect()
    one = leaf_of((1, "t"))
    assert len(rows) == 4 and {r.root for r in rows} == {digest(digest(one, one, one), digest(one))}


def plain_features(text, longest=2):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_draw_matches_a_plain_version(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gämma", "ÉTÉ", "x1", "delta"]
    prose = lambda some, n: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "@"]) for _ in range(n))
    rows = [(i, "s", prose(words[:3] if i % 3 else words[3:], rng.randrange(10, 60)), "", 0) for i in range(80)]
    rows += [(100, "s", None, "", 0), (101, "s", " ,;", "", 0), (102, "s", prose(words, 20_000), "", 0), (None, "s", prose(words, 30), "", 0), rows[0], rows[0]]
    target = [prose(words[3:], 40), None, ""]
    docs, wanted = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.ranked_draw(docs, wanted)

    raw, aim = Counter(), Counter()
    for r in rows:
        raw.update(plain_features(r[2])[1])
    for t in target:
        aim.update(plain_features(t)[1])
    s, t = sum(raw.values()), sum(aim.values())
    want, long_enough = Counter(), []
    for i, _, text, *_ in rows:
        n, found = plain_features(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000)))) for b in found) // max(len(found), 1)
        noise = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        want[i, n, len(found), weight, score] += 1
        if n >= 20:
            long_enough.append((-score, i is not None, i or 0))
    drawn = sorted(long_enough)[: len(long_enough) * 25 // 100]
    rows_found = got.collect()
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in rows_found) == want
    ranked = sorted((r.rank, -r.score, r.doc_id is not None, r.doc_id or 0) for r in rows_found if r["rank"])
    assert [r[1:] for r in ranked] == drawn and [r[0] for r in ranked] == list(range(1, len(drawn) + 1))

    kept = resampling.resample(docs, wanted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i if known else None for _, known, i in drawn}
    assert resampling.ranked_draw(docs.limit(0), wanted).count() == 0


def test_runs_of_three_words_continue_the_checksum():
    text = "One two, THREE fóur  one two three"
    assert sorted(resampling.feature_buckets(text.encode(), 10_000, 3)[1].tolist()) == sorted(plain_features(text, 3)[1])


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= sum(map(str.isdigit, v)) <= 19 and luhn(v)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= sum(map(str.isdigit, v)) <= 15),
}


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (p, ok)) in enumerate(KINDS.items()) for m in re.finditer(p, text or "") if ok(m.group())]
    return ",".join(s for *_, s in sorted(found))


def test_entities_match_plain_patterns(spark):
    # Made-up addresses and numbers, whole and broken.
    rng = random.Random(6)
    parts = ["a.b@c.de", "@", ".", "-", " ", "+", "1", "4111 1111 1111 1111", "4111111111111111", "255.1.2.3", "256.1.1.1", "0001.02.3.4", "+49 (030) 123-45 67", "é", "😀", "\n", "x_y", "%", "a@b", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)]
    texts += [None, "", "a" * 200_000, "1" * 200_000, "1." * 50_000, "a@" + "b." * 50_000 + "c", "+1" + " (" * 50_000, "+1" + " 2" * 50_000]
    docs = spark.createDataFrame([(i, "s", t, "", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.spans for r in docs.select("doc_id", personal_data.described(personal_data.base_spans(F.coalesce("text", F.lit("")))).alias("spans")).collect()}
    assert [got[i] for i, t in enumerate(texts) if len(t or "") < 100_000] == [plain_spans(t) for t in texts if len(t or "") < 100_000]
    assert all(got[i] is not None for i in range(len(texts)))


def test_words_that_reveal_an_entity_are_found_everywhere(spark):
    # Invented people: Quillfeather always stands near one address, Smithers near many, and the imprint is on every third page.
    rng = random.Random(7)
    words = [f"word{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(100)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [f"{prose(20)} {'Imprint: info@site.example. ' if i % 3 == 0 else ''}{prose(20)}" for i in range(600)]
    for i in range(5):
        texts[i * 7 + 1] = f"{prose(20)} Quillfeather, quill@mail.example {prose(20)}"
        texts[i * 7 + 2] = f"{prose(20)} Smithers p{i}@mail.example {prose(20)}"
    texts += [f"Only QUILLFEATHER, {prose(9)}", None, ""] + [f"Copyword copy@mail.example {words[0]}"] * 9
    rows = [(i, "s", t, "own", 3) for i, t in enumerate(texts)] + [(None, "s", texts[1], "own", 3)] * 2
    docs = spark.createDataFrame(rows, DOCS)
    found = personal_data.personal_spans(docs).collect()
    assert len(found) == len(rows)
    terms = Counter(s.value for r in found for s in r.spans if s.kind == personal_data.TERM)
    assert terms == {"Quillfeather": 7, "QUILLFEATHER": 1}
    clean = personal_data.sanitise(docs, removal=2)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert " [TERM], [EMAIL] " in by_id[1] and by_id[600].startswith("Only [TERM], ") and by_id[601] is None and by_id[4] == texts[4]
    assert {r.text for r in personal_data.sanitise(docs, removal=0.5).where("doc_id = 600").collect()} == {texts[600].replace("QUILLFEATHER", "")}
    assert personal_data.personal_spans(docs.limit(0)).count() == 0
