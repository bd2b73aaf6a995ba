"""Clustering, resampling and toxicity scores against plain versions. All texts and vectors are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from ventasol.llm import clustering, quality, resampling, toxicity, urls

TEXTS = "doc_id long, text string, score string, weight string, place string, found string"


def clusters(vectors, k, rounds, seed):
    """(cluster, distance) per id by Lloyd's algorithm on Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:k]]
    for turn in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        best = [d.index(min(d)) for d in far]
        if turn < rounds:
            for c in range(len(centroids)):
                own = [v for (_, v), b in zip(kept, best) if b == c]
                centroids[c] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[c]
    return {i: (b, d[b]) for (i, _), b, d in zip(kept, best, far)}, centroids


def test_clusters_equal_exact_integer_distances(spark):
    pick = random.Random(1)
    vectors = [(i, [pick.gauss(i % 5, 0.7) * 10 ** pick.randint(-2, 1) for _ in range(64)]) for i in range(150)]
    vectors += [(200 + i, vectors[0][1]) for i in range(60)]  # a third of all rows is one vector
    vectors += [(300, [0.0] * 64), (301, [-0.0001] * 64), (302, None), (303, []), (304, [1.0] * 63), (305, [1.0] * 65),
                (306, [1.0] * 63 + [None]), (307, [float("nan")] + [0.0] * 63), (308, [float("inf")] + [0.0] * 63)]
    schema = "vec_id long, embedding array<double>, cluster string, ids string"
    df = spark.createDataFrame([(*v, "x", None) for v in vectors], schema).repartition(3)
    found = {r.vec_id: r for r in clustering.cluster(df, k=8, rounds=4, seed=3).collect()}
    expected, centroids = clusters(vectors, 8, 4, 3)
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == expected
    for i, r in found.items():
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    few = clustering.cluster(df.where("vec_id < 3"))
    assert {(r.cluster, r.distance) for r in few.collect()} == {(0, 0), (1, 0), (2, 0)}
    assert clustering.cluster(df.limit(0)).count() == 0


def test_resampling_equals_plain_formulas(spark):
    pick = random.Random(2)
    words = ["".join(pick.choice("aBcé1") for _ in range(pick.randint(1, 9))) for _ in range(300)]
    text = lambda n: pick.choice([" ", ", ", "\0"]).join(pick.choice(words) for _ in range(n))
    docs = {i: text(pick.randint(1, 60)) for i in range(200)}
    docs |= {i: docs[0] + " " + docs[1] for i in range(200, 260)} | {300: None, 301: "", 302: "?!", 303: "a", 304: "x" * 70_000 + " y z", 305: text(4000)}
    target = [text(30), text(5), None, "A"]

    def buckets(t):
        found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]

    held = {i: buckets(t) for i, t in docs.items()}
    s, t = [0] * 10_000, [0] * 10_000
    for total, all_texts in ((s, docs.values()), (t, target)):
        for one in all_texts:
            for b in buckets(one)[1]:
                total[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    expected = {}
    for i, (_, found) in held.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long = sorted((i for i, (n, _) in held.items() if n >= 20), key=lambda i: (-expected[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(long[:30 * len(long) // 100])}

    df = spark.createDataFrame([(i, x, "x", None, "y", "z") for i, x in docs.items()], TEXTS).repartition(5)
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    found = {r.doc_id: r for r in resampling.resample(df, wanted, percent=30).collect()}
    assert {i: (r.n_features, r.weight, r.score) for i, r in found.items()} == expected
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == rank
    assert resampling.resample(df.limit(0), wanted).count() == 0
    assert all(r.weight == 0 for r in resampling.resample(df.where("doc_id in (300, 301, 302)"), wanted.limit(0)).collect())


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("abdelmnorst") for _ in range(pick.randint(3, 9))) for _ in range(400)]
    insults = ["dunce", "nitwit", "knucklehead", "ratbag", "blockhead"]
    rows = []
    for i in range(900):
        text = [pick.choice(words) for _ in range(pick.randint(5, 80))]
        toxic = int(i % 4 == 0)
        for _ in range(2 * toxic):
            text.insert(pick.randrange(len(text)), pick.choice(insults) + pick.choice(["", "s", "ish"]))
        rows.append((i, " ".join(text), "x", None, "y", "z", toxic))
    rows += [(1000, None, "x", None, "y", "z", None), (1001, "", "x", None, "y", "z", 0), (1002, "b " * 600_000 + "nitwit dunce!", "x", None, "y", "z", None)]
    df = spark.createDataFrame(rows, TEXTS + ", toxic int").repartition(3)
    # One label in thirty is wrong.
    known = df.where("doc_id % 3 > 0").selectExpr("doc_id", "if(doc_id % 30 = 1, 1 - toxic, toxic) toxic")
    found = {r.doc_id: r.score for r in toxicity.score(df, known).collect()}
    assert len(found) == len(rows) and all(0 <= x <= 1 for x in found.values())
    held_out = [r for r in rows if r[0] % 3 == 0 and r[-1] is not None]
    assert np.mean([(found[r[0]] >= 0.5) == r[-1] for r in held_out]) > 0.97
    assert found[1002] >= 0.5 > found[1000] == found[1001]
    assert {r.score for r in toxicity.score(df, known.limit(0)).collect()} == {0.0}
    assert toxicity.score(df.limit(0), known).count() == 0


def test_label_model_outvotes_wrong_labels():
    pick = np.random.default_rng(4)
    truth = pick.random(4000) < 0.3
    voters = np.column_stack([np.where(truth, pick.random(4000) < 0.8, pick.random(4000) < 0.02) for _ in range(5)])
    voters = np.column_stack([voters, voters[:, :1]])  # one voter repeats another
    wrong = pick.random(4000) < 0.03
    found = toxicity.posterior(voters, (truth ^ wrong).astype(float)) > 0.5
    assert (found == truth).mean() > 0.995


def test_urls_next_to_blocked_ones_stay_allowed(spark):
    rules = {"net/": urls.BLOCK, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}
    rows = [f"http://shop{i % 7}.example.com/{lang}/page{i}" for i in range(60) for lang in ("de", "fr", "es")]
    rows += [f"http://pills{i % 5}-cheap.net/buy/{i}" for i in range(60)] + [f"http://news.site{i % 5}.org/fr/{i}" for i in range(60)]
    rows += ["http://pills9-cheap.com/buy/1", "http://news.example.org/de/1"]
    found = urls.judge(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()
    verdict = {r.host + r.path: r.verdict for r in found}
    assert {v for k, v in verdict.items() if "example.com/de/" in k} == {urls.BLOCK}
    assert {v for k, v in verdict.items() if "example.com/fr/" in k or "example.com/es/" in k} == {urls.ALLOW}
    assert verdict["pills9-cheap.com/buy/1"] == urls.BLOCK and verdict["news.example.org/de/1"] == urls.ALLOW


def test_long_words_are_measured_in_characters():
    latin, tamil = "reading makes everyone wiser over time ", "\u0bb5\u0bbe\u0b9a\u0bbf\u0baa\u0bcd\u0baa\u0bc1 \u0b85\u0bb1\u0bbf\u0bb5\u0bc1 "
    votes = quality.measure(pa.array([latin * 20, tamil * 20, "a" * 30 + " " + "b" * 30]))["votes"]
    position = len(quality.RULES) - 1 - [r[0] for r in quality.RULES].index("long_words")
    assert [int(v) // 3 ** position % 3 for v in votes] == [quality.GOOD, quality.GOOD, quality.BAD]
