"""Quality rules and vector clusters against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from ledgerline.llm import clusters, quality_rules
from tests.llm.texts import SCHEMA, odd_documents, prose


def plain_measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)})}


def test_measures_equal_a_plain_version(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "b", "c|", "\n", "\n\n", "é", "\xa0", "\t", "1"], k=rng.randint(0, 40))) for _ in range(200)]
    docs = spark.createDataFrame([(None if i == 5 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for table in (docs, odd_documents(spark)):
        found = quality_rules.ledger(table).select("row.doc_id", *quality_rules.MEASURES, "failed").collect()
        names = list(plain_measures(""))
        want = [(str(r["doc_id"]), *plain_measures(r["text"]).values()) for r in table.collect()]
        assert sorted((str(r["doc_id"]), *(r[c] for c in names)) for r in found) == sorted(want)
    assert quality_rules.ledger(spark.createDataFrame([], SCHEMA)).collect() == []


def test_policies_and_ablation(spark):
    good, junk = prose(1, 200), " | ".join(prose(2, 200).split())
    texts = [good, prose(3, 100), "too short", " ".join(["again and again"] * 40), junk, "", "SHOUT IT OUT " * 3]
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    kept = {p: {r[0] for r in rows.where(quality_rules.passes(p)).select("row.doc_id").collect()} for p in quality_rules.POLICIES}
    assert kept == {"base": {0, 1, 4}, "1": {0, 1}}
    failed = [r["failed"] for r in rows.collect()]
    for policy, names in quality_rules.POLICIES.items():
        bits = {name: 1 << i for i, (name, _) in enumerate(quality_rules.RULES) if name in names}
        want = {(name, sum(f & bit > 0 for f in failed), sum(f & sum(bits.values()) == bit for f in failed)) for name, bit in bits.items()}
        assert {tuple(r) for r in quality_rules.ablation(rows, policy).collect()} == want


def plain_clusters(rows, k, rounds):
    """Lloyd's rounds over (id, vector) in exact whole numbers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def near(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centre)), i) for i, centre in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for _, v in kept if near(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(own, centroids)]
    return sorted((str(i), near(v)[1], near(v)[0]) for i, v in kept), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 3, 0.2) for _ in range(5)]) for i in range(60)]
    rows += [(100, rows[0][1]), (101, rows[0][1]), (7, rows[8][1]), (7, rows[8][1]), (None, [0.5, -0.5, 0.0, -0.001, 2.0])]
    unusable = [(200, None), (201, []), (202, [1.0] * 4), (203, [1.0, 2.0, 3.0, 4.0, None]), (204, [math.nan] * 5), (205, [math.inf] * 5), (206, [1e30] * 5)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + unusable], "vec_id long, embedding array<double>, cluster int, numbers string")
    for k in (4, 100):
        found, centroids = clusters.cluster(table, size=5, k=k, rounds=3)
        assert (sorted((str(r[0]), r[1], r[2]) for r in found.collect()), centroids) == plain_clusters(rows, k, 3)


def test_clusters_of_nothing(spark):
    found, centroids = clusters.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.columns == ["vec_id", "cluster", "distance"] and found.collect() == [] and centroids == []
