"""Jobs without exact reference SQL, checked against brute force or their stated laws."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components, star_edges
from ledgerline.operators.kmeans import fixed_point_kmeans
from ledgerline.plans import approx, groups, inputs, segments
from ledgerline.sources import tables


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_on_a_long_chain(spark):
    # A chain 1-2-...-40 and an isolated node 99: every chain node belongs to 1.
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [99]], "NODE long")
    edges = spark.createDataFrame([(i + 1, i) for i in range(1, 40)], "A long, B long")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, 99: 99}


def test_components_of_a_long_chain_in_any_order(spark):
    order = list(range(1000))
    random.Random(11).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "A long, B long")
    found = connected_components(spark.range(1000).toDF("NODE"), edges).select("COMPONENT").distinct().collect()
    assert [r["COMPONENT"] for r in found] == [0]


def test_segments_of_few_distinct_points(spark):
    points = spark.createDataFrame([(i, float(i % 3), 1.0) for i in range(30)], "ID int, X double, Y double")
    rows = fixed_point_kmeans(points, ["X", "Y"], 5).collect()
    assert len(rows) == 30 and all(r["DISTANCE"] == 0 for r in rows)
    assert len({(r["X"], r["SEGMENT"]) for r in rows}) == 3
    assert fixed_point_kmeans(points.limit(0), ["X", "Y"], 5).isEmpty()


def test_star_edges_never_pair_all_members(spark):
    members = spark.createDataFrame([(s, "k") for s in range(1, 101)], "SSN long, K string")
    assert star_edges(members, "SSN", "K").count() == 99


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cardholder_identity_groups_match_union_find(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    rows = tables.cardholders(spark, tables_dir).select("SSN", "CREDIT_CARD_NO").collect()
    ssns = {r["SSN"] for r in rows}
    by_card = defaultdict(set)
    for r in rows:
        if r["CREDIT_CARD_NO"] is not None:
            by_card[r["CREDIT_CARD_NO"]].add(r["SSN"])
    pairs = [(min(s), x) for s in by_card.values() for x in s]
    expected_group = _union_find(ssns, pairs)
    cards_of = defaultdict(set)
    for card, members in by_card.items():
        cards_of[expected_group[next(iter(members))]].add(card)
    size = Counter(expected_group.values())
    got = groups.cardholder_identity_groups(spark, tables_dir).collect()
    assert len(got) == len(ssns)
    for r in got:
        g = expected_group[r["SSN"]]
        assert (r["GROUP_ID"], r["GROUP_SSNS"], r["GROUP_CARDS"]) == (g, size[g], len(cards_of[g]))


def test_shared_contact_groups_match_union_find(spark, sf001):
    cu = inputs.customers(spark, sf001).select("SSN", "CUST_PHONE", "CUST_EMAIL").collect()
    ssns = {r["SSN"] for r in cu}
    by_key = defaultdict(set)
    for r in cu:
        phone = r["CUST_PHONE"]
        if phone and phone != "INVALID" and not phone.startswith("(XXX)"):
            by_key["p" + phone].add(r["SSN"])
        email = (r["CUST_EMAIL"] or "").strip(" ").lower()
        if email:
            by_key["e" + email].add(r["SSN"])
    pairs = [(min(s), x) for s in by_key.values() for x in s]
    expected = _union_find(ssns, pairs)
    size = Counter(expected.values())
    got = groups.shared_contact_groups(spark, sf001).collect()
    assert {r["SSN"]: (r["GROUP_ID"], r["GROUP_SIZE"]) for r in got} == {
        s: (g, size[g]) for s, g in expected.items()}


def test_spend_segments_are_a_kmeans_fixed_point(spark, sf001):
    shares = segments.spend_shares(inputs.transactions(spark, sf001)).collect()
    result = {r["CUST_CC_NO"]: (r["SEGMENT"], r["DISTANCE"])
              for r in segments.customer_spend_segments(spark, sf001).collect()}
    assert set(result) == {r["CUST_CC_NO"] for r in shares}
    feats = [f"S_{c}" for c in segments.CATEGORIES]
    members = defaultdict(list)
    for r in shares:
        members[result[r["CUST_CC_NO"]][0]].append([r[f] for f in feats])
    assert sorted(members) == [0, 1, 2, 3, 4]
    centres = {k: [sum(col) / len(v) for col in zip(*v)] for k, v in members.items()}
    for r in shares:
        vec = [r[f] for f in feats]
        seg, dist = result[r["CUST_CC_NO"]]
        d = [math.dist(vec, centres[k]) for k in range(5)]
        assert abs(d[seg] - dist) < 1e-9
        assert d[seg] <= min(d) + 1e-9


def _auc(scored):
    pos = [p for p, y in scored if y == 1]
    neg = [p for p, y in scored if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_sketches_are_within_bounds(spark, sf001):
    txns = inputs.transactions(spark, sf001)
    exact_cards = dict(txns.where(F.col("TXN_MONTH").isNotNull() & F.col("CUST_CC_NO").isNotNull())
                       .groupBy("TXN_MONTH").agg(F.countDistinct("CUST_CC_NO")).collect())
    for r in approx.approx_distinct_cards_by_month(spark, sf001).collect():
        assert abs(r["APPROX_CARDS"] - exact_cards[r["TXN_MONTH"]]) <= 0.05 * exact_cards[r["TXN_MONTH"]]
    raw = tables.card_txns(spark, sf001)
    n = raw.count()
    counts = dict(raw.groupBy("CREDIT_CARD_NO").count().collect())
    heavy = dict(approx.approx_heavy_cards(spark, sf001).collect())
    for card, c in counts.items():
        if card is not None and c >= 0.01 * n:
            assert card in heavy
    for card, c in heavy.items():
        assert counts[card] >= 0.009 * n and abs(c - counts[card]) <= 0.001 * n
    values = defaultdict(list)
    for r in raw.where(F.col("TRANSACTION_VALUE").isNotNull()).select(
            "TRANSACTION_TYPE", "TRANSACTION_VALUE").collect():
        values[r[0]].append(r[1])
    for r in approx.approx_spend_quantiles_by_type(spark, sf001).collect():
        vs = sorted(values[r["TRANSACTION_TYPE"]])
        assert r["N"] == len(vs)
        tol = max(1, 0.01 * len(vs))
        for col, p in (("P50", 0.5), ("P90", 0.9), ("P99", 0.99)):
            target = math.ceil(p * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        assert r["P50"] <= r["P90"] <= r["P99"]


def test_loan_model_holds_up_on_held_out_applications(spark, data_root):
    from ledgerline.operators.approval_model import fit_approval_model, score_applications
    apps = tables.loan_apps(spark, os.path.join(data_root, "sf0.1"))
    ids = apps.select("Application_ID").distinct()
    held_ids = ids.sample(fraction=0.25, seed=17)
    held = apps.join(held_ids, "Application_ID", "left_semi")
    train = apps.join(held_ids, "Application_ID", "left_anti")
    scored = score_applications(fit_approval_model(train), held).join(
        held.select("Application_ID", "Application_Status").distinct(), "Application_ID")
    rows = [(r["PROB_APPROVED"], int(r["Application_Status"] == "Y"), r["PREDICTED"],
             r["Application_Status"]) for r in scored.collect() if r["Application_Status"] in ("Y", "N")]
    assert len(rows) > 500
    assert _auc([(p, y) for p, y, _, _ in rows]) >= 0.70
    hits = sum(pred == label for _, _, pred, label in rows)
    assert hits >= max(Counter(label for *_, label in rows).values())
