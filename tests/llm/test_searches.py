"""Secrets, licenses, benchmark passages and boilerplate against plain Python versions."""

from __future__ import annotations

import re

import pytest

from ledgerline.llm import boilerplate, contamination, licenses, secret_scan
from tests.llm.texts import odd_documents, prose, words

#: Made up for the test: none of these was ever a credential.
SECRETS = ["password = 'hunter2hunter2'", "secret=token: abcdefgh", "Token:ab api_key:\"xyz_12345\"", "AKIA" + "Z9" * 9, "AKIA12",
           "deadbeef" * 4 + "g", "é API-KEY=abcdefgh", "apikey=  abc=def.gh", "ghp_" + "a1B2" * 10, "-----BEGIN RSA PRIVATE KEY-----"]


def plain_spans(text: str) -> list[tuple[int, int, str, int]]:
    assign = r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_secret_places(spark):
    texts = [*SECRETS, " ".join(SECRETS), "\U0001F600 " + "\n".join(SECRETS * 3), "", None]
    files = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "path int, text string").unionByName(
        odd_documents(spark).selectExpr("cast(doc_id as int) as path", "text"))
    for r in secret_scan.findings(files, secret_scan.scan(files)).collect():
        base = [tuple(x) for x in r["found"] if x["kind"] in secret_scan.BASE_KINDS]
        assert base == sorted(plain_spans(r["row"]["text"] or ""))


def test_ledger_scans_only_what_is_new(spark):
    old = spark.createDataFrame([("a", SECRETS[0]), ("b", SECRETS[0]), ("c", "clean")], "path string, text string")
    ledger = secret_scan.scan(old)
    assert ledger.count() == 2 * len(secret_scan.RULES)
    new = old.unionByName(spark.createDataFrame([("d", SECRETS[3])], old.schema))
    assert {r["rule"] for r in secret_scan.scan(new, ledger).collect()} == {r.id for r in secret_scan.RULES}
    assert secret_scan.scan(new, ledger).select("blob").distinct().count() == 1
    changed = (*secret_scan.RULES[:-1], secret_scan.Rule("web_token", 2, "eyJ.+"))
    assert {r["rule"] for r in secret_scan.scan(old, ledger, changed).collect()} == {"web_token@2"}


def test_license_phrases_and_changed_notices(spark):
    texts = ["Licensed under CC BY-NC 4.0. cc, BY", "All rights reserved. all Rights\nreserved", "GENERAL PUBLIC LICENSE",
             "Licensed under the new Apache License, Version 2.0.", "released under the MIT", "under the license", "LicKense ccK by", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").unionByName(
        odd_documents(spark).selectExpr("cast(doc_id as int)", "text"))
    rows = licenses.find(docs.withColumn("copy", docs.text)).collect()
    assert len(rows) == docs.count()
    labels = {}
    for r in rows:
        ws = words(r["row"]["copy"])
        assert r["n_words"] == len(ws)
        for number, notice in enumerate(licenses.NOTICES[:3]):
            size = len(notice.words)
            want = [i for i in range(len(ws)) if ws[i:i + size] == notice.words]
            assert sorted(s for x in r["found"] if x["notice"] == number for s in x["exact"]) == want
        labels[r["row"]["copy"]] = {licenses.NOTICES[x["notice"]].label for x in r["found"]}
    assert labels[texts[3]] == {"apache-2.0"} and labels[texts[4]] == {"mit"} and labels[texts[5]] == set()


def test_license_notices_need_their_words_in_order_and_close_together(spark):
    notice = licenses.NOTICES[3].words
    scattered = " ".join(f"{a} {b} banana" for a, b in zip(notice, notice[1:]))
    backwards = " ".join(f"{a} {b}" for a, b in reversed(list(zip(notice, notice[1:]))))
    none = [scattered, backwards, "The MIT students met under the bridge. Their plans were released under pressure."]
    near = [" ".join([*notice[:i], *notice[i + 1:]]) for i in range(len(notice))]
    near += [" ".join([*notice[:i], "new", *notice[i:]]) for i in range(len(notice))]
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {t} {prose(i + 50, 20)}") for i, t in enumerate(none + near)], "doc_id int, text string")
    found = {r["row"]["doc_id"]: {licenses.NOTICES[x["notice"]].label for x in r["found"]} for r in licenses.find(docs).collect()}
    assert [found[i] for i in range(len(found))] == [set()] * len(none) + [{"apache-2.0"}] * len(near)


@pytest.mark.parametrize("block_words", [500_000, 40])
def test_contamination(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    items = [(1, prose(31, 30)), (2, prose(31, 30)), (3, "only four words here"), (4, None), (5, ""), (None, prose(32, 15)), (6, "the " * 12)]
    inside = prose(31, 30).split()
    texts = [" ".join(inside[:9]), " ".join(inside[:10]).upper(), f"{prose(33, 20)} {' - '.join(inside[5:22])} end", "Only FOUR words, here",
             "only four words", "the " * 30, prose(32, 15) * 2, None, "", prose(34, 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    windows = {}
    for i, t in items:
        ws = words(t)
        for at in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[at:at + 10]), set()).add("" if i is None else str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination.search(docs, benchmark).collect():
        ws, hit, found = words(r["row"]["text"]), set(), set()
        for window, ids in windows.items():
            for at in range(len(ws) - len(window) + 1):
                if tuple(ws[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids
        ranges = r["found"]["hits"]
        assert {i for a, b in zip(ranges[::2], ranges[1::2]) for i in range(a, b)} == hit
        assert (r["found"]["n_words"], r["found"]["items"]) == (len(ws), sorted(found))


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_boilerplate_lines(spark, monkeypatch, broadcast):
    monkeypatch.setattr(boilerplate, "MAX_BROADCAST", broadcast)
    pages = [(i, "a", f"Menu\n\nText {i}\nMenu" if i < 6 else f"Text {i}") for i in range(40)]
    pages += [(i, "b", "Menu\nonce") for i in range(50, 54)] + [(60 + i, "a", "Copied page") for i in range(20)]
    pages += [(90, None, "Menu"), (91, "a", None), (92, "a", "")]
    frame = spark.createDataFrame(pages, "doc_id int, source string, text string")
    got = {r["doc_id"]: r["text"] for r in boilerplate.drop_repeated_lines(frame).collect()}
    assert got == {i: f"\nText {i}" if i < 6 else t for i, _, t in pages}


def test_dropped_lines_are_counted(spark):
    pages = [(i, "a", "Menu") for i in range(3)] + [(i, "a", f"Menu\n\nText {i}\nMenu") for i in range(3, 9)] + [(9, "a", ""), (10, "a", None), (11, None, "Menu")]
    frame = spark.createDataFrame(pages, "doc_id int, source string, text string")
    got = {r["doc_id"]: r["n"] for r in boilerplate.drop_repeated_lines(frame, dropped="n").collect()}
    assert got == {i: 1 if i < 3 else 2 if i < 9 else 0 for i in range(12)}


def test_line_on_a_tenth_of_every_sites_pages_goes_from_all(spark):
    pages = []
    for site in range(12):
        with_menu = 17 + site  # 8.5% to 14% of 200 pages
        for i in range(200):
            extra = "Menu\n" if i < with_menu else "Common sentence.\n" if i >= 191 else ""
            pages.append((site * 200 + i, f"site{site}", f"{extra}Text {i}"))
    frame = spark.createDataFrame(pages, "doc_id int, source string, text string")
    got = {r["doc_id"]: r["text"] for r in boilerplate.drop_repeated_lines(frame).collect()}
    assert got == {i: t.removeprefix("Menu\n") for i, _, t in pages}
