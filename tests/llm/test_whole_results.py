"""What the jobs of this package return for whole tables, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib

import pytest

from ledgerline.llm import (boilerplate, clusters, contamination, licenses, near_duplicates, packing,
                            quality_rules, records, secret_scan)
from tests.llm.test_likeness import plain_groups, plain_simhash
from tests.llm.test_rules_and_clusters import plain_clusters, plain_measures
from tests.llm.test_searches import SECRETS, plain_spans
from tests.llm.test_tokens_and_packing import plain_ids
from tests.llm.texts import SCHEMA, odd_documents, prose, words

ITEMS = [(1, prose(31, 30)), (12, prose(31, 30)), (3, "only four words here"), (4, None), (5, ""), (2, prose(1, 40))]
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Odd documents, and some that hold secrets, license phrases, passages of items and near copies."""
    folder = str(tmp_path_factory.mktemp("texts"))
    passage, near = prose(31, 30).split(), prose(70, 400)
    texts = [*SECRETS, " ".join(SECRETS), "CC BY, cc by! All rights reserved. cc", "General Public License; all\nrights RESERVED",
             f"{prose(33, 20)} {' - '.join(passage[5:22])} end", "Only FOUR words, here", near, f"{near} more", near.upper(), "Menu\nMenu"]
    made = [(100 + i, t, "en", "site", len(t), *[None] * 10) for i, t in enumerate(texts)]
    made += [(200 + i, f"Menu\n{prose(200 + i, 60)}", "en", "site", 1, *[None] * 10) for i in range(8)]
    odd_documents(spark).unionByName(spark.createDataFrame(made, SCHEMA)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]


def returned(frame, *columns):
    return sorted(tuple(map(str, r)) for r in frame.select(*columns).collect())


def expected(rows):
    return sorted(tuple(map(str, r)) for r in rows)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_packed_documents(spark, tables, docs):
    rows, ids, want = packing.packed_documents(spark, tables).collect(), plain_ids(packing.TOKENIZER), []
    for doc, text in docs:
        whole = [*ids(text), packing.END_ID]
        want += [(doc, at // 2048, at, len(whole[at:at + 2048]), checksum(whole[at:at + 2048])) for at in range(0, len(whole), 2048)]
    assert expected((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected(want)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048 and len(filled) <= -(-sum(filled.values()) // 2048) + 1


def test_document_secrets(spark, tables, docs):
    want = []
    for doc, text in docs:
        found = sorted(plain_spans(text))
        kinds = [kind for _, _, kind, _ in found]
        want.append((doc, *map(kinds.count, ("assign", "access", "hex")), digest(",".join(f"{k}:{a}:{b}" for a, _, k, b in found))))
    result = secret_scan.document_secrets(spark, tables)
    assert returned(result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected(want)
    for r in result.collect():
        places = [x for x in r["spans"].split(",") if x.split(":")[0] in secret_scan.BASE_KINDS]
        assert digest(",".join(places)) == r["base_sha256"]


def test_document_near_duplicates(spark, tables, docs):
    prints = [plain_simhash(text) for _, text in docs]
    group, smallest = plain_groups(sorted(set(prints))), {}
    for (doc, _), value in zip(docs, prints):
        if doc is not None:
            smallest[group[value]] = min(doc, smallest.get(group[value], doc))
    want = [(doc, f"{value % (1 << 64):016x}", smallest.get(group[value])) for (doc, _), value in zip(docs, prints)]
    assert returned(near_duplicates.document_near_duplicates(spark, tables), "doc_id", "fingerprint", "component_id") == expected(want)


def test_document_licenses(spark, tables, docs):
    want = []
    for doc, text in docs:
        ws = words(text)
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(ws)) if tuple(ws[i:i + len(phrase)]) == phrase]
        places = [i for i, _ in found]
        want.append((doc, len(ws), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))))
    result = licenses.document_licenses(spark, tables)
    assert returned(result, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected(want)
    for r in result.collect():
        labels = r["labels"].split(",") if r["labels"] else []
        assert labels == sorted(set(labels)) and set(filter(None, r["base_labels"].split(","))) <= set(labels)
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(labels)


def test_document_contamination(spark, tables, docs):
    windows: dict[tuple, set[str]] = {}
    for item, text in ITEMS:
        ws = words(text)
        for at in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[at:at + 10]), set()).add(str(item))
    want = []
    for doc, text in docs:
        ws, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(ws) - size + 1):
                if ids := windows.get(tuple(ws[at:at + size])):
                    hit |= set(range(at, at + size))
                    items |= ids
        want.append((doc, len(ws), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    assert returned(contamination.document_contamination(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                    "contaminated") == expected(want)


def test_document_records(spark, tables, docs):
    ids, rows = plain_ids(records.TOKENIZER), records.document_records(spark, tables).collect()
    want = [(doc, len(ids(text)) + 1, checksum([*ids(text), records.END_ID])) for doc, text in docs]
    assert expected((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == expected(want)
    rows.sort(key=lambda r: r["start"])
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]
    assert [r["doc_id"] for r in rows] == sorted((doc for doc, _ in docs), key=lambda i: (i is not None, i))


def test_documents_without_boilerplate(spark, tables, docs):
    source = spark.read.parquet(f"{tables}/documents.parquet").where("source = 'site'").select("doc_id").collect()
    on_site = {r["doc_id"] for r in source}
    found = {r["doc_id"]: r for r in boilerplate.documents_without_boilerplate(spark, tables).where("doc_id >= 100").collect()}
    assert set(found) == on_site
    for doc, text in docs:
        if doc in on_site:
            lines = text.split("\n")
            kept = [x for x in lines if x != "Menu"]
            assert (found[doc]["text"], found[doc]["n_lines"], found[doc]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_document_rules(spark, tables, docs):
    names, want = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], []
    for doc, text in docs:
        found = plain_measures(text)
        want.append((doc, *(found[n] for n in names), found["n_words"] < 50 or 100 * found["n_repeat_words"] > 50 * found["n_words"]))
    result = quality_rules.document_rules(spark, tables)
    assert returned(result, "doc_id", *names, "base_failed") == expected(want)
    assert result.where("base_failed and kept").isEmpty() and not result.where("kept").isEmpty()


def test_vector_clusters(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(i % 9, 0.5) for _ in range(clusters.SIZE)]) for i in range(90)]
    spark.createDataFrame([*rows, (500, [1.0]), (501, None)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    near, centroids = plain_clusters(rows, clusters.K, clusters.ROUNDS)
    inertia = [sum(d for _, c, d in near if c == k) for k in range(clusters.K)]
    want = [(i, c, d, inertia[c], sum(inertia), digest(",".join(map(str, centroids[c])))) for i, c, d in near]
    assert returned(clusters.vector_clusters(spark, str(tmp_path)), "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256") == expected(want)
