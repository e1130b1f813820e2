"""Token ids, records and packing against the tokenizer itself and exact round trips."""

from __future__ import annotations

import math
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing, records, tokens
from ledgerline.session import work_dir
from tests.llm.texts import odd_documents, prose


def plain_ids(name: str):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [packing.TOKENIZER, records.TOKENIZER])
def test_encoder_equals_encoding_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY", 10_000)
    rng = random.Random(7)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "12", "é", "ß!", "Σας", "　", "x" * 70, "\r\n", "<|endoftext|>", "don't", "\xa0", "wörd,", "Él.", "x_y", "'Tis"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(1500)] + [prose(5, 300)]
    ids = plain_ids(name)
    encoder = tokens.Encoder(Path(tokens.tokenizer_path(name)).read_bytes())
    for text, got in zip(texts, [ids for at in range(0, len(texts), 100) for ids in encoder.encode(texts[at:at + 100])]):
        assert got == struct.pack(f"<{len(ids(text))}I", *ids(text)), ascii(text)


def test_records_come_back_in_order_with_starts(spark):
    docs, folder = odd_documents(spark), work_dir(spark, "records-test")
    records.write(docs, folder, tokens.tokenizer_path(records.TOKENIZER))
    ids = plain_ids(records.TOKENIZER)
    rows = sorted(records.read(records.index(spark, folder), folder).collect(), key=lambda r: r["start"])
    found = [(r["doc_id"], list(np.frombuffer(r["ids"], "<u4"))) for r in rows]
    assert [r["start"] for r in rows] == [sum(len(x) for _, x in found[:i]) for i in range(len(found))]
    assert [i for i, _ in found] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    want = sorted((str(r["doc_id"]), ids(r["text"]) + [records.END_ID]) for r in docs.collect())
    assert sorted((str(i), x) for i, x in found) == want


def test_damaged_record_is_refused():
    record = records.framed(b"some ids")
    assert records.unframed(record) == b"some ids"
    with pytest.raises(ValueError):
        records.unframed(record[:15] + b"?" + record[16:])


def test_best_fit_fills_bins():
    sizes = np.array([5, 7, 3, 5, 12, 10])
    bins, offsets = packing.best_fit(sizes, 10)
    held = {}
    for size, bin_, offset in zip(sizes, bins, offsets):
        held.setdefault(bin_, []).append((offset, offset + size))
    for spans in held.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert sorted(max(e for _, e in s) for s in held.values()) == [10, 10, 10, 12]


def test_packing_merges_underfull_sequences_of_many_partitions(spark):
    rng = random.Random(3)
    sizes = [(i, rng.randint(1, 900)) for i in range(600)]
    items = spark.createDataFrame(sizes, "id long, length long").repartition(40)
    placed = {}
    for r in packing.pack(items).collect():
        placed.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for spans in placed.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 2048 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert sum(map(len, placed.values())) == len(sizes)
    assert len(placed) <= math.ceil(sum(n for _, n in sizes) / 2048 * 1.05)


def test_pieces_hold_all_ids(spark):
    docs, ids = odd_documents(spark), plain_ids(packing.TOKENIZER)
    rows = packing.pack_documents(docs, tokens.tokenizer_path(packing.TOKENIZER)).collect()
    want = []
    for r in docs.collect():
        whole = ids(r["text"]) + [packing.END_ID]
        for n, at in enumerate(range(0, len(whole), 2048)):
            part = whole[at:at + 2048]
            want.append((str(r["doc_id"]), n, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(want)
