"""Token alignment against a plain version that encodes whole texts and compares byte ranges."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import alignment, tokens
from tests.llm.texts import SCHEMA, odd_documents, prose

PATHS = [tokens.tokenizer_path(x) for x in (alignment.BYTE_TOKENIZER, alignment.PIECE_MODEL)]


@pytest.fixture(scope="module")
def plain():
    """Tokens of both tokenizers with their byte ranges, from one call for each whole text."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()

    def spell_b(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def ranges(ids, spelled):
        at, found = 0, []
        for i, part in zip(ids, spelled):
            found.append((i, at, at + len(part)))
            at += len(part)
        return found

    def cut(text):
        if not text:
            return [], []
        found = []
        for ids, spell in ((a.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                           (b.encode(text), spell_b)):
            spelled = [spell(i) for i in ids]
            if b"".join(spelled) != f" {text}".encode():
                return [], []
            found.append(ranges(ids, spelled))
        return found

    return cut


def measured(rows, plain):
    """What the operator returns for (doc_id, text) rows."""
    cuts, links = {}, {}
    for _, text in rows:
        if text not in cuts:
            cuts[text] = plain(text)
            links[text] = Counter()
            a, b = cuts[text]
            at = 0
            for i, start, end in a:
                while b[at][2] <= start:
                    at += 1
                here = at
                while here < len(b) and b[here][1] < end:
                    links[text][i, b[here][0]] += 1
                    here += 1
    total, most = Counter(), Counter()
    for _, text in rows:
        total.update(links[text])
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    found = []
    for doc, text in rows:
        (a, b), linked, groups = cuts[text], links[text], []
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            last = groups[-1][0] if groups else 0
            groups.append((end, "|".join(",".join(str(x[0]) for x in side if last < x[2] <= end) for side in (a, b))))
        digest = hashlib.sha256(";".join(g for _, g in groups).encode()).hexdigest() if groups else ""
        found.append((str(doc), len(a), len(b), len(groups), sum(linked.values()),
                      sum(n for pair, n in linked.items() if total[pair] == most[pair[1]]),
                      sum(n * total[pair] for pair, n in linked.items()), digest))
    return sorted(found)


def test_alignment_equals_whole_texts(spark, plain, monkeypatch):
    monkeypatch.setattr(alignment, "MEMORY", 5_000)
    rng = random.Random(5)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "12", "é", "ß!", "你好", "　", "\r\n", "<|endoftext|>", "<s>", "<0x0A>", "▁", "\x00", "ord"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(300)] + [(900, prose(5, 60)), (901, prose(5, 60))]
    found = alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string"), *PATHS)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == measured(rows, plain)


@pytest.mark.parametrize("frequent", [10, 500_000])
def test_odd_rows_and_rare_pairs(spark, plain, monkeypatch, frequent):
    """Nulls, repeated rows, a text on a large part of all rows and clashing columns; few or all pairs looked up in place."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = odd_documents(spark).where("length(text) < 10000 or text is null")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = alignment.align_documents(docs, *PATHS).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == measured(rows, plain)


def test_no_documents(spark):
    found = alignment.align_documents(spark.createDataFrame([], SCHEMA), *PATHS)
    assert found.columns == ["doc_id", *alignment.MEASURES, "groups_sha256"] and found.collect() == []
