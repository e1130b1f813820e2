"""Near duplicates, term fingerprints, quality and language."""

from __future__ import annotations

import math
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from ledgerline.llm import language, near_duplicates, quality, term_prints, tokens
from tests.llm.texts import A_TO_Z, odd_documents, prose


def plain_simhash(text: str | None) -> int:
    ws = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
    shingles = [" ".join(ws[i:i + 4]) for i in range(len(ws) - 3)] or [" ".join(ws)] * bool(ws)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    return value - (value >> 63 << 64)


def plain_groups(prints: list[int], max_bits: int = 4) -> dict[int, int]:
    """Smallest fingerprint connected to each, by comparing all pairs."""
    values, root = np.array(prints, dtype=np.int64), list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count((values[i + 1:] ^ values[i]).view(np.uint64)) <= max_bits):
            root[find(i)] = find(i + 1 + int(j))
    smallest: dict[int, int] = {}
    for i, p in enumerate(prints):
        smallest[find(i)] = min(p, smallest.get(find(i), p))
    return {p: smallest[find(i)] for i, p in enumerate(prints)}


def test_simhash_by_hand(spark):
    for r in odd_documents(spark).select("text").collect():
        assert near_duplicates.simhash(r["text"] or "") == plain_simhash(r["text"])


def test_crowded_cells_lose_no_link(spark):
    rng = random.Random(5)
    prints = set()
    for centre in (0, -1, 0x1234_5678_9ABC_DEF0):
        for _ in range(700):
            value = centre & (1 << 64) - 1
            for bit in rng.sample(range(64), rng.randint(0, 7)):
                value ^= 1 << bit
            prints.add(value - (value >> 63 << 64))
    prints = sorted(prints)
    found = dict(near_duplicates.groups(spark.createDataFrame([(p,) for p in prints], "PRINT long")).collect())
    assert {p: found.get(p, p) for p in prints} == plain_groups(prints)


def test_one_document_of_each_group_stays(spark):
    base = prose(8, 400)
    docs = [(3, base), (9, base), (5, base.replace(" ", "  ")), (7, prose(9, 400)), (7, prose(9, 400)), (None, prose(9, 400)), (8, ""), (6, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.without_near_duplicates(frame).collect()) == [3, 6, 7]
    ids = {(r["doc_id"], r["component_id"]) for r in near_duplicates.with_components(frame).collect()}
    assert ids == {(3, 3), (9, 3), (5, 3), (7, 7), (None, 7), (8, 6), (6, 6)}


def test_term_fingerprints(spark):
    texts = [prose(i, 200) for i in range(60)]
    changed = [t[:len(t) * 3 // 4] + prose(1000 + i, 50) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string")
    terms = term_prints.lexicon(docs)
    odd = [(200 + i, t) for i, t in enumerate(["", None, "Rare words only"])]
    every = docs.unionByName(spark.createDataFrame([*((100 + i, t) for i, t in enumerate(changed)), *odd], docs.schema))
    found = {r["row"]["doc_id"]: r["fingerprint"] for r in term_prints.fingerprints(every, terms).collect()}
    assert len(found) == every.count() and all(len(f) == term_prints.FAMILIES for f in found.values())
    assert all(found[60 + i] == found[i] for i in range(5)) and found[200] == found[201] != found[202]

    def near(a: int, b: int) -> float:
        return np.mean([x == y for x, y in zip(found[a], found[b])])

    assert np.mean([near(i, 100 + i) for i in range(60)]) > 3 * np.mean([near(i, 100 + (i + 1) % 60) for i in range(60)]) + 0.1


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_copies_of_a_text_leave_its_terms_in_the_lexicon(spark, monkeypatch, broadcast):
    monkeypatch.setattr(term_prints, "MAX_BROADCAST", broadcast)
    texts = [prose(i, 200) for i in range(60)]
    once, copied = (spark.createDataFrame([(t,) for t in ts], "text string") for ts in (texts, texts + texts[:1] * 30))
    terms = term_prints.lexicon(copied)
    assert {r["term"] for r in terms.collect()} == {r["term"] for r in term_prints.lexicon(once).collect()}
    edited = texts[0][:len(texts[0]) * 2 // 3] + prose(1000, 66)
    pair = spark.createDataFrame([(0, texts[0]), (1, edited)], "doc_id int, text string")
    own, changed = (r["fingerprint"] for r in term_prints.fingerprints(pair, terms).orderBy("row.doc_id").collect())
    assert np.mean([a == b for a, b in zip(own, changed)]) > 0.2


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_quality_on_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, sf001).collect()]
    assert all(r["held_out"] == held_out(r["doc_id"], 5, 0) and 0 <= r["score"] <= 1 for r in rows)
    tested = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([a == b for a, b in tested]) > 0.9


def test_quality_is_learned_from_all_parts_of_a_text(spark):
    rng, opening = random.Random(3), prose(50, 2_500)

    def junk(n: int) -> str:
        """Made up for the test: runs of digits, as broken pages have them."""
        return " ".join(str(rng.randrange(100, 1_000)) * 2 for _ in range(n))

    assert len(opening) > 8_000
    docs = [(i, f"{opening}\n{prose(100 + i, 2_000) if i % 2 else junk(2_000)}", i % 2) for i in range(90)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    model = quality.fit(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))
    new = spark.createDataFrame([(1, prose(999, 1_000)), (0, junk(1_000))], "quality int, text string")
    scores = dict(new.select("quality", quality.score("text", model, spark)).collect())
    assert scores[1] > 0.8 and scores[0] < 0.2


def test_quality_without_labels_scores_all_alike(spark):
    docs = odd_documents(spark)
    model = quality.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    scores = {r[0] for r in docs.select(quality.score("text", model, spark)).collect()}
    assert scores == {0.5}


def test_languages_of_held_out_documents(spark, sf001):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf001).collect()
    assert len(rows) == len(known) and all(r["held_out"] == held_out(r["doc_id"], 4, 2) for r in rows)
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in rows if r["held_out"]]) > 0.98


def test_forward_algorithm_sums_all_segmentations():
    model = language.Model(["a"], {"▁": [0.5], "x": [0.25], "xx": [0.125], "▁x": [0.1]}, [0.0])
    # _|x|x, _|xx, _x|x; letters that no piece covers add next to nothing.
    scores = np.exp(model.score(["xx", "x"])[:, 0])
    assert scores == pytest.approx([0.5 * 0.25**2 + 0.5 * 0.125 + 0.1 * 0.25, 0.5 * 0.25 + 0.1], rel=1e-5)


def test_language_is_learned_from_whole_texts(spark):
    opening = prose(60, 2_500)
    assert len(opening) > 8_000
    docs = [(i, f"{opening}\n{'wyk zhu ' * 500 if i % 2 else 'bof gam ' * 500}", "ab"[i % 2]) for i in range(8)]
    model = language.fit(spark.createDataFrame(docs, "doc_id long, text string, lang string"), tokens.tokenizer_path(language.VOCABULARY))
    assert [x for x, p in model.predict(["bof gam bof", "wyk zhu wyk"]) if p > 0.9] == ["a", "b"]


def test_long_pieces_tell_languages_apart(spark):
    docs = [(i, "environment " * 20 if i % 2 else "government " * 20, "ab"[i % 2]) for i in range(8)]
    model = language.fit(spark.createDataFrame(docs, "doc_id long, text string, lang string"), tokens.tokenizer_path(language.VOCABULARY))
    assert [x for x, p in model.predict(["government", "environment"]) if p > 0.9] == ["a", "b"]


def test_language_of_odd_texts(spark):
    docs = odd_documents(spark)
    model = language.fit(docs, tokens.tokenizer_path(language.VOCABULARY))
    found = {r["text"]: r["found"]["lang_pred"] for r in docs.select("text", language.language("text", model, spark).alias("found")).collect()}
    assert found[None] == found[""] == found[" \n\t "] == "und" and found["one"] == "en"


def test_words_of_any_length_are_summed_over_all_segmentations():
    """A plain forward sum in exact logarithms, for words far beyond what floating-point numbers hold."""
    rng = random.Random(4)
    pieces = {p: [rng.random() / 50, rng.random() / 50] for p in ["▁", "a", "b", "ab", "ba", "▁ab", "abba", "bab"]}
    model = language.Model(["x", "y"], pieces, [0.0, 0.0])
    made = ["a", "ab" * 12, "c" * 5, *("".join(rng.choices("abc", k=k)) for k in (23, 24, 25, 47, 300))]
    for word, got in zip(made, model.score(made)):
        for k in range(2):
            ways, text = [Fraction(1)], f"▁{word}"
            for end in range(1, len(text) + 1):
                total = ways[end - 1] * Fraction(language.RARE)
                for size in range(1, min(end, 4) + 1):
                    if text[end - size:end] in pieces:
                        total += ways[end - size] * Fraction(pieces[text[end - size:end]][k])
                ways.append(total)
            exact = math.log(ways[-1].numerator) - math.log(ways[-1].denominator)
            assert got[k] == pytest.approx(exact, rel=1e-9)
