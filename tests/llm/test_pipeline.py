"""Every stage of the corpus pipeline on ordinary, odd and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA, odd_documents, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(1, 1, 0), (2, 1, 0), (4, 0, 0), (6, 0, 0), (None, 1, None), (7, None, 0), (99, 0, 0), (1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, prose(900, 25)), (None, "five words of some item"), (3, None), (4, ""), (1, prose(900, 25))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows_and_empty_tables(spark, tables, name, stage):
    odd = odd_documents(spark)
    for docs in (odd, spark.createDataFrame([], SCHEMA)):
        result = stage(spark, docs, tables)
        rows = result.collect()
        if name != "best-fit packing":
            assert result.columns == docs.columns
            assert len(rows) <= odd.count()


def test_stages_do_their_work_and_keep_clean_documents(spark, tables, tmp_path):
    clean = [(i, prose(i, 60 + i), "en", f"site{i % 3}") for i in range(100, 160)]
    menu = "Home | About | Contact"
    docs = [(i, f"{menu}\n{t}" if s == "site1" else t, lang, s) for i, t, lang, s in clean]
    docs += [(500, docs[1][1], "en", "site0"), (501, f"{prose(77, 40)} {prose(900, 25)}", "en", "site2")]
    frame = spark.createDataFrame([(*d, len(d[1])) for d in docs], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    kept = frame
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, kept, str(tmp_path))
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(texts) == {i for i, *_ in clean}
    assert texts == {i: t for i, t, *_ in clean}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("offset + length > 2048").isEmpty()
