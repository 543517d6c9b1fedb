"""The corpus pipeline from raw documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _row int, n_words string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8))) for _ in range(3000)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    item, passage, base = words(40), words(70), words(300)
    texts = {i: words(200) for i in range(20)}
    texts |= {30: base, 31: base[:-1] + ["other"], 32: list(base), 40: words(80) + passage + words(80),
              41: words(80) + passage + words(80), 50: words(100) + item + words(100), 60: words(10), 61: ["same"] * 300}
    rows = [(i, " ".join(text), "en", f"src{i % 3}", 1, i, "x") for i, text in texts.items()]
    rows += [(70, None, None, None, None, None, None), (71, "", "en", "src1", 0, 1, "x")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_out_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.staged(after, "test-stage")
        kept.append({r.doc_id for r in docs.collect()})
    left_out = [before - after for before, after in zip(kept, kept[1:])]
    assert left_out[0] == {60, 61, 70, 71}
    assert len(left_out[1]) == 2 and left_out[1] < {30, 31, 32}
    assert left_out[2:] == [set(), {50}]
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    assert (len(texts[40]), len(texts[41])) == (230, 160)
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == kept[-1]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
