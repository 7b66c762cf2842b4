"""The corpus stages one by one on invented rows whose extra columns clash with internal names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def _text(seed, words, end):
    numbers = np.random.default_rng(seed).integers(0, 5_000, words)
    return " ".join(f"w{n}{end}" for n in numbers).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture()
def docs(spark):
    passage = _text(1, 80, "ing")
    rows = [(n, _text(100 + n, 60, "ing" if n % 2 else "ção"), "aa" if n % 2 else "bb") for n in range(40)]
    rows += [(50, f"{_text(2, 90, 'ing')} {passage}", None), (51, f"{passage} {_text(3, 90, 'ing')}", None),
             (52, rows[5][1], None), (53, rows[5][1] + " more", None), (54, "12 !!", None), (55, None, None), (56, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return df.withColumns({c: F.lit("x") for c in ("_language", "_spans", "_doc", "print", "source")})


def _ids(df, docs):
    assert df.columns == docs.columns
    return {r.doc_id for r in df.collect()}


def test_stages_keep_columns_and_clean_rows(spark, docs, workdir):
    spark.createDataFrame([(1, _text(107, 60, "ing"))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    everything = {r.doc_id for r in docs.collect()}
    assert _ids(corpus_pipeline.known_language(spark, docs, workdir), docs) == everything - {54, 55, 56}
    assert _ids(corpus_pipeline.without_near_copies(spark, docs, workdir), docs) >= everything - {52, 53, 55, 56}
    assert 52 not in _ids(corpus_pipeline.without_near_copies(spark, docs, workdir), docs)
    cut = corpus_pipeline.without_repeated_passages(spark, docs, workdir)
    lengths = {r.doc_id: len(r.text.split()) for r in cut.collect()}
    assert cut.columns == docs.columns and lengths[50] == 170 and lengths[51] == 90 and 52 not in lengths
    assert _ids(corpus_pipeline.without_benchmark_items(spark, docs, workdir), docs) == everything - {7}


def test_pipeline_runs_over_documents(spark, docs, workdir):
    spark.createDataFrame([(1, _text(107, 60, "ing"))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs.write.parquet(f"{workdir}/documents.parquet")
    out = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, workdir).collect()}
    assert {n for n in range(40) if n != 7} | {50, 51} <= set(out) and not {7, 52, 54, 55, 56} & set(out) and all(out.values())
    docs.where("false").write.mode("overwrite").parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
