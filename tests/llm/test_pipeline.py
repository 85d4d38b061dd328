"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, number string, row string"


def written(spark, path, rows):
    spark.createDataFrame([(*r, "n", "r") for r in rows], SCHEMA).repartition(3).write.parquet(str(path))
    return spark.read.parquet(str(path))


def long_text(seed: int, changed: int = 0) -> str:
    return " ".join([f"w{seed}x{k}" for k in range(100 - changed)] + [f"new{seed}"] * changed)


def test_copies_are_dropped_row_by_row(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (None, "a  b"), (None, "own"), (None, "own"), (7, None), (None, "")]
    docs = written(spark, tmp_path / "docs", [(*r, "s") for r in rows])
    got = pipeline.drop_exact_copies(spark, docs, "")
    assert got.columns == docs.columns
    kept = Counter((r.doc_id, r.text) for r in got.collect())
    assert kept == Counter([(1, "a b"), (1, "other"), (None, "own"), (7, None)])
    assert pipeline.drop_exact_copies(spark, docs.limit(0), "").count() == 0


def test_one_near_copy_stays(spark, tmp_path):
    rows = [(5, long_text(1)), (3, long_text(1, 2)), (None, long_text(1, 1)), (3, long_text(2)), (None, ""), (None, "")]
    docs = written(spark, tmp_path / "docs", [(*r, "s") for r in rows])
    kept = Counter((r.doc_id, r.text) for r in pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept == Counter([(3, long_text(1, 2)), (3, long_text(2)), (None, ""), (None, "")])


def test_mix_repeats_documents_without_ids_one_by_one(spark, tmp_path):
    rows = [(None if k % 2 else k // 4, f"{k} b c d", "ab"[k % 3 == 0]) for k in range(60)]
    docs = written(spark, tmp_path / "docs", rows)
    got = pipeline.mix_by_source(spark, docs, "")
    times = Counter(r.text for r in got.collect())
    assert got.columns == docs.columns and abs(sum(times.values()) - 90) <= 2 and max(times.values()) <= 2
