import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicmill.llm.jobs import document_quality_scores
from topicmill.llm.quality_classifier import (QualityModel, document_statistics, fit_quality_model, normal_equations, scored,
                                              text_statistics)


def test_statistics_of_long_texts_are_those_of_their_parts():
    once, often = text_statistics(b"Ab c.\nde 1\n" * 10), text_statistics(b"Ab c.\nde 1\n" * 200_000)
    assert np.allclose(once[:9], often[:9]) and np.isclose(sum(once[:9]), 1)
    assert np.isfinite(text_statistics(b"")).all()


def test_normal_equations_are_sums_over_all_rows(spark):
    rng = np.random.default_rng(1)
    x, y = rng.standard_normal((50, 3)), rng.integers(0, 2, 50).astype(float)
    model = QualityModel(np.zeros(3), np.ones(3), rng.standard_normal((3, 8)), np.zeros(8), np.zeros(9), np.zeros(1), np.zeros(1))
    rows = spark.createDataFrame([(r.tolist(), v) for r, v in zip(x, y.tolist())], "statistics array<double>, label double")
    z = np.hstack([model.features(x), y[:, None]])
    assert np.allclose(normal_equations(rows.repartition(6), model), z.T @ z)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_quality_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    quality = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    held = [(quality[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in quality]
    for label in (0, 1):
        of_label = [p == label for q, p in held if q == label]
        assert sum(of_label) > 0.97 * len(of_label) > 50


@pytest.mark.parametrize("labels", [[], [1.0], [0.0, 1.0]])
def test_odd_and_few_rows(spark, labels):
    # the texts are made up; null, empty, repeated and long ones among them
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "A b."), (2, "A b."), (3, "| x " * 500_000)], "doc_id long, text string")
    statistics = document_statistics(docs.withColumn("statistics", F.lit("taken")))
    known = text_statistics(b"A b.")
    model = fit_quality_model(spark.createDataFrame([(known, label) for label in labels], "statistics array<double>, label double"), F.lit(False))
    scores = [r.score for r in scored(statistics, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scored(statistics.limit(0), model).collect() == []
    if len(labels) < 2:
        assert np.allclose(scores, labels[0] if labels else 0.5, atol=1e-3)
