"""A classifier of document quality, trained on labelled documents.

Each text is described by a few statistics: which characters it consists of and
how its words and lines repeat.  Random Fourier features (Rahimi and Recht 2007) of these
approximate a Gaussian kernel, so that ridge regression on them is a kernel method whose
normal equations have a fixed size.  Every partition sums its own rows' part of these equations.
Isotonic regression on labelled documents held back from the fit turns the fitted values into
probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import map_rows

# Classes of bytes in UTF-8 text whose shares are statistics; all other bytes form a class of their own.
BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n",
                b".,;:'\"()-", b"!?", bytes(range(128, 256))]
CLASS_OF = np.zeros(256, np.int64)
for number, members in enumerate(BYTE_CLASSES, 1):
    CLASS_OF[list(members)] = number

N_FEATURES = 256
RIDGE = 1e-5
# Statistics further than this many standard deviations from their mean count as that far.
FARTHEST = 5.0
# Fitted values are calibrated in steps of this width, between -1 and 2.
STEP = 1e-3


def text_statistics(text: bytes) -> list[float]:
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    classes = sum(np.bincount(CLASS_OF[np.frombuffer(text[at:at + (1 << 20)], np.uint8)], minlength=len(BYTE_CLASSES) + 1)
                  for at in range(0, len(text) or 1, 1 << 20))
    return [*(classes / max(len(text), 1)).tolist(), math.log1p(len(words)), len(text) / n_words, math.log1p(n_words / n_lines),
            len(set(words)) / n_words, len(set(lines)) / n_lines]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) of every whole text; a null text counts as empty."""
    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")), "id long, statistics array<double>",
                    lambda batch: [(i, text_statistics(text.as_py() or b"")) for i, text in zip(batch[0].to_pylist(), batch[1])])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray  # fitted values and the probabilities they stand for
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, after a constant one."""
        scaled = np.clip((statistics - self.mean) / self.spread, -FARTHEST, FARTHEST)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(statistics), 1)), waves])

    def fitted(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(statistics), self.values, self.probabilities)


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def with_value(statistics: DataFrame, column: str, value, width: int) -> DataFrame:
    """Append ``value`` (a function of a matrix of statistics) of each row as a double."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(column, pa.array(value(as_matrix(batch.column("statistics"), width)), pa.float64()))

    return statistics.mapInArrow(run, statistics.withColumn(column, F.lit(0.0)).schema)


def normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Z'Z for the features of ``rows`` and, as last column of Z, their labels; summed up partition by partition."""
    width, size = len(model.mean), len(model.phases) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = np.hstack([model.features(as_matrix(batch.column("statistics"), width)), batch.column("label").to_numpy()[:, None]])
            total += z.T @ z
        yield pa.RecordBatch.from_pydict({"line": np.arange(size, dtype=np.int32), "sums": list(total)})

    lines = rows.select("statistics", "label").mapInArrow(run, "line int, sums array<double>")
    found = lines.groupBy("line").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("line").collect()
    return np.array([r["sums"].toArray() for r in found]).reshape(-1, size)


def fit_quality_model(rows: DataFrame, calibrate: Column, seed: int = 0) -> QualityModel:
    """Learn from ``rows`` (statistics, label 0.0 or 1.0), which should be a written table, as they are read four times.

    Rows for which ``calibrate`` holds only turn fitted values into probabilities.  Where all rows or none
    are such, all rows serve both ends.  Without any rows every text scores 0.5.
    """
    counts = rows.groupBy(calibrate.alias("held")).agg(F.count("*").alias("n")).collect()
    fit, held = (rows, rows) if len(counts) < 2 else (rows.where(~calibrate), rows.where(calibrate))
    if not counts:
        width = len(text_statistics(b""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.full(1, 0.5))
    found = fit.agg(Summarizer.metrics("mean", "variance").summary(array_to_vector("statistics")).alias("s")).select("s.*").first()
    spread = np.sqrt(found["variance"].toArray())
    width = len(spread)
    rng = np.random.default_rng(seed)
    # the kernel is as wide as two rows are apart on average, by order of magnitude
    model = QualityModel(found["mean"].toArray(), np.where(spread > 1e-9, spread, 1.0),
                         rng.standard_normal((width, N_FEATURES)) / np.sqrt(width), rng.uniform(0, 2 * np.pi, N_FEATURES),
                         np.zeros(N_FEATURES + 1), np.zeros(1), np.zeros(1))
    sums = normal_equations(fit, model)
    left, right = sums[:-1, :-1], sums[:-1, -1]
    model.weights = np.linalg.solve(left + RIDGE * left[0, 0] * np.eye(len(left)), right)
    steps = (with_value(held.select("statistics", "label"), "value", model.fitted, width)
             .groupBy((F.round(F.greatest(F.least("value", F.lit(2.0)), F.lit(-1.0)) / STEP) * STEP).alias("value"))
             .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n")))
    curve = IsotonicRegression(featuresCol="value", labelCol="label", weightCol="n").fit(steps)
    model.values, model.probabilities = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Append ``score``, the probability that a document's label is 1."""
    return with_value(statistics, "score", model.score, len(model.mean))
