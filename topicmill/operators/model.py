"""The fitted topic model: featurizer (vocabulary, idf, optional latent basis)
and predictor (centres), and how it scores documents.

Scoring is narrow after featurizing: the vocabulary is broadcast-joined, the
optional projection and the nearest-centre search run in Arrow kernels with
model-sized broadcast state, so documents partitioned by their key are
scored without any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.vectors import assign_nearest, project_rows
from topicmill.operators.tfidf import DOC_KEY, TfidfModel


@dataclass
class TopicModel:
    """A featurizer plus a nearest-centre predictor.

    ``projection`` is the (n_features x r) latent basis or None.  With a
    projection, ``normalize_latent`` rescales latent rows to unit length
    before the nearest-centre search, as in training; set it False to score
    unnormalized latent rows.
    """

    featurizer: TfidfModel
    centres: np.ndarray
    projection: np.ndarray | None = None
    singular_values: np.ndarray | None = None
    top_terms: list[str] | None = None
    normalize_latent: bool = True

    @property
    def k(self) -> int:
        return int(self.centres.shape[0])

    @property
    def width(self) -> int:
        return int(self.centres.shape[1])

    def features(self, docs: DataFrame, text_col: str = "text", keys=DOC_KEY,
                 normalize: bool | None = None) -> DataFrame:
        """Feature rows (keys..., idx, val) in the space of the centres."""
        sparse = self.featurizer.transform(docs, text_col, keys)
        if self.projection is None:
            return sparse
        norm = self.normalize_latent if normalize is None else normalize
        return latent_rows(project_rows(sparse, self.projection), normalize=norm).drop("latent")

    def score(self, docs: DataFrame, text_col: str = "text", keys=DOC_KEY,
              normalize: bool | None = None) -> DataFrame:
        """(keys..., cluster, sq_distance): nearest centre, ties to the lower index."""
        feats = self.features(docs, text_col, keys, normalize)
        return assign_nearest(feats, self.centres).select(*keys, "cluster", "sq_distance")


# Dense rows whose squared length is below this hold rounding errors of zero.
ZERO_ROW = 1e-18


def unit_rows(col: str = "latent") -> F.Column:
    """A dense row divided by its Euclidean length; a zero row stays as it is."""
    return F.aggregate(col, F.lit(0.0), lambda a, x: a + x * x,
                       lambda a: F.when(a > ZERO_ROW, F.transform(col, lambda x: x / F.sqrt(a))).otherwise(F.col(col)))


def latent_rows(df: DataFrame, col: str = "latent", normalize: bool = True) -> DataFrame:
    """Dense latent rows as packed rows (idx = 0..r-1), optionally unit length."""
    vec = unit_rows(col) if normalize else F.col(col)
    out = df.withColumn("val", vec)
    return out.withColumn("idx", F.sequence(F.lit(0), F.size("val") - 1)) \
        .withColumn("idx", F.when(F.size("val") > 0, F.col("idx")).otherwise(F.array().cast("array<int>")))
