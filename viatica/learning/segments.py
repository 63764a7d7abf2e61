"""Spending segments: trips clustered by their per diems, fares and duration."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from viatica.model import TRIP_ID, Table
from viatica.operators.frames import summarize
from viatica.sources.scratch import materialize

SEGMENT_PROFILES = Table("gold_segmentos")

# All three features are heavily skewed, so they are log-transformed.
SEGMENT_FEATURES = {
    "log_per_diem": "valor_diarias",
    "log_fares": "valor_passagens",
    "log_days": "duracao_dias",
}


def segment_trips(trips: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the features and k-means ``segment`` of each trip with a positive cost and a valid duration.

    Features are standardized first so that they carry equal weight.
    """
    log_exprs = (
        f"log1p(greatest(double({column}), 0D)) AS {name}"
        for name, column in SEGMENT_FEATURES.items()
    )
    features = materialize(
        trips.filter("valor_total > 0 AND duracao_dias >= 0").selectExpr(
            TRIP_ID, *log_exprs
        )
    )
    stats = features.selectExpr(
        *(f"(avg({c}), stddev_pop({c}), min({c}) < max({c}))" for c in SEGMENT_FEATURES)
    ).first()
    scaled_cols = [
        (col(c) - mean) / stddev
        for c, (mean, stddev, varies) in zip(SEGMENT_FEATURES, stats)
        if varies
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))
    assembled = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_segments, seed=1, tol=0.01, maxIter=40, predictionCol="segment"
    ).fit(assembled)
    return model.transform(assembled).drop("features")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, with the centroid also converted back to reais and days."""
    centroids = summarize(
        segmented,
        ["segment"],
        qtd_viagens="count(*)",
        **{c: f"avg({c})" for c in SEGMENT_FEATURES},
    )
    return centroids.selectExpr(
        "*",
        *(
            f"expm1({name}) AS typical_{column}"
            for name, column in SEGMENT_FEATURES.items()
        ),
    )
