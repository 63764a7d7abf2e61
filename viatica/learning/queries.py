"""Entry points that train and apply each model on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.layers.silver import open_silver
from viatica.learning.anomalies import build_audit_queue
from viatica.learning.costs import estimate_costs, evaluate_cost_estimates
from viatica.learning.holdout import log_model_metrics
from viatica.learning.identities import resolve_persons
from viatica.learning.modes import (
    TRIP_FEATURES,
    predict_modes,
    evaluate_mode_predictions,
)
from viatica.learning.segments import SEGMENT_PROFILES, segment_profiles, segment_trips
from viatica.learning.themes import spending_by_topic
from viatica.model import CHILD_ENTITIES, LEGS, TRIP_ID, TRIPS
from viatica.sources.warehouse import Warehouse


def trip_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trip's cost, including trips with no posted cost yet. Log and store the test error."""
    silver = open_silver(spark, data_dir)
    estimates = estimate_costs(silver.trips, silver.unlinked(LEGS))
    log_model_metrics(
        Warehouse.fresh(spark), "trip_cost", evaluate_cost_estimates(estimates)
    )
    return estimates


def leg_mode_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each leg's transport mode, including legs where it is missing. Log and store the test accuracy."""
    silver = open_silver(spark, data_dir)
    predictions = predict_modes(
        silver.linked(LEGS, silver.trips.select(TRIP_ID, *TRIP_FEATURES))
    )
    log_model_metrics(
        Warehouse.fresh(spark), "leg_mode", evaluate_mode_predictions(predictions)
    )
    return predictions


def trip_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to one of five spending segments. Store the segment centroids and sizes."""
    segmented = segment_trips(open_silver(spark, data_dir).trips)
    Warehouse.fresh(spark).replace(SEGMENT_PROFILES, segment_profiles(segmented))
    return segmented


def trip_purpose_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from trip purposes and report the spending per topic."""
    return spending_by_topic(open_silver(spark, data_dir).trips)


def traveller_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each named trip to a person across name variants, and add that person's totals."""
    silver = open_silver(spark, data_dir)
    return resolve_persons(silver.trips, silver.raw(TRIPS))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by audit priority, with an anomaly score and an explanation for each."""
    silver = open_silver(spark, data_dir)
    return build_audit_queue(silver.trips, *map(silver.unlinked, CHILD_ENTITIES))
