"""Holdout evaluation for supervised models: a train/test split by trip, and metric logging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from viatica.model import TRIP_ID, Table
from viatica.sources.warehouse import Warehouse

MODEL_QUALITY = Table("model_quality")

IS_TRAIN = "row_role = 'train'"
IS_TEST = "row_role = 'test'"

_log = logging.getLogger(__name__)


def row_role(is_unlabelled: str, unlabelled_role: str) -> str:
    """Build the SQL expression for ``row_role``. All labelled rows of trips whose id ends in 0 or 1 are held out."""
    return f"""CASE WHEN {is_unlabelled} THEN '{unlabelled_role}'
                    WHEN right({TRIP_ID}, 1) IN ('0', '1') THEN 'test'
                    ELSE 'train' END AS row_role"""


def log_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> None:
    """Log a model's single row of test ``metrics`` and append them to the model quality table."""
    values = metrics.first().asDict()
    _log.info("%s on the test rows: %s", model_name, values)
    stack_args = ", ".join(f"'{name}', double(:{name})" for name in values)
    metric_rows = warehouse.spark.sql(
        f"SELECT :model AS model, now() AS measured_at, stack({len(values)}, {stack_args}) AS (metric, value)",
        {"model": model_name, **values},
    )
    warehouse.append(MODEL_QUALITY, metric_rows)
