"""Estimate a trip's cost from its duration and legs.

Costs are additive: a rate per day and per diem, plus a price per leg that depends on its transport
mode, geographic scope and urgency. A linear regression fits those rates and prices in one pass
over the trips, so its coefficients are directly interpretable. Each leg type has its own price;
a trip's sparse feature vector includes only the leg types it uses.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from viatica.functions.text import fold_case_and_accents
from viatica.learning.holdout import IS_TEST, IS_TRAIN, row_role
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_row_numbers
from viatica.operators.skew import lookup_join
from viatica.reports.routes import LEG_SCOPE
from viatica.reports.spending import IS_URGENT
from viatica.sources.scratch import materialize

COST_CAP_QUANTILE = 0.995

# Features shared by all trips, regardless of leg type.
_BASE_FEATURES = (
    "days",
    "days * abroad",
    "days * int(all_legs IS NULL)",
    "int(all_legs IS NULL)",
    "all_per_diems",
    "all_legs",
)


def estimate_costs(
    trips: DataFrame, legs: DataFrame, extreme: float = COST_CAP_QUANTILE
) -> DataFrame:
    """Return ``row_role`` and ``estimated_cost`` for each trip with a known, non-negative duration and cost.

    During training, the cost per day and leg is capped at the ``extreme`` quantile so that a
    mistyped amount does not distort the coefficients. Pass 1 to disable the cap.
    """
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    feature_vector = from_json(
        to_json(struct("inputs")), StructType().add("inputs", VectorUDT())
    ).inputs
    examples = materialize(
        _build_features(trips, legs)
        .withColumn("features", feature_vector)
        .drop("inputs")
    )
    train = examples.filter(IS_TRAIN)
    unit_cost_cap = train.selectExpr(
        f"percentile_approx(double(valor_total) / size, {extreme}D)"
    ).first()[0]
    if unit_cost_cap is None:
        predictions = examples.withColumn("prediction", lit(0.0))
    else:
        # Errors grow with trip size, so down-weight large trips to keep one of them from dominating the fit.
        weighted = train.selectExpr(
            "features",
            f"least(double(valor_total), size * {unit_cost_cap}D) AS label",
            "pow(size, -2) AS weight",
        )
        model = LinearRegression(weightCol="weight", regParam=0.01).fit(weighted)
        predictions = model.transform(examples)
    return predictions.selectExpr(
        TRIP_ID, "row_role", "valor_total", "greatest(prediction, 0D) AS estimated_cost"
    )


def evaluate_cost_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the test-set median absolute error of the model and of a baseline predicting the training median."""
    train_median = (
        estimates.filter(IS_TRAIN)
        .selectExpr("percentile_approx(double(valor_total), 0.5)")
        .scalar()
    )
    return summarize(
        estimates.filter(IS_TEST).withColumn("guess", train_median),
        [],
        test_rows="count(*)",
        median_error="percentile_approx(abs(estimated_cost - valor_total), 0.5)",
        baseline_median_error="percentile_approx(abs(guess - valor_total), 0.5)",
    )


def _build_features(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each trip's ``row_role``, cost, ``size`` in days and legs, and sparse features (``inputs``)."""
    per_raw_mode = summarize(
        legs,
        [TRIP_ID, "meio_transporte", f"{LEG_SCOPE} AS reach"],
        legs="count(*)",
        per_diems="sum(numero_diarias)",
    )
    leg_types = materialize(
        per_raw_mode.selectExpr(
            "*", f"xxhash64({fold_case_and_accents('meio_transporte')}, reach) AS kind"
        )
    )
    leg_type_index = materialize(
        with_row_numbers(leg_types.select("kind").distinct(), ["kind"], "number")
    )
    indexed = lookup_join(leg_types, leg_type_index, ["kind"])
    per_leg_type = summarize(
        indexed,
        [TRIP_ID, "number", "reach"],
        legs="sum(legs)",
        per_diems="sum(per_diems)",
    )
    routes = summarize(
        per_leg_type,
        [TRIP_ID],
        all_legs="sum(legs)",
        all_per_diems="sum(per_diems)",
        abroad="max(int(reach = 2))",
        kinds="sort_array(collect_list(struct(number, legs)))",
    )
    # The base features are followed by two per leg type: the leg count and its interaction with urgency.
    num_base_features = len(_BASE_FEATURES)
    base_values = ", ".join(f"nvl(double({feature}), 0D)" for feature in _BASE_FEATURES)
    vector_expr = f"""named_struct(
        'type', 0,
        'size', {num_base_features + 2 * leg_type_index.count()},
        'indices', sequence(0, {num_base_features - 1}) || {_per_kind_array(f"{num_base_features - 2} + 2 * kind.number + side")},
        'values', array({base_values}) || {_per_kind_array("double(kind.legs * if(side = 0, 1, nvl(urgent, 0)))")})"""
    return (
        trips.filter("duracao_dias >= 0 AND valor_total >= 0")
        .selectExpr(
            TRIP_ID,
            "valor_total",
            "duracao_dias AS days",
            f"int({IS_URGENT}) AS urgent",
        )
        .join(routes, TRIP_ID, "left")
        .selectExpr(
            TRIP_ID,
            row_role("valor_total = 0", "unposted"),
            "valor_total",
            "double(1 + days + nvl(all_legs, 0)) AS size",
            f"{vector_expr} AS inputs",
        )
    )


def _per_kind_array(element_expr: str) -> str:
    """Build an array by evaluating ``element_expr`` for each of a trip's leg types (``kind``) and ``side`` 0 and 1."""
    return f"flatten(transform(nvl(kinds, array()), kind -> transform(array(0, 1), side -> {element_expr})))"
