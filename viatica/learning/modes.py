"""Predict a leg's transport mode from its geographic scope, its duration and its trip's fares.

The model is a decision tree with a fixed split order, pruned at nodes where no mode has a
significant lead. Training is a count aggregation and inference is a join, so it supports any number
of modes and stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viatica.functions.digests import digest
from viatica.functions.text import fold_case_and_accents, collate_insensitive
from viatica.learning.holdout import IS_TEST, IS_TRAIN, row_role
from viatica.model import TRIP_ID
from viatica.operators.frames import summarize
from viatica.operators.names import sum_by_name
from viatica.operators.skew import lookup_join
from viatica.reports.routes import LEG_SCOPE
from viatica.sources.scratch import materialize

MODE = "meio_transporte"
TRIP_FEATURES = ("duracao_dias", "valor_passagens")

_SPLIT_EXPRESSIONS = (
    LEG_SCOPE,
    "valor_passagens > 0",
    "datediff(destino_data, origem_data)",
    "floor(log2(valor_passagens))",
    "floor(2 * log2(duracao_dias + 1))",
    f"struct({fold_case_and_accents('origem_uf')}, {fold_case_and_accents('destino_uf')})",
)
# A mode's lead over the runner-up is significant if it is at least this many standard errors.
_SIGNIFICANCE_THRESHOLD = 2


def predict_modes(legs: DataFrame) -> DataFrame:
    """Return each leg with its ``row_role`` and ``predicted_mode``. ``legs`` must include the ``TRIP_FEATURES``."""
    columns = [TRIP_ID, "sequencia_trecho", "row_role", MODE]
    features_expr = f"array({', '.join(digest([split_expr]) for split_expr in _SPLIT_EXPRESSIONS)}) AS answers"
    featurized = legs.selectExpr(
        "*", row_role(f"{MODE} IS NULL", "unknown"), features_expr
    )
    examples = materialize(
        featurized.selectExpr(*columns, "answers", "xxhash64(answers) AS leaf")
    )
    train_label_expr = f"if({IS_TRAIN}, {MODE}, NULL) AS {MODE}"
    leaves = materialize(
        summarize(examples, ["leaf", "answers", train_label_expr], legs="count(*)")
    )

    paths = _explode_tree_path(leaves.select("leaf", "answers").distinct())
    path_modes = lookup_join(
        paths,
        materialize(_dominant_mode_per_node(leaves.dropna())),
        ["node"],
        spread_by="leaf",
    )
    leaf_predictions = materialize(
        summarize(path_modes, ["leaf"], predicted_mode="max_by(leader, depth)")
    )
    return lookup_join(examples, leaf_predictions, ["leaf"], "left").select(
        *columns, "predicted_mode"
    )


def evaluate_mode_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the test accuracy of the model and of a baseline that predicts the most frequent training mode."""
    baseline_mode = (
        _modes_by_frequency(predictions.filter(IS_TRAIN)).limit(1).select(MODE).scalar()
    )
    confusion_counts = summarize(
        predictions.filter(IS_TEST), [MODE, "predicted_mode"], legs="count(*)"
    )
    return summarize(
        confusion_counts.withColumn("guess", baseline_mode),
        [],
        test_rows="nvl(sum(legs), 0)",
        accuracy=f"sum(legs * int({collate_insensitive(MODE)} = predicted_mode)) / sum(legs)",
        baseline_accuracy=f"sum(legs * int({collate_insensitive(MODE)} = guess)) / sum(legs)",
    )


def _explode_tree_path(leaves: DataFrame) -> DataFrame:
    """Explode each row into one row per ``node`` on the path from the root (``depth`` 0) to its leaf."""
    levels = leaves.selectExpr(
        "*", f"explode(sequence(0, {len(_SPLIT_EXPRESSIONS)})) AS depth"
    )
    return levels.selectExpr("*", "xxhash64(slice(answers, 1, depth)) AS node")


def _dominant_mode_per_node(leaves: DataFrame) -> DataFrame:
    """Return the most frequent mode for the root and for each node where its lead is significant."""
    per_spelling = summarize(
        _explode_tree_path(leaves), ["node", "depth", MODE], legs="sum(legs)"
    )
    top_spelling = f"max_by({MODE}, (legs, {MODE}))"
    per_mode = summarize(
        per_spelling,
        ["node", "depth", collate_insensitive(MODE)],
        leader=top_spelling,
        legs="sum(legs)",
    )
    window = "OVER (PARTITION BY node ORDER BY legs DESC, leader)"
    return (
        per_mode.selectExpr(
            "*",
            f"row_number() {window} AS place",
            f"lead(legs, 1, 0) {window} AS rival",
        )
        .filter(
            f"place = 1 AND (depth = 0 OR legs - rival >= {_SIGNIFICANCE_THRESHOLD} * sqrt(legs + rival))"
        )
        .select("node", "leader")
    )


def _modes_by_frequency(legs: DataFrame) -> DataFrame:
    return sum_by_name(legs.selectExpr(MODE, "1L AS legs"), MODE).orderBy(
        desc("legs"), MODE
    )
