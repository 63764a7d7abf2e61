"""Topic modelling of free-text trip purposes, with spending per topic.

Purposes are too short to cluster reliably on their own terms. Latent semantic analysis first
extracts components from term co-occurrence, and k-means then clusters the purposes in that
space. Boilerplate appended to all kinds of purposes produces no strong component, so it does
not become a topic. Identical texts are deduplicated and weighted by their trip count.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, size, when

from viatica.functions.amounts import decimal_mean, money_sum, safe_divide
from viatica.functions.text import words
from viatica.learning.directions import (
    TERM_BUCKETS_EXPR,
    project_onto_components,
    fit_spectral_components,
)
from viatica.operators.frames import summarize
from viatica.operators.ordered import with_ranking
from viatica.sources.scratch import materialize

# Terms used by less than this share of trips can contribute to a topic but cannot form their own.
MIN_TOPIC_SHARE = 0.0005
TERMS_PER_TOPIC = 6


def spending_by_topic(trips: DataFrame, num_topics: int | None = None) -> DataFrame:
    """Return topics ranked by total cost, each with its top terms and a representative purpose.

    Every trip is counted once. Trips whose purpose has no usable terms are grouped into one row
    without terms. ``num_topics`` is estimated from the data unless it is given.
    """
    assignments = materialize(assign_topics(aggregate_purpose_texts(trips), num_topics))
    totals = summarize(
        assignments,
        ["theme"],
        example="max_by(example, (trips, example)) FILTER (WHERE theme IS NOT NULL)",
        qtd_viagens="sum(trips)",
        custo_total=money_sum("cost", 22),
    )
    return with_ranking(
        totals.join(_top_terms_per_topic(assignments), "theme", "left"),
        "custo_total",
        "top_terms",
    ).selectExpr(
        "ranking",
        "top_terms",
        "example",
        "qtd_viagens",
        "custo_total",
        f"{decimal_mean('custo_total', 'qtd_viagens', 16)} AS custo_medio",
        f"{safe_divide('custo_total', 'sum(custo_total) OVER ()')} AS cost_share",
    )


def aggregate_purpose_texts(trips: DataFrame) -> DataFrame:
    """Group trips by the word sequence of their purpose, returning its ``terms``, trip count, cost and an example."""
    # Purposes often differ only in a number, so most are deduplicated before tokenization.
    purposes = summarize(
        trips,
        [r"regexp_replace(nvl(motivo, ''), r'[^\p{L}\p{M}]+', ' ') AS wording"],
        trips="count(*)",
        cost="sum(valor_total)",
        example="min(motivo)",
    )
    stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("portuguese"))
    terms_expr = f"filter(array_except({words('wording')}, {words(repr(stop_words))}), term -> length(term) > 2)"
    return materialize(purposes.withColumn("terms", expr(terms_expr)).drop("wording"))


def assign_topics(
    purposes: DataFrame,
    num_topics: int | None = None,
    min_topic_share: float = MIN_TOPIC_SHARE,
) -> DataFrame:
    """Add a ``theme`` column with each purpose's topic id, which is null only if the purpose has no terms."""
    hashed = purposes.withColumn("buckets", expr(TERM_BUCKETS_EXPR))
    has_terms = size("terms") > 0
    components = fit_spectral_components(
        hashed.filter(has_terms), min_topic_share, num_topics
    )
    if len(components) < 2:
        return purposes.withColumn("theme", when(has_terms, 0))
    projected = materialize(
        hashed.withColumn("place", project_onto_components(components, "buckets"))
    )
    projected = projected.withColumn("features", array_to_vector("place"))
    kmeans = KMeans(
        k=len(components),
        seed=1,
        initSteps=4,
        tol=0.01,
        weightCol="trips",
        predictionCol="theme",
    )
    assignments = kmeans.fit(projected.filter(has_terms)).transform(projected)
    return assignments.select(
        *purposes.columns, when(has_terms, col("theme")).alias("theme")
    )


def _top_terms_per_topic(assignments: DataFrame) -> DataFrame:
    """Return the terms that are frequent in each topic and rare in the others."""
    terms = assignments.selectExpr("theme", "trips", "explode(terms) AS term")
    term_counts = summarize(terms, ["theme", "term"], trips="sum(trips)")
    # One row per topic, so the unpartitioned window and the broadcast are cheap.
    shares = summarize(assignments, ["theme"], trips="sum(trips)").selectExpr(
        "theme", "trips / sum(trips) OVER () AS share"
    )
    top_terms = (
        term_counts.join(broadcast(shares), "theme")
        .selectExpr(
            "*",
            "trips * (trips / sum(trips) OVER (PARTITION BY term) - share) AS weight",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY theme ORDER BY weight DESC, term) AS place",
        )
        .filter(f"place <= {TERMS_PER_TOPIC}")
    )
    return summarize(
        top_terms,
        ["theme"],
        top_terms="array_join(sort_array(collect_list((place, term))).term, ', ')",
    )
