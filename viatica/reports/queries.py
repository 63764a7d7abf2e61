"""Report entry points. Each runs on a warehouse, or on a folder of raw tables that are cleaned on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.layers import gold
from viatica.layers.silver import semi_join_trips, open_silver
from viatica.model import CHILD_ENTITIES, LEGS, PAYMENTS, TICKETS
from viatica.reports import (
    fares,
    headlines,
    networks,
    payments,
    reconciliation,
    routes,
    spending,
    travellers,
)
from viatica.sources.warehouse import Warehouse


def top_bodies_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five superior bodies with the highest total net cost."""
    return headlines.costliest_bodies(open_silver(spark, data_dir).trips)


def top_destinations_by_mean_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three destination strings with the highest mean cost, among those with at least 30 trips."""
    return headlines.costliest_destinations(open_silver(spark, data_dir).trips)


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest trip by duration, with its details and costs."""
    return headlines.longest(open_silver(spark, data_dir).trips)


def longest_trips_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest trips with a positive net cost."""
    return headlines.longest_with_cost(open_silver(spark, data_dir).trips)


def top_paying_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bodies by total paid, queried through the gold view."""
    silver = open_silver(spark, data_dir)
    return headlines.biggest_payers(
        gold.publish_temporary_view(silver.trips, silver.unlinked(PAYMENTS))
    )


def mean_payment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by mean amount."""
    return headlines.mean_by_payment_type(open_silver(spark, data_dir).payments)


def legs_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transport modes by leg count."""
    return headlines.transport_modes(open_silver(spark, data_dir).legs)


def top_destination_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destination states by leg count."""
    return headlines.busiest_states(open_silver(spark, data_dir).legs)


def format_trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trip's cost and duration for display."""
    return headlines.format_display_values(open_silver(spark, data_dir).trips)


def monthly_cost_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each body's monthly cost by component, with running total and month-over-month change."""
    return spending.compute_monthly_costs(open_silver(spark, data_dir).trips)


def urgent_trip_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each body's urgent trip count and cost premium over regular trips."""
    return spending.compute_urgency_premium(open_silver(spark, data_dir).trips)


def cost_by_duration_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate costs by duration band, including the number of trips with a positive cost."""
    return spending.aggregate_costs_by_duration(open_silver(spark, data_dir).trips)


def rank_destinations_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split destination strings into individual destinations and rank them by mean trip cost."""
    return spending.rank_destinations_by_mean_cost(open_silver(spark, data_dir).trips)


def active_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per body and day, with costs prorated over the days travelled."""
    return spending.compute_daily_activity(open_silver(spark, data_dir).trips)


def payments_rollup_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments by body, paying agency and paying unit, including the grand total."""
    silver = open_silver(spark, data_dir)
    return payments.payer_rollup(silver.trips, silver.unlinked(PAYMENTS))


def cross_body_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bodies that pay for other bodies' trips."""
    silver = open_silver(spark, data_dir)
    return payments.payments_between_bodies(silver.trips, silver.raw(PAYMENTS))


def duplicate_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate payments for the same trip, with the potential overpayment."""
    silver = open_silver(spark, data_dir)
    return payments.find_duplicate_payments(silver.trips, silver.unlinked(PAYMENTS))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment amounts by type."""
    return payments.estimate_payment_quantiles(open_silver(spark, data_dir).payments)


def reconcile_cost_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported net trip cost against total payments for each body."""
    silver = open_silver(spark, data_dir)
    return reconciliation.reconcile_by_body(silver.trips, silver.unlinked(PAYMENTS))


def reconcile_cost_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose reported cost does not match their payments or tickets."""
    silver = open_silver(spark, data_dir)
    return reconciliation.reconcile_by_trip(
        silver.trips, silver.unlinked(PAYMENTS), silver.unlinked(TICKETS)
    )


def cancelled_trip_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled trips whose payments have not been fully refunded."""
    silver = open_silver(spark, data_dir)
    return reconciliation.find_unrefunded_cancelled_trips(
        silver.trips, silver.unlinked(PAYMENTS)
    )


def trips_without_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with no cost, payment or ticket posted yet."""
    silver = open_silver(spark, data_dir)
    return reconciliation.find_trips_without_costs(
        silver.trips, *map(silver.unlinked, CHILD_ENTITIES)
    )


def ticket_route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median, maximum and total fare per route and transport mode."""
    return fares.route_benchmarks(open_silver(spark, data_dir).tickets)


def ticket_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that cost more than three times the median of comparable tickets."""
    return fares.find_overpriced_tickets(open_silver(spark, data_dir).tickets)


def ticket_lead_time_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each body's ticket purchases and fares by booking lead time."""
    silver = open_silver(spark, data_dir)
    return fares.fares_by_lead_time(silver.trips, silver.unlinked(TICKETS))


def state_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs between each pair of states, with the most common transport mode."""
    silver = open_silver(spark, data_dir)
    return routes.compute_state_flows(silver.trips, silver.unlinked(LEGS))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-to-city routes that account for at least 0.1% of legs."""
    return routes.find_frequent_routes(open_silver(spark, data_dir).legs)


def trip_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trip's itinerary, counting missing legs, location jumps and date reversals."""
    silver = open_silver(spark, data_dir)
    return semi_join_trips(
        routes.build_itineraries(silver.unlinked(LEGS)), silver.trips
    )


def per_diem_by_destination_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate per-diem spending to destination states by days spent in each."""
    silver = open_silver(spark, data_dir)
    return routes.allocate_per_diems_by_state(silver.trips, silver.unlinked(LEGS))


def city_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's importance as a hub in the graph of travelled legs."""
    return networks.hub_scores(open_silver(spark, data_dir).legs)


def cheapest_fares_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest path from the busiest city to every other city, alongside the direct fare."""
    return networks.cheapest_from_hub(open_silver(spark, data_dir).tickets)


def top_travellers_per_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's top ten travellers by total cost."""
    return travellers.get_top_travellers_by_cost(open_silver(spark, data_dir).trips)


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that overlap another trip by the same traveller."""
    return travellers.find_overlapping_trips(open_silver(spark, data_dir).trips)


def co_traveller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of people connected by travelling together."""
    return travellers.find_co_traveller_groups(open_silver(spark, data_dir).trips)


def approx_travellers_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct travellers per body and month from stored, mergeable HyperLogLog sketches."""
    sketches = travellers.build_monthly_sketches(open_silver(spark, data_dir).trips)
    return travellers.estimate_distinct_travellers(
        Warehouse.fresh(spark).replace(travellers.TRAVELLER_SKETCHES, sketches)
    )
