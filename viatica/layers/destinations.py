"""Normalize each trip's free-text destination list into a separate silver table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, split, transform, trim

from viatica.model import TRIP_ID, Table

TRIP_DESTINATIONS = Table("silver_viagem_destino")
SEPARATOR = ","


def with_destination_list(trips: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add a ``destinations`` array of the trimmed, non-blank entries in ``destinos``, preserving order."""
    destinations = transform(split("destinos", re.escape(separator)), lambda x: trim(x))
    return trips.withColumn("destinations", array_remove(destinations, ""))


def split_destinations(trips: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Explode trips into one row per destination with a 1-based ordinal, keeping duplicates."""
    exploded = with_destination_list(trips, separator).selectExpr(
        TRIP_ID, "posexplode(destinations) AS (pos, destino)"
    )
    return exploded.selectExpr(TRIP_ID, "pos + 1 AS ordinal", "destino")
