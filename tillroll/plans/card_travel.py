"""Cards used at two stores too far apart for the time between the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import assemble_timestamp, seconds_between
from tillroll.functions.numbers import coerce_number
from tillroll.operators.analytics import previous_row
from tillroll.plans import loads
from tillroll.plans.geography import haversine_km
from tillroll.plans.warehouse import open_warehouse

# Faster than any scheduled flight, in km/h.
MAX_SPEED_KMH = 900.0


def located_stores(fetched: DataFrame) -> DataFrame:
    """Stores of the store dimension with a longitude of their own, not the average of the others."""
    steps = loads.store_steps(fetched.withColumn("_located", coerce_number("longitude").isNotNull()))
    return loads.store_type_and_coordinates(loads.store_winners(steps)).where("_located").select(
        "store_code", "latitude", "longitude")


def card_uses(orders: DataFrame, dates: DataFrame, stores: DataFrame) -> DataFrame:
    """Each card, sale time and located store once."""
    times = dates.select("date_uuid", assemble_timestamp("year", "month", "day", "timestamp").alias("sale_time"))
    return (orders.where(F.col("card_number").isNotNull()).select("card_number", "date_uuid", "store_code")
            .join(times.where(F.col("sale_time").isNotNull()), "date_uuid")
            .select("card_number", "sale_time", "store_code").distinct()
            .join(stores, "store_code"))


def impossible_moves(uses: DataFrame, max_speed: float = MAX_SPEED_KMH) -> DataFrame:
    """Uses of a card that the one before, at another store, was too far away for."""
    order = ["sale_time", "store_code", "latitude", "longitude"]
    moves = previous_row(uses, ["card_number"], order, F.date_trunc("hour", F.col("sale_time")), "_before")
    distance = haversine_km(F.col("_before.latitude"), F.col("_before.longitude"), F.col("latitude"), F.col("longitude"))
    hours = seconds_between("_before.sale_time", "sale_time") / 3600
    return (moves.where(F.col("_before.store_code") != F.col("store_code"))
            .withColumn("distance_km", distance).where(F.col("distance_km") > max_speed * hours)
            .select("card_number", "sale_time", "store_code", F.col("_before.sale_time").alias("previous_sale_time"),
                    F.col("_before.store_code").alias("previous_store_code"), "distance_km"))


def impossible_card_travel(spark: SparkSession, source_dir: str, max_speed: float = MAX_SPEED_KMH,
                           warehouse: str | None = None) -> DataFrame:
    """Card uses that would need travel faster than ``max_speed`` km/h, a sign of a copied card."""
    wh = open_warehouse(spark, source_dir, warehouse)
    return impossible_moves(card_uses(wh.orders, wh.dates, located_stores(wh.fetched_stores)), max_speed)
