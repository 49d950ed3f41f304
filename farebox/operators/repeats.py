"""Trips that were probably reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.numeric import as_exact

NEAR_SECONDS = 60
NEAR_DOLLARS = 1

SAME = ("vendor_id", "pickup_zone_id", "dropoff_zone_id")
COPIED = ("trip_key", "copies", "pickup_at", "total_amount")


def near_repeated_trips(fact: DataFrame, seconds: int = NEAR_SECONDS, dollars: float = NEAR_DOLLARS) -> DataFrame:
    """Pairs of trip keys of one vendor and route whose pickups and totals lie close together.

    A key that occurs more than once is also paired with itself. Pickups fall into
    bins of ``seconds``, so near ones are in the same bin or in neighbouring ones:
    keys only meet others of their vendor, route and moment, and no pair twice.
    """
    keys = fact.groupBy("trip_key", *SAME, "pickup_at", "total_amount").agg(F.count("*").alias("copies"))
    moment = F.unix_micros("pickup_at")
    placed = keys.withColumns({"bin": F.floor(moment / (max(seconds, 1) * 1_000_000)), "moment": moment, "total": as_exact("total_amount")})
    first = placed.withColumn("meets", F.col("bin"))
    second = placed.withColumn("meets", F.explode(F.array(F.col("bin"), F.col("bin") - 1)))
    first, second = (side.select([F.col(c).alias(f"{name}_{c}") for c in side.columns]) for name, side in (("a", first), ("b", second)))
    alike = [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in (*SAME, "meets")]
    order = lambda side: F.struct(f"{side}_bin", f"{side}_trip_key")
    near = first.join(second, alike).where(
        (order("a") < order("b"))
        & (F.abs(F.col("a_moment") - F.col("b_moment")) <= seconds * 1_000_000)
        & (F.abs(F.col("a_total") - F.col("b_total")) <= dollars)
    )
    smaller = F.col("a_trip_key") < F.col("b_trip_key")
    sides = [F.struct(*[F.col(f"{side}_{c}").alias(c) for c in COPIED]) for side in "ab"]
    pairs = near.select(F.when(smaller, sides[0]).otherwise(sides[1]).alias("x"), F.when(smaller, sides[1]).otherwise(sides[0]).alias("y"))
    itself = F.struct(*COPIED)
    pairs = pairs.unionByName(keys.where("copies > 1").select(itself.alias("x"), itself.alias("y")))
    return pairs.select(
        "x.trip_key", F.col("y.trip_key").alias("other_key"), "x.copies", F.col("y.copies").alias("other_copies"),
        "x.pickup_at", F.col("y.pickup_at").alias("other_pickup_at"),
        "x.total_amount", F.col("y.total_amount").alias("other_total_amount"),
    )
