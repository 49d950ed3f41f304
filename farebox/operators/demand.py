"""Demand by pickup zone and hour: trips under way, unusual hours and a forecast.

Trips are counted per zone and hour first. What follows works on those counts,
whose number depends on zones and days, not on trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.sizing import written_copy

EVERY_HOUR = "explode(sequence(0L, 23L))"
UNUSUAL_LIMIT = 5.0

#: Days whose trips a forecast is made from, and days that it looks ahead.
HISTORY_DAYS, FORECAST_DAYS = 28, 7
#: City-wide trips in an hour of the week at which its own level counts as much as that of the hour on all days.
WEEKDAY_TRUST = 2000

MICROS = 1_000_000


def zone_hour_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_zone_id", "pickup_date", F.col("pickup_hour").cast("bigint").alias("pickup_hour")).agg(
        F.count("*").alias("trips")
    )


def trips_under_way(fact: DataFrame) -> DataFrame:
    """The most trips under way at once per day, for each pickup zone and (zone NULL) for the whole city.

    A trip counts from its pickup until just before its dropoff, on every date
    that it touches. Starts raise the number and ends lower it. The sum runs
    within single hours and is carried on from the hours before, of which a day
    has few, so a day of the whole city is spread over many tasks. One shuffle by
    hour serves the zones and the city.
    """
    last = F.greatest(F.to_date("pickup_at"), F.to_date(F.timestamp_micros(F.unix_micros("dropoff_at") - 1)))
    days = fact.select("pickup_zone_id", "pickup_at", "dropoff_at", F.explode(F.sequence(F.to_date("pickup_at"), last)).alias("service_date"))
    midnight, next_midnight = F.col("service_date").cast("timestamp"), F.date_add("service_date", 1).cast("timestamp")
    start, end = F.greatest("pickup_at", midnight), F.least("dropoff_at", next_midnight)
    micros = F.unix_micros(end) - F.unix_micros(start)
    event = lambda at, change, time: F.struct(at.alias("at"), F.lit(change).alias("change"), time.alias("micros"))
    events = days.select(
        "pickup_zone_id", "service_date", F.explode(F.array(event(start, 1, micros), event(end, -1, F.lit(0).cast("bigint")))).alias("e")
    ).select("pickup_zone_id", "service_date", "e.*")

    # An end at the next midnight belongs to the day that it ends, in an hour of its own.
    hour = F.floor((F.unix_micros("at") - F.unix_micros(midnight)) / (3600 * MICROS))
    events = events.withColumn("hour", hour).repartition("service_date", "hour")
    # Changes at the same instant are peers in these windows, so each row sees all of them.
    running = lambda *keys: F.sum("change").over(Window.partitionBy("service_date", "hour", *keys).orderBy("at"))
    best = lambda level: F.max(F.struct(F.col(level).alias("trips"), (-F.unix_micros("at")).alias("earliest"))).alias(level)
    levels = events.withColumn("city", running()).withColumn("zone", running("pickup_zone_id"))
    by_zone = levels.groupBy("service_date", "hour", "pickup_zone_id").agg(
        best("city"), best("zone"), F.sum("change").alias("change"), F.sum("micros").alias("micros")
    )
    both = F.array(F.struct("pickup_zone_id", F.col("zone").alias("best")), F.struct(F.lit(None).alias("pickup_zone_id"), F.col("city").alias("best")))
    hours = by_zone.select("service_date", "hour", "change", "micros", F.inline(both)).groupBy("pickup_zone_id", "service_date", "hour").agg(
        F.max("best").alias("best"), F.sum("change").alias("change"), F.sum("micros").alias("micros")
    )
    earlier = Window.partitionBy("pickup_zone_id", "service_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("best.trips") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peak = F.max(F.struct(F.col("level"), F.col("best.earliest"))).alias("peak")
    return (
        hours.withColumn("level", level).groupBy("pickup_zone_id", "service_date").agg(peak, F.sum("micros").alias("micros"))
        .where("peak.level > 0")
        .select(
            "pickup_zone_id", "service_date", F.col("peak.level").alias("peak_trips"),
            F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"), (F.col("micros") / (3600.0 * MICROS)).alias("trip_hours"),
        )
    )


def unusual_demand(fact: DataFrame, limit: float = UNUSUAL_LIMIT) -> DataFrame:
    """Every zone's hours against the median of the same hour on the same day of the week.

    Days without trips count as 0. An hour is unusual if it is more than ``limit``
    times the median deviation (1 at least) away from its median.
    """
    counts = written_copy(zone_hour_counts(fact), "zone-hour-counts")
    span = counts.groupBy("pickup_zone_id").agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    bounds = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    every_day = F.explode(F.sequence(*[F.lit(bounds[c]).cast("date") for c in ("lo", "hi")])).alias("pickup_date")
    hours = span.select("pickup_zone_id", every_day).withColumn("pickup_hour", F.expr(EVERY_HOUR))
    key = ["pickup_zone_id", "pickup_date", "pickup_hour"]
    filled = hours.join(counts, key, "left").fillna(0, ["trips"])
    alike = Window.partitionBy("pickup_zone_id", "pickup_hour", F.dayofweek("pickup_date"))
    usual = filled.withColumn("usual_trips", F.median("trips").over(alike))
    spread = usual.withColumn("spread", F.median(F.abs(F.col("trips") - F.col("usual_trips"))).over(alike))
    away = F.abs(F.col("trips") - F.col("usual_trips"))
    judged = spread.withColumn("unusual", away > limit * F.greatest("spread", F.lit(1.0)))
    return judged.where("trips != 0 OR usual_trips != 0").select(*key, "trips", "usual_trips", "spread", "unusual")


def forecast_zone_demand(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Expected trips of every pickup zone and hour in the week after ``as_of``.

    ``as_of`` defaults to seven days before the last trip. Trips of single zones
    and hours are few, so half of a forecast is the zone's own mean in that hour of
    the day over four weeks, and half is its trips a day, dealt out over the hours
    as the whole city's are. Both are scaled by how busy the city is in that hour of
    the week. Nothing after ``as_of`` is used.
    """
    counts = written_copy(zone_hour_counts(fact), "zone-hour-counts")
    last = counts.agg(F.max("pickup_date")).first()[0]
    as_of = as_of or (last and last - dt.timedelta(days=FORECAST_DAYS))
    start, end = F.lit(as_of).cast("date"), F.lit(last).cast("date")
    known = counts.where(F.col("pickup_date") <= start)
    recent = known.where(F.col("pickup_date") > F.date_sub(start, HISTORY_DAYS))

    own = recent.groupBy("pickup_zone_id", "pickup_hour").agg((F.sum("trips") / HISTORY_DAYS).alias("own"))
    zones = recent.groupBy("pickup_zone_id").agg((F.sum("trips") / HISTORY_DAYS).alias("a_day"))
    ahead = F.explode(F.sequence(F.date_add(start, 1), F.date_add(start, FORECAST_DAYS))).alias("pickup_date")
    hours = known.select("pickup_zone_id").distinct().select("pickup_zone_id", ahead)
    hours = hours.withColumn("pickup_hour", F.expr(EVERY_HOUR)).withColumn("day", F.dayofweek("pickup_date"))
    expected = (F.coalesce("own", F.lit(0.0)) + F.coalesce(F.col("a_day") * F.col("share"), F.lit(0.0))) / 2
    trips = F.when(F.col("pickup_date") <= end, F.coalesce("trips", F.lit(0)))
    return (
        hours.join(own, ["pickup_zone_id", "pickup_hour"], "left").join(zones, "pickup_zone_id", "left")
        .join(F.broadcast(city_week(recent)), ["day", "pickup_hour"], "left")  # an hour of the week a row, 168 at most
        .join(counts, ["pickup_zone_id", "pickup_date", "pickup_hour"], "left")
        .select(
            "pickup_zone_id", "pickup_date", "pickup_hour", trips.cast("bigint").alias("trips"),
            (expected * F.coalesce("busy", F.lit(1.0))).alias("expected_trips"),
        )
    )


def city_week(recent: DataFrame) -> DataFrame:
    """For each hour of the week: the hour's share of the city's trips on all days, and how busy it is on that day.

    The fewer trips the city has in an hour, the less its days count as different.
    """
    by_day = recent.groupBy(F.dayofweek("pickup_date").alias("day"), "pickup_hour").agg(F.sum("trips").alias("n"))
    in_hour = F.sum("n").over(Window.partitionBy("pickup_hour"))
    busy = (F.col("n") + WEEKDAY_TRUST) / (in_hour / 7 + WEEKDAY_TRUST)
    share = in_hour / F.sum("n").over(Window.partitionBy())
    return by_day.select("day", "pickup_hour", busy.alias("busy"), share.alias("share"))
