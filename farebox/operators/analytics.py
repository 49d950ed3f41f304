"""Questions asked of the marts: revenue, demand, tipping, speed and duplicates.

Dashboard figures read the small aggregate tables rather than the fact table.
Top-k results use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by one small merge, never a global sort of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.numeric import as_exact, exact_mean, exact_sum
from farebox.functions.sizing import broadcast_if_small
from farebox.settings import AIRPORT_SERVICE_ZONES


def top_zones(daily_zone: DataFrame, n: int = 10) -> DataFrame:
    """The n label groups (borough, zone_name) with the most revenue.

    Ids that share both labels merge; NULL labels form their own group. Ties
    are broken by the labels, ascending, NULLs last.
    """
    groups = daily_zone.groupBy("borough", "zone_name").agg(
        exact_sum("revenue").alias("revenue"), F.sum("trips").cast("bigint").alias("trips")
    )
    return groups.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone_name")
    ).limit(n)


def top_zones_by_month(daily_zone: DataFrame, n: int = 10) -> DataFrame:
    """Per pickup month, the n label groups with the most revenue, ranked from 1.

    Revenue is summed per (month, borough, zone_name) first, so the window
    ranks one small row per zone and month. The rank filter lets Spark keep
    only each month's top n inside every task before the window's shuffle.
    Ties follow the labels, ascending, NULLs last, as in ``top_zones``.
    """
    month = (F.year("pickup_date") * 100 + F.month("pickup_date")).alias("year_month")
    groups = daily_zone.groupBy(month, "borough", "zone_name").agg(
        exact_sum("revenue").alias("revenue"), F.sum("trips").cast("bigint").alias("trips")
    )
    order = Window.partitionBy("year_month").orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone_name")
    )
    ranked = groups.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("year_month", "rank", "borough", "zone_name", "revenue", "trips")


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Per pickup hour, weekend and weekday trips side by side; a missing side is 0."""
    return (
        hourly.groupBy("pickup_hour")
        .agg(
            F.sum(F.when(F.col("is_weekend"), F.col("trips")).otherwise(0)).cast("bigint").alias("weekend_trips"),
            F.sum(F.when(~F.col("is_weekend"), F.col("trips")).otherwise(0)).cast("bigint").alias("weekday_trips"),
        )
        .orderBy("pickup_hour")
    )


def tip_by_payment(fact: DataFrame) -> DataFrame:
    """Trips and mean per-trip tip rate per payment label, busiest first."""
    return (
        fact.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.round(exact_mean("tip_rate"), 4).alias("avg_tip_rate"))
        .orderBy(F.desc("trips"), F.asc("payment_type"))
    )


def speed_by_hour(fact: DataFrame) -> DataFrame:
    """Mean of per-trip speeds by pickup hour (not total miles over total time)."""
    return (
        fact.groupBy("pickup_hour")
        .agg(F.round(exact_mean("avg_speed_mph"), 2).alias("avg_speed_mph"))
        .orderBy("pickup_hour")
    )


def length_distribution(fact: DataFrame) -> DataFrame:
    """Trip count and mean ticket per length bucket."""
    return fact.groupBy("trip_length_bucket").agg(
        F.count(F.lit(1)).alias("trips"), F.round(exact_mean("total_amount"), 2).alias("avg_ticket")
    )


def weighted_ticket(daily_zone: DataFrame) -> DataFrame:
    """Overall average ticket: total revenue over total trips, never a mean of means."""
    totals = daily_zone.agg(
        F.sum("trips").cast("bigint").alias("trips"), exact_sum("revenue").alias("revenue")
    )
    return totals.withColumn(
        "avg_ticket", F.try_divide(F.col("revenue"), F.col("trips").cast("double"))
    )


def hourly_demand_per_day(fact: DataFrame) -> DataFrame:
    """Hourly trips divided by the number of weekdays or weekend days in the calendar.

    The calendar runs from the first to the last pickup date of all trips. Each
    hour keeps its own bounds, so one pass over the trips gives both, and only
    the few hourly rows are looked at together.
    """
    hourly = fact.groupBy("pickup_hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last")
    )
    all_hours = Window.partitionBy()
    calendar = F.sequence(F.min("first").over(all_hours), F.max("last").over(all_hours))
    days = F.filter("calendar", lambda day: F.dayofweek(day).isin(1, 7) == F.col("is_weekend"))
    return hourly.withColumn("calendar", calendar).select(
        "pickup_hour",
        "is_weekend",
        "trips",
        F.size(days).cast("bigint").alias("days"),
    ).withColumn("trips_per_day", F.try_divide(F.col("trips").cast("double"), F.col("days").cast("double")))


def weighted_tip_rate(daily_zone: DataFrame) -> DataFrame:
    """Trip-weighted mean of daily zone tip rates, over groups that have a rate."""
    rated = daily_zone.where(F.col("avg_tip_rate").isNotNull())
    weighted = F.sum(as_exact("avg_tip_rate") * F.col("trips")).cast("double")
    trips = F.sum("trips").cast("bigint")
    return rated.agg(trips.alias("trips"), weighted.alias("weighted")).select(
        "trips", F.try_divide(F.col("weighted"), F.col("trips").cast("double")).alias("avg_tip_rate")
    )


def daily_trend(daily_zone: DataFrame) -> DataFrame:
    """Trips per day across all zones (days without trips do not appear)."""
    return daily_zone.groupBy("pickup_date").agg(F.sum("trips").cast("bigint").alias("trips"))


def top_duplicate_keys(fact: DataFrame, n: int = 20) -> DataFrame:
    """The n most repeated trip keys (n > 1), ties by key."""
    counts = fact.groupBy("trip_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counts.orderBy(F.desc("n"), F.asc("trip_key")).limit(n)


def exact_tip_rate(fact: DataFrame) -> DataFrame:
    """Per month, summed tips over summed fares for trips that have a tip rate."""
    rated = fact.where(F.col("tip_rate").isNotNull() & ~F.isnan("tip_rate"))
    sums = rated.groupBy("year_month").agg(
        exact_sum("tip_amount").alias("tips"), exact_sum("fare_amount").alias("fares")
    )
    return sums.withColumn("tip_rate", F.try_divide(F.col("tips"), F.col("fares")))


def trip_duration_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup zone.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a zone holding a large share of all trips costs
    no more memory than a small one. With the default accuracy the rank error
    is at most 1/10000 of the group size.
    """
    d = F.col("trip_duration_min")
    zones = fact.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx(d, [0.5, 0.9], accuracy).alias("durations")
    )
    return zones.select(
        "pickup_zone_id",
        "trips",
        F.get("durations", 0).alias("p50_duration_min"),
        F.get("durations", 1).alias("p90_duration_min"),
    )


def approx_distinct_trip_keys(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per month, exact trips and a HyperLogLog++ estimate of distinct trip keys."""
    return fact.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("trip_key", relative_sd).alias("distinct_keys"),
    )


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per month, trips and revenue from each pickup borough to each dropoff borough.

    Trips are summed per (month, pickup zone, dropoff zone) first, inside each
    task, and only those pairs are labelled with the broadcast zone boroughs
    and summed again, so no trip row is ever joined. A zone id without a zone
    row has a NULL borough. Revenue stays an exact decimal through both sums.
    """
    pairs = fact.groupBy("year_month", "pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(as_exact("total_amount")).alias("revenue")
    )
    boroughs = broadcast_if_small(zones.select("zone_id", "borough"))
    pickup = boroughs.select(F.col("zone_id").alias("pickup_zone_id"), F.col("borough").alias("pickup_borough"))
    dropoff = boroughs.select(F.col("zone_id").alias("dropoff_zone_id"), F.col("borough").alias("dropoff_borough"))
    labelled = pairs.join(pickup, "pickup_zone_id", "left").join(dropoff, "dropoff_zone_id", "left")
    return labelled.groupBy("year_month", "pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").cast("double").alias("revenue")
    )


def airport_share(
    fact: DataFrame, zones: DataFrame, service_zones: tuple[str, ...] = AIRPORT_SERVICE_ZONES
) -> DataFrame:
    """Per month, trips and revenue starting or ending at an airport zone, and their shares.

    A zone is an airport when its service zone is one of ``service_zones``.
    Trips are summed per (month, pickup zone, dropoff zone) first, then the
    pairs are flagged from the broadcast zone table, so no trip row is joined.
    """
    pairs = fact.groupBy("year_month", "pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(as_exact("total_amount")).alias("revenue")
    )
    flags = broadcast_if_small(
        zones.select("zone_id", F.coalesce(F.col("service_zone").isin(*service_zones), F.lit(False)).alias("airport"))
    )
    pickup = flags.select(F.col("zone_id").alias("pickup_zone_id"), F.col("airport").alias("pickup_airport"))
    dropoff = flags.select(F.col("zone_id").alias("dropoff_zone_id"), F.col("airport").alias("dropoff_airport"))
    flagged = pairs.join(pickup, "pickup_zone_id", "left").join(dropoff, "dropoff_zone_id", "left")
    airport = F.coalesce(F.col("pickup_airport"), F.lit(False)) | F.coalesce(F.col("dropoff_airport"), F.lit(False))
    monthly = flagged.groupBy("year_month").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum(F.when(airport, F.col("trips")).otherwise(0)).cast("bigint").alias("airport_trips"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.coalesce(F.sum(F.when(airport, F.col("revenue"))), F.lit(0)).cast("double").alias("airport_revenue"),
    )
    return monthly.withColumns(
        {
            "airport_trip_share": F.try_divide(F.col("airport_trips").cast("double"), F.col("trips").cast("double")),
            "airport_revenue_share": F.try_divide(F.col("airport_revenue"), F.col("revenue")),
        }
    )


def monthly_mix(fact: DataFrame, key: str) -> DataFrame:
    """Per month and value of ``key``: trips, revenue and their shares of the month.

    The month totals come from a window over the aggregated rows (a handful
    per month), with revenue summed as exact decimals, so the shares do not
    depend on the order rows are added in. NULL keys form their own group.
    """
    mix = fact.groupBy("year_month", key).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum(as_exact("total_amount")).alias("revenue_exact")
    )
    month = Window.partitionBy("year_month")
    month_trips = F.sum("trips").over(month).cast("double")
    month_revenue = F.sum("revenue_exact").over(month).cast("double")
    revenue = F.col("revenue_exact").cast("double")
    return mix.select(
        "year_month",
        key,
        "trips",
        revenue.alias("revenue"),
        F.try_divide(F.col("trips").cast("double"), month_trips).alias("trip_share"),
        F.try_divide(revenue, month_revenue).alias("revenue_share"),
    )


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Per month and payment type: trips, revenue and their shares of the month."""
    return monthly_mix(fact, "payment_type")


def vendor_share_by_month(fact: DataFrame) -> DataFrame:
    """Per month and vendor: trips, revenue and their shares of the month."""
    return monthly_mix(fact, "vendor_id")


def next_month(year_month: Column) -> Column:
    """The yyyymm number of the calendar month after ``year_month``."""
    return F.when(year_month % 100 == 12, (F.floor(year_month / 100) + 1) * 100 + 1).otherwise(year_month + 1)


def zone_revenue_change(fact: DataFrame) -> DataFrame:
    """Per pickup zone and month: trips and revenue against the calendar month before.

    Trips are summed per (month, zone) first; in that small result each month
    looks back at the zone's row before it. When the zone had no trips in the month
    before (or that month is not loaded) the previous figures and changes are
    NULL. Revenue stays an exact decimal until the change is taken.
    """
    monthly = fact.groupBy(F.col("year_month").cast("int").alias("year_month"), "pickup_zone_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum(as_exact("total_amount")).alias("revenue_exact")
    )
    before = Window.partitionBy("pickup_zone_id").orderBy("year_month")
    follows = next_month(F.lag("year_month").over(before)) == F.col("year_month")
    joined = monthly.withColumns(
        {
            "prev_trips": F.when(follows, F.lag("trips").over(before)),
            "prev_revenue_exact": F.when(follows, F.lag("revenue_exact").over(before)),
        }
    )
    return joined.select(
        "year_month",
        "pickup_zone_id",
        "trips",
        F.col("revenue_exact").cast("double").alias("revenue"),
        "prev_trips",
        F.col("prev_revenue_exact").cast("double").alias("prev_revenue"),
        (F.col("trips") - F.col("prev_trips")).alias("trips_change"),
        (F.col("revenue_exact") - F.col("prev_revenue_exact")).cast("double").alias("revenue_change"),
    )


def zone_hour_heatmap(fact: DataFrame, zones: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per pickup zone, day of the week (Sunday 1 to Saturday 7) and hour.

    ``days`` counts that weekday's days in the calendar, days without trips
    included, so ``trips_per_day`` is comparable between weekdays.
    """
    keys = ["pickup_zone_id", "pickup_dow", "pickup_hour"]
    trips = fact.withColumn("pickup_dow", F.dayofweek("pickup_date")).groupBy(*keys).agg(F.count("*").alias("trips"))
    days = calendar.groupBy(F.dayofweek("date_day").alias("pickup_dow")).agg(F.count("*").alias("days"))
    labels = zones.select(F.col("zone_id").alias("pickup_zone_id"), "borough", "zone_name")
    labelled = trips.join(F.broadcast(days), "pickup_dow").join(broadcast_if_small(labels), "pickup_zone_id", "left")
    return labelled.select(
        "pickup_zone_id",
        "borough",
        "zone_name",
        "pickup_dow",
        F.col("pickup_hour").cast("bigint").alias("pickup_hour"),
        "trips",
        "days",
        (F.col("trips") / F.col("days")).alias("trips_per_day"),
    )


def tip_rate_by_zone_hour(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean tip rate per pickup zone and hour, every trip with a finite tip rate weighing the same."""
    rates = (
        fact.where(F.abs("tip_rate") < F.lit(float("inf")))
        .groupBy("pickup_zone_id", F.col("pickup_hour").cast("bigint").alias("pickup_hour"))
        .agg(F.count("*").alias("trips"), F.round(exact_mean("tip_rate"), 4).alias("avg_tip_rate"))
    )
    labels = zones.select(F.col("zone_id").alias("pickup_zone_id"), "borough", "zone_name")
    return rates.join(broadcast_if_small(labels), "pickup_zone_id", "left").select(
        "pickup_zone_id", "borough", "zone_name", "pickup_hour", "trips", "avg_tip_rate"
    )


def zone_pair_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Origin-destination matrix per month with both zones' display names."""
    pairs = fact.groupBy("year_month", "pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        F.round(exact_mean("trip_duration_min"), 2).alias("avg_duration_min"),
    )
    names = broadcast_if_small(zones.select("zone_id", "zone_full_name"))
    pickup = names.select(F.col("zone_id").alias("pickup_zone_id"), F.col("zone_full_name").alias("pickup_zone_full_name"))
    dropoff = names.select(F.col("zone_id").alias("dropoff_zone_id"), F.col("zone_full_name").alias("dropoff_zone_full_name"))
    return (
        pairs.join(pickup, "pickup_zone_id", "left")
        .join(dropoff, "dropoff_zone_id", "left")
        .select(
            "year_month",
            "pickup_zone_id",
            "dropoff_zone_id",
            "pickup_zone_full_name",
            "dropoff_zone_full_name",
            "trips",
            "revenue",
            "avg_duration_min",
        )
    )
