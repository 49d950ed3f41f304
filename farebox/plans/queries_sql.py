"""Reference SQL (DuckDB dialect) for the read-only reports of ``farebox.plans.queries``.

Each constant states, as plain SQL over the raw tables registered as views
under their own names, what the report of the same name returns. The tests
run both and compare. The SQL is built from shared CTEs so the cleaning rules
are written once; it follows the same published rules as the Spark code, not
the Spark code itself: dates and hours are taken on UTC wall-clock values,
rounding is half away from zero on the value's shortest decimal text, and
money sums are exact over values taken to 4 decimal places.
"""

from __future__ import annotations


def _round(x: str, places: int) -> str:
    """Half away from zero on the shortest decimal text; NaN and infinities unchanged."""
    exact = f"CAST(ROUND(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} ELSE coalesce({exact}, ROUND({x}, {places})) END)"


def _exact(x: str) -> str:
    return f"TRY_CAST({x} AS DECIMAL(18,4))"


def _exact_sum(x: str) -> str:
    return f"CAST(SUM({_exact(x)}) AS DOUBLE)"


def _exact_mean(x: str) -> str:
    return f"(CAST(SUM({_exact(x)}) AS DOUBLE) / NULLIF(COUNT({_exact(x)}), 0))"


def _int(x: str) -> str:
    """Integer conversion: truncate toward zero; NaN, infinities, out of range give NULL."""
    return f"TRY_CAST(trunc(CAST({x} AS DOUBLE)) AS INTEGER)"


def _ts(x: str) -> str:
    """A stored instant as a UTC wall-clock timestamp."""
    return f"make_timestamp(epoch_us({x}))"


def _epoch_seconds(x: str) -> str:
    """Whole epoch seconds, floored (exact integer arithmetic)."""
    us = f"epoch_us({x})"
    return f"(({us} - ((({us} % 1000000) + 1000000) % 1000000)) // 1000000)"


def _conform_feed(table: str) -> str:
    return f"""
  SELECT {_int('VendorID')} AS vendor_id,
         {_ts('tpep_pickup_datetime')} AS pickup_at,
         {_ts('tpep_dropoff_datetime')} AS dropoff_at,
         {_int('passenger_count')} AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance_miles,
         {_int('PULocationID')} AS pickup_zone_id,
         {_int('DOLocationID')} AS dropoff_zone_id,
         {_int('payment_type')} AS payment_type_id,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(total_amount AS DOUBLE) AS total_amount,
         file_id
  FROM {table}"""


_DURATION = f"CAST({_epoch_seconds('dropoff_at')} - {_epoch_seconds('pickup_at')} AS DOUBLE) / 60"

# Landing log -> current files -> conformed, derived, valid and enriched trips.
BASE_CTES = f"""
notices AS (SELECT DISTINCT * FROM landing_files),
data_files AS (
  SELECT * FROM notices
  WHERE kind = 'data' AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '_')
),
current_files AS (
  SELECT d.* FROM data_files d
  WHERE d.delivery = (SELECT max(x.delivery) FROM data_files x WHERE x.year_month = d.year_month)
),
feed_rows AS ({_conform_feed('trip_records')}
  UNION ALL {_conform_feed('trip_records_2023')}
),
conformed AS (
  SELECT r.* EXCLUDE (file_id), CAST(c.year_month AS INTEGER) AS source_year_month
  FROM feed_rows r JOIN current_files c ON r.file_id = c.file_id
),
with_duration AS (
  SELECT *, {_round(_DURATION, 2)} AS trip_duration_min FROM conformed
),
derived AS (
  SELECT *,
    CASE WHEN trip_duration_min > 0
         THEN {_round('trip_distance_miles / (trip_duration_min / 60)', 2)} END AS avg_speed_mph,
    CASE WHEN fare_amount > 0 THEN {_round('tip_amount / fare_amount', 4)} END AS tip_rate,
    CAST(pickup_at AS DATE) AS pickup_date,
    CAST(hour(pickup_at) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(pickup_at) + 1 AS INTEGER) AS pickup_dow,
    (dayofweek(pickup_at) + 1) IN (1, 7) AS is_weekend,
    CAST(year(pickup_at) AS INTEGER) AS year,
    CAST(month(pickup_at) AS INTEGER) AS month,
    CAST(year(pickup_at) * 100 + month(pickup_at) AS INTEGER) AS year_month
  FROM with_duration
),
ruled AS (
  SELECT *,
    coalesce(pickup_at IS NOT NULL, false) AS R1,
    coalesce(dropoff_at IS NOT NULL, false) AS R2,
    coalesce(dropoff_at > pickup_at, false) AS R3,
    coalesce(year(pickup_at) = source_year_month // 100, false) AS R4,
    coalesce(month(pickup_at) = source_year_month % 100, false) AS R5,
    coalesce(trip_duration_min BETWEEN 1 AND 360, false) AS R6,
    coalesce(trip_distance_miles BETWEEN 0.1 AND 200, false) AS R7,
    coalesce(total_amount BETWEEN 0.01 AND 5000, false) AS R8,
    coalesce(fare_amount >= 0, false) AS R9,
    coalesce(tip_amount >= 0, false) AS R10,
    coalesce(passenger_count IS NULL OR passenger_count BETWEEN 1 AND 8, false) AS R11,
    coalesce(pickup_zone_id IS NOT NULL, false) AS R12,
    coalesce(dropoff_zone_id IS NOT NULL, false) AS R13
  FROM derived
),
valid AS (
  SELECT * EXCLUDE (R1, R2, R3, R4, R5, R6, R7, R8, R9, R10, R11, R12, R13) FROM ruled
  WHERE R1 AND R2 AND R3 AND R4 AND R5 AND R6 AND R7 AND R8 AND R9 AND R10 AND R11 AND R12 AND R13
),
zones_scanned AS (
  SELECT CAST(LocationID AS INTEGER) AS LocationID, CAST(Borough AS VARCHAR) AS Borough,
         CAST(Zone AS VARCHAR) AS Zone, CAST(service_zone AS VARCHAR) AS service_zone
  FROM zone_lookup
),
zones_conformed AS (
  SELECT LocationID AS zone_id,
    CASE WHEN Borough IS NOT NULL THEN array_to_string(
      list_transform(string_split(lower(trim(Borough, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ')
    END AS borough,
    trim(Zone, ' ') AS zone_name,
    trim(service_zone, ' ') AS service_zone
  FROM zones_scanned
),
zones AS (
  SELECT zone_id, borough, zone_name, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_id
      ORDER BY borough ASC NULLS FIRST, zone_name ASC NULLS FIRST, service_zone ASC NULLS FIRST) AS rn
    FROM zones_conformed) WHERE rn = 1
),
clean AS (
  SELECT v.vendor_id, v.pickup_at, v.dropoff_at, v.pickup_date, v.pickup_hour, v.pickup_dow,
    v.is_weekend, v.passenger_count, v.trip_distance_miles, v.trip_duration_min, v.avg_speed_mph,
    v.pickup_zone_id, pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name,
    v.dropoff_zone_id, dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name,
    v.payment_type_id,
    CASE v.payment_type_id WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_type,
    v.fare_amount, v.tip_amount, v.tip_rate, v.tolls_amount, v.total_amount,
    v.source_year_month AS year_month,
    CAST(v.source_year_month // 100 AS INTEGER) AS year,
    CAST(v.source_year_month % 100 AS INTEGER) AS month
  FROM valid v
  LEFT JOIN zones pz ON v.pickup_zone_id = pz.zone_id
  LEFT JOIN zones dz ON v.dropoff_zone_id = dz.zone_id
),
trips_table AS (
  SELECT CAST(vendor_id AS BIGINT) AS vendor_id, pickup_at, dropoff_at, pickup_date,
    CAST(pickup_hour AS BIGINT) AS pickup_hour, CAST(pickup_dow AS BIGINT) AS pickup_dow, is_weekend,
    CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance_miles, trip_duration_min,
    avg_speed_mph, CAST(pickup_zone_id AS BIGINT) AS pickup_zone_id, pickup_borough, pickup_zone_name,
    CAST(dropoff_zone_id AS BIGINT) AS dropoff_zone_id, dropoff_borough, dropoff_zone_name,
    CAST(payment_type_id AS BIGINT) AS payment_type_id, payment_type, fare_amount, tip_amount,
    tip_rate, tolls_amount, total_amount, CAST(year_month AS BIGINT) AS year_month
  FROM clean
),
zone_table AS (
  SELECT CAST(zone_id AS BIGINT) AS zone_id, borough, zone_name, service_zone FROM zones
)"""


def _key_part(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), '_null_')"


_TRIP_KEY = "md5(concat_ws('-', " + ", ".join(
    [
        _key_part("vendor_id"),
        _key_part("epoch_us(pickup_at)"),
        _key_part("epoch_us(dropoff_at)"),
        _key_part("pickup_zone_id"),
        _key_part("dropoff_zone_id"),
        _key_part("passenger_count"),
        _key_part("trip_distance_miles"),
        _key_part("total_amount"),
    ]
) + "))"

# Staging relations and marts over the trips table and the zone table.
MART_CTES = f"""{BASE_CTES},
stg_trips AS (
  SELECT {_TRIP_KEY} AS trip_key, year_month, vendor_id, pickup_at, dropoff_at, pickup_date,
    pickup_hour, pickup_dow, is_weekend, passenger_count, trip_distance_miles, trip_duration_min,
    avg_speed_mph, pickup_zone_id, pickup_borough, pickup_zone_name, dropoff_zone_id,
    dropoff_borough, dropoff_zone_name, payment_type_id, payment_type, fare_amount, tip_amount,
    tip_rate, tolls_amount, total_amount
  FROM trips_table WHERE total_amount > 0 AND trip_duration_min > 0
),
stg_zones AS (
  SELECT zone_id, coalesce(borough, 'Unknown') AS borough, coalesce(zone_name, 'Unknown') AS zone_name,
    coalesce(service_zone, 'Unknown') AS service_zone
  FROM zone_table
),
fct_trips AS (
  SELECT trip_key, year_month, pickup_date, pickup_at, dropoff_at, pickup_hour, is_weekend,
    pickup_zone_id, dropoff_zone_id, vendor_id, payment_type, passenger_count, trip_distance_miles,
    trip_duration_min, avg_speed_mph, fare_amount, tip_amount, tip_rate, tolls_amount, total_amount,
    CASE WHEN trip_distance_miles < 2 THEN 'short' WHEN trip_distance_miles < 10 THEN 'medium'
         ELSE 'long' END AS trip_length_bucket
  FROM stg_trips
),
dim_zone AS (
  SELECT *, borough || ' - ' || zone_name AS zone_full_name FROM stg_zones
),
date_bounds AS (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM stg_trips),
days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM date_bounds WHERE lo IS NOT NULL
),
dim_date AS (
  SELECT date_day, CAST(year(date_day) AS BIGINT) AS year, CAST(quarter(date_day) AS BIGINT) AS quarter,
    CAST(month(date_day) AS BIGINT) AS month, monthname(date_day) AS month_name,
    CAST(day(date_day) AS BIGINT) AS day_of_month, CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week,
    dayname(date_day) AS day_name, (dayofweek(date_day) + 1) IN (1, 7) AS is_weekend
  FROM days
),
agg_daily_zone AS (
  SELECT f.pickup_date, f.pickup_zone_id, z.borough, z.zone_name,
    CAST(count(*) AS BIGINT) AS trips,
    {_exact_sum('f.total_amount')} AS revenue,
    {_round(_exact_mean('f.total_amount'), 2)} AS avg_ticket,
    {_round(_exact_mean('f.trip_distance_miles'), 2)} AS avg_distance_miles,
    {_round(_exact_mean('f.trip_duration_min'), 2)} AS avg_duration_min,
    {_round(_exact_mean('f.tip_rate'), 4)} AS avg_tip_rate,
    CAST(count_if(f.is_weekend) AS BIGINT) AS weekend_trips
  FROM fct_trips f LEFT JOIN dim_zone z ON f.pickup_zone_id = z.zone_id
  GROUP BY f.pickup_date, f.pickup_zone_id, z.borough, z.zone_name
),
agg_hourly_demand AS (
  SELECT pickup_hour, is_weekend, CAST(count(*) AS BIGINT) AS trips,
    {_round(_exact_mean('avg_speed_mph'), 2)} AS avg_speed_mph,
    {_round(_exact_mean('total_amount'), 2)} AS avg_ticket,
    {_round(_exact_sum('total_amount'), 2)} AS revenue
  FROM fct_trips GROUP BY pickup_hour, is_weekend
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


# Sources -------------------------------------------------------------------

MONTH_FILE_LIST_SQL = _with(
    BASE_CTES,
    """SELECT file_id, file_path, delivery,
  CAST(row_number() OVER (ORDER BY file_path, file_id) AS INTEGER) AS load_order,
  CASE WHEN row_number() OVER (ORDER BY file_path, file_id) = 1 THEN 'truncate' ELSE 'append' END AS write_mode
FROM current_files WHERE year_month = 202402""",
)

SCAN_TRIPS_SQL = """SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, tolls_amount,
  total_amount
FROM trip_records
WHERE file_id IN (
  SELECT file_id FROM landing_files l
  WHERE kind = 'data' AND year_month = 202401
    AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '_')
    AND delivery = (SELECT max(delivery) FROM landing_files x
                    WHERE x.year_month = 202401 AND x.kind = 'data'
                      AND NOT starts_with(regexp_extract(x.file_path, '([^/]*)$', 1), '_')))"""

CONFORM_TRIPS_SQL = _with(BASE_CTES, "SELECT * FROM conformed")

SCAN_ZONES_SQL = _with(BASE_CTES, "SELECT * FROM zones_scanned")

CONFORM_ZONES_SQL = _with(BASE_CTES, "SELECT * FROM zones_conformed")

DEDUP_ZONES_SQL = _with(BASE_CTES, "SELECT * FROM zones")

RESOLVE_RUN_PERIOD_SQL = """WITH runs AS (SELECT DISTINCT * FROM run_requests),
period AS (
  SELECT run_id, force,
    CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN year
         ELSE year(CAST(make_timestamp(epoch_us(data_interval_end)) AS DATE) - INTERVAL 2 MONTH) END AS y,
    CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN month
         ELSE month(CAST(make_timestamp(epoch_us(data_interval_end)) AS DATE) - INTERVAL 2 MONTH) END AS m
  FROM runs
)
SELECT run_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
  CAST(y * 100 + m AS BIGINT) AS year_month, m BETWEEN 1 AND 12 AS is_valid, force
FROM period"""

# Cleaning ------------------------------------------------------------------

DERIVE_TRIP_COLUMNS_SQL = _with(BASE_CTES, "SELECT * FROM derived")

VALID_TRIPS_SQL = _with(BASE_CTES, "SELECT * FROM valid")

REJECT_REASONS_SQL = _with(
    BASE_CTES,
    """SELECT source_year_month AS year_month, rule, CAST(failures AS BIGINT) AS failures FROM (
  SELECT source_year_month,
    """
    + ",\n    ".join(f"count_if(NOT R{i}) AS R{i}" for i in range(1, 14))
    + """
  FROM ruled GROUP BY source_year_month
) UNPIVOT (failures FOR rule IN ("""
    + ", ".join(f"R{i}" for i in range(1, 14))
    + "))",
)

ENRICH_TRIPS_SQL = _with(BASE_CTES, "SELECT * FROM clean")

_REPORT = f"""{BASE_CTES},
report_counts AS (
  SELECT m.year_month, coalesce(c.rows_in, 0) AS rows_in, coalesce(c.rows_out, 0) AS rows_out
  FROM (SELECT DISTINCT year_month FROM current_files) m
  LEFT JOIN (SELECT source_year_month, count(*) AS rows_in,
                    count_if(R1 AND R2 AND R3 AND R4 AND R5 AND R6 AND R7 AND R8 AND R9 AND R10
                             AND R11 AND R12 AND R13) AS rows_out
             FROM ruled GROUP BY source_year_month) c ON c.source_year_month = m.year_month
),
report AS (
  SELECT CAST(year_month // 100 AS INTEGER) AS year, CAST(year_month % 100 AS INTEGER) AS month,
    CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
    CAST(rows_in - rows_out AS BIGINT) AS rows_rejected,
    CASE WHEN rows_in > 0 THEN {_round('CAST(rows_in - rows_out AS DOUBLE) / rows_in', 4)} ELSE 0.0 END
      AS reject_rate
  FROM report_counts
)"""

QUALITY_REPORT_SQL = _with(_REPORT, "SELECT * FROM report")

REJECT_RATE_GATE_SQL = _with(
    _REPORT,
    """SELECT CAST(year * 100 + month AS INTEGER) AS year_month, reject_rate,
  rows_in > 0 AND reject_rate > 0.25 AS warn
FROM report""",
)

EMPTY_MONTH_GATE_SQL = _with(
    _REPORT,
    """SELECT CAST(m.ym AS INTEGER) AS year_month, CAST(coalesce(r.rows_out, 0) AS BIGINT) AS rows_out,
  coalesce(r.rows_out, 0) = 0 AS blocked
FROM (VALUES (202311), (202312), (202401), (202402), (202403), (202404)) m(ym)
LEFT JOIN report r ON r.year * 100 + r.month = m.ym""",
)

_FEED_PICKUPS = """SELECT file_id, make_timestamp(epoch_us(tpep_pickup_datetime)) AS pickup_at FROM trip_records
  UNION ALL
  SELECT file_id, make_timestamp(epoch_us(tpep_pickup_datetime)) AS pickup_at FROM trip_records_2023"""

LATE_ROWS_BY_FILE_SQL = _with(
    BASE_CTES,
    f"""SELECT d.file_id, CAST(d.year_month AS INTEGER) AS year_month, CAST(d.delivery AS INTEGER) AS delivery,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(p.pickup_at IS NULL) AS BIGINT) AS no_pickup,
  CAST(count_if(p.pickup_at < make_timestamp(d.year_month // 100, d.year_month % 100, 1, 0, 0, 0)) AS BIGINT)
    AS earlier,
  CAST(count_if(p.pickup_at >= make_timestamp(d.year_month // 100, d.year_month % 100, 1, 0, 0, 0)
    + INTERVAL 1 MONTH) AS BIGINT) AS later
FROM ({_FEED_PICKUPS}) p JOIN data_files d ON p.file_id = d.file_id
GROUP BY d.file_id, d.year_month, d.delivery""",
)

_TRIP_VALUE_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)


def _delivery_rows(table: str, fee: str) -> str:
    """Rows of the compared deliveries from one feed: conformed values, stored values as text."""
    stored = _TRIP_VALUE_COLUMNS + ", " + fee
    conformed = _conform_feed("t").replace("file_id\n  FROM t", "t.file_id")
    return f"""{conformed},
    to_json(struct_pack({stored})) AS row_values,
    CAST(c.year_month AS INTEGER) AS source_year_month, c.side
  FROM {table} t JOIN compared c ON t.file_id = c.file_id"""


_ALL_RULES = """coalesce(pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_at > pickup_at
      AND year(pickup_at) = source_year_month // 100 AND month(pickup_at) = source_year_month % 100
      AND trip_duration_min BETWEEN 1 AND 360
      AND trip_distance_miles BETWEEN 0.1 AND 200 AND total_amount BETWEEN 0.01 AND 5000
      AND fare_amount >= 0 AND tip_amount >= 0
      AND (passenger_count IS NULL OR passenger_count BETWEEN 1 AND 8)
      AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL, false)"""

DELIVERY_CHANGES_SQL = _with(
    BASE_CTES,
    f""",
ranked AS (
  SELECT year_month, delivery, dense_rank() OVER (PARTITION BY year_month ORDER BY delivery DESC) AS rk
  FROM (SELECT DISTINCT year_month, delivery FROM data_files)
),
chosen AS (
  SELECT * FROM ranked WHERE rk <= 2
    AND year_month IN (SELECT year_month FROM ranked GROUP BY year_month HAVING max(rk) >= 2)
),
compared AS (
  SELECT d.file_id, d.year_month, d.delivery, CASE WHEN c.rk = 1 THEN 'after' ELSE 'before' END AS side
  FROM data_files d JOIN chosen c ON d.year_month = c.year_month AND d.delivery = c.delivery
),
side_rows AS (
  {_delivery_rows('trip_records', 'Airport_fee')}
  UNION ALL
  {_delivery_rows('trip_records_2023', 'airport_fee')}
),
side_checked AS (
  SELECT source_year_month AS year_month, side, row_values, {_ALL_RULES} AS ok
  FROM (SELECT *, {_round(_DURATION, 2)} AS trip_duration_min FROM side_rows)
),
grouped AS (
  SELECT year_month, row_values,
    count_if(side = 'before') AS b, count_if(side = 'after') AS a,
    count_if(side = 'before' AND ok) AS cb, count_if(side = 'after' AND ok) AS ca
  FROM side_checked GROUP BY year_month, row_values
),
per_month AS (
  SELECT year_month, sum(b) AS rows_before, sum(a) AS rows_after,
    sum(greatest(b - a, 0)) AS only_before, sum(greatest(a - b, 0)) AS only_after,
    sum(cb) AS clean_before, sum(ca) AS clean_after
  FROM grouped GROUP BY year_month
),
numbers AS (
  SELECT year_month, min(delivery) AS delivery_before, max(delivery) AS delivery_after
  FROM chosen GROUP BY year_month
)
SELECT CAST(n.year_month AS INTEGER) AS year_month, CAST(n.delivery_before AS INTEGER) AS delivery_before,
  CAST(n.delivery_after AS INTEGER) AS delivery_after,
  CAST(coalesce(p.rows_before, 0) AS BIGINT) AS rows_before, CAST(coalesce(p.rows_after, 0) AS BIGINT) AS rows_after,
  CAST(coalesce(p.only_before, 0) AS BIGINT) AS only_before, CAST(coalesce(p.only_after, 0) AS BIGINT) AS only_after,
  CAST(coalesce(p.clean_before, 0) AS BIGINT) AS clean_before, CAST(coalesce(p.clean_after, 0) AS BIGINT) AS clean_after
FROM numbers n LEFT JOIN per_month p ON p.year_month = n.year_month""",
)

# Trips table ----------------------------------------------------------------

COUNT_MONTH_SQL = _with(
    BASE_CTES,
    "SELECT CAST(202402 AS BIGINT) AS year_month, CAST(count(*) AS BIGINT) AS n "
    "FROM trips_table WHERE year_month = 202402",
)

ROWS_PER_MONTH_SQL = _with(
    BASE_CTES, "SELECT year_month, CAST(count(*) AS BIGINT) AS n FROM trips_table GROUP BY year_month"
)

# Marts -----------------------------------------------------------------------

STG_TRIPS_SQL = _with(MART_CTES, "SELECT * FROM stg_trips")
STG_ZONES_SQL = _with(MART_CTES, "SELECT * FROM stg_zones")
FCT_TRIPS_SQL = _with(MART_CTES, "SELECT * FROM fct_trips")
DIM_ZONE_SQL = _with(MART_CTES, "SELECT * FROM dim_zone")
DIM_DATE_SQL = _with(MART_CTES, "SELECT * FROM dim_date")
AGG_DAILY_ZONE_SQL = _with(MART_CTES, "SELECT * FROM agg_daily_zone")
AGG_HOURLY_DEMAND_SQL = _with(MART_CTES, "SELECT * FROM agg_hourly_demand")

# Analytics ---------------------------------------------------------------------

TOP_ZONES_SQL = _with(
    MART_CTES,
    f"""SELECT borough, zone_name, {_exact_sum('revenue')} AS revenue, CAST(sum(trips) AS BIGINT) AS trips
FROM agg_daily_zone GROUP BY borough, zone_name
ORDER BY revenue DESC NULLS LAST, borough ASC NULLS LAST, zone_name ASC NULLS LAST
LIMIT 10""",
)

TOP_ZONES_BY_MONTH_SQL = _with(
    MART_CTES,
    f"""SELECT year_month, rank, borough, zone_name, revenue, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month
    ORDER BY revenue DESC NULLS LAST, borough ASC NULLS LAST, zone_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT CAST(year(pickup_date) * 100 + month(pickup_date) AS INTEGER) AS year_month, borough, zone_name,
      {_exact_sum('revenue')} AS revenue, CAST(sum(trips) AS BIGINT) AS trips
    FROM agg_daily_zone GROUP BY 1, 2, 3
  ) AS groups
) AS ranked WHERE rank <= 10""",
)

HOURLY_PROFILE_SQL = _with(
    MART_CTES,
    """SELECT pickup_hour,
  CAST(sum(CASE WHEN is_weekend THEN trips ELSE 0 END) AS BIGINT) AS weekend_trips,
  CAST(sum(CASE WHEN NOT is_weekend THEN trips ELSE 0 END) AS BIGINT) AS weekday_trips
FROM agg_hourly_demand GROUP BY pickup_hour ORDER BY pickup_hour""",
)

TIP_BY_PAYMENT_SQL = _with(
    MART_CTES,
    f"""SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, {_round(_exact_mean('tip_rate'), 4)} AS avg_tip_rate
FROM fct_trips GROUP BY payment_type ORDER BY trips DESC, payment_type ASC""",
)

SPEED_BY_HOUR_SQL = _with(
    MART_CTES,
    f"""SELECT pickup_hour, {_round(_exact_mean('avg_speed_mph'), 2)} AS avg_speed_mph
FROM fct_trips GROUP BY pickup_hour ORDER BY pickup_hour""",
)

LENGTH_DISTRIBUTION_SQL = _with(
    MART_CTES,
    f"""SELECT trip_length_bucket, CAST(count(*) AS BIGINT) AS trips, {_round(_exact_mean('total_amount'), 2)} AS avg_ticket
FROM fct_trips GROUP BY trip_length_bucket""",
)

WEIGHTED_TICKET_SQL = _with(
    MART_CTES,
    f"""SELECT CAST(sum(trips) AS BIGINT) AS trips, {_exact_sum('revenue')} AS revenue,
  {_exact_sum('revenue')} / NULLIF(CAST(sum(trips) AS DOUBLE), 0) AS avg_ticket
FROM agg_daily_zone""",
)

HOURLY_DEMAND_PER_DAY_SQL = _with(
    MART_CTES,
    """SELECT h.pickup_hour, h.is_weekend, h.trips, CAST(coalesce(d.days, 0) AS BIGINT) AS days,
  CAST(h.trips AS DOUBLE) / NULLIF(CAST(coalesce(d.days, 0) AS DOUBLE), 0) AS trips_per_day
FROM agg_hourly_demand h
LEFT JOIN (SELECT is_weekend, count(*) AS days FROM dim_date GROUP BY is_weekend) d
  ON h.is_weekend = d.is_weekend""",
)

WEIGHTED_TIP_RATE_SQL = _with(
    MART_CTES,
    f"""SELECT CAST(sum(trips) AS BIGINT) AS trips,
  CAST(sum({_exact('avg_tip_rate')} * trips) AS DOUBLE) / NULLIF(CAST(sum(trips) AS DOUBLE), 0) AS avg_tip_rate
FROM agg_daily_zone WHERE avg_tip_rate IS NOT NULL""",
)

DAILY_TREND_SQL = _with(
    MART_CTES, "SELECT pickup_date, CAST(sum(trips) AS BIGINT) AS trips FROM agg_daily_zone GROUP BY pickup_date"
)

TOP_DUPLICATE_KEYS_SQL = _with(
    MART_CTES,
    """SELECT trip_key, CAST(count(*) AS BIGINT) AS n FROM fct_trips GROUP BY trip_key HAVING count(*) > 1
ORDER BY n DESC, trip_key ASC LIMIT 20""",
)

EXACT_TIP_RATE_SQL = _with(
    MART_CTES,
    f"""SELECT year_month, {_exact_sum('tip_amount')} AS tips, {_exact_sum('fare_amount')} AS fares,
  {_exact_sum('tip_amount')} / NULLIF({_exact_sum('fare_amount')}, 0) AS tip_rate
FROM fct_trips WHERE tip_rate IS NOT NULL AND NOT isnan(tip_rate) GROUP BY year_month""",
)

ZONE_PAIR_FLOWS_SQL = _with(
    MART_CTES,
    f"""SELECT f.year_month, f.pickup_zone_id, f.dropoff_zone_id,
  pz.zone_full_name AS pickup_zone_full_name, dz.zone_full_name AS dropoff_zone_full_name,
  CAST(count(*) AS BIGINT) AS trips, {_exact_sum('f.total_amount')} AS revenue,
  {_round(_exact_mean('f.trip_duration_min'), 2)} AS avg_duration_min
FROM fct_trips f
LEFT JOIN dim_zone pz ON f.pickup_zone_id = pz.zone_id
LEFT JOIN dim_zone dz ON f.dropoff_zone_id = dz.zone_id
GROUP BY f.year_month, f.pickup_zone_id, f.dropoff_zone_id, pz.zone_full_name, dz.zone_full_name""",
)

BOROUGH_FLOWS_SQL = _with(
    MART_CTES,
    f"""SELECT f.year_month, pz.borough AS pickup_borough, dz.borough AS dropoff_borough,
  CAST(count(*) AS BIGINT) AS trips, {_exact_sum('f.total_amount')} AS revenue
FROM fct_trips f
LEFT JOIN dim_zone pz ON f.pickup_zone_id = pz.zone_id
LEFT JOIN dim_zone dz ON f.dropoff_zone_id = dz.zone_id
GROUP BY f.year_month, pz.borough, dz.borough""",
)

AIRPORT_SHARE_SQL = _with(
    MART_CTES + ",",
    f"""flagged AS (
  SELECT f.year_month, f.total_amount,
    coalesce(pz.service_zone IN ('Airports'), false) OR coalesce(dz.service_zone IN ('Airports'), false) AS airport
  FROM fct_trips f
  LEFT JOIN dim_zone pz ON f.pickup_zone_id = pz.zone_id
  LEFT JOIN dim_zone dz ON f.dropoff_zone_id = dz.zone_id
),
monthly AS (
  SELECT year_month, CAST(count(*) AS BIGINT) AS trips, CAST(count_if(airport) AS BIGINT) AS airport_trips,
    {_exact_sum('total_amount')} AS revenue,
    CAST(coalesce(SUM(CASE WHEN airport THEN {_exact('total_amount')} END), 0) AS DOUBLE) AS airport_revenue
  FROM flagged GROUP BY year_month
)
SELECT year_month, trips, airport_trips, revenue, airport_revenue,
  CAST(airport_trips AS DOUBLE) / NULLIF(CAST(trips AS DOUBLE), 0) AS airport_trip_share,
  airport_revenue / NULLIF(revenue, 0) AS airport_revenue_share
FROM monthly""",
)

def _monthly_mix(key: str) -> str:
    return _with(
        MART_CTES,
        f"""SELECT year_month, {key}, trips, CAST(revenue_exact AS DOUBLE) AS revenue,
  CAST(trips AS DOUBLE) / NULLIF(CAST(sum(trips) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS trip_share,
  CAST(revenue_exact AS DOUBLE)
    / NULLIF(CAST(sum(revenue_exact) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS revenue_share
FROM (
  SELECT year_month, {key}, CAST(count(*) AS BIGINT) AS trips, SUM({_exact('total_amount')}) AS revenue_exact
  FROM fct_trips GROUP BY year_month, {key}
) AS mix""",
    )


PAYMENT_MIX_BY_MONTH_SQL = _monthly_mix("payment_type")

VENDOR_SHARE_BY_MONTH_SQL = _monthly_mix("vendor_id")

ZONE_REVENUE_CHANGE_SQL = _with(
    MART_CTES + ",",
    f"""monthly AS (
  SELECT CAST(year_month AS INTEGER) AS year_month, pickup_zone_id, CAST(count(*) AS BIGINT) AS trips,
    SUM({_exact('total_amount')}) AS revenue_exact
  FROM fct_trips GROUP BY year_month, pickup_zone_id
)
SELECT m.year_month, m.pickup_zone_id, m.trips, CAST(m.revenue_exact AS DOUBLE) AS revenue,
  p.trips AS prev_trips, CAST(p.revenue_exact AS DOUBLE) AS prev_revenue,
  m.trips - p.trips AS trips_change, CAST(m.revenue_exact - p.revenue_exact AS DOUBLE) AS revenue_change
FROM monthly m
LEFT JOIN monthly p ON p.pickup_zone_id = m.pickup_zone_id
  AND CASE WHEN p.year_month % 100 = 12 THEN (p.year_month // 100 + 1) * 100 + 1 ELSE p.year_month + 1 END = m.year_month""",
)

# Checks ------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = _with(
    MART_CTES,
    """SELECT model, column_name, CAST(failures AS BIGINT) AS failures FROM (
  SELECT 'stg_trips' AS model, 'trip_key' AS column_name, count_if(trip_key IS NULL) AS failures FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'year_month', count_if(year_month IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'pickup_at', count_if(pickup_at IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'pickup_zone_id', count_if(pickup_zone_id IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'total_amount', count_if(total_amount IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_zones', 'zone_id', count_if(zone_id IS NULL) FROM stg_zones
  UNION ALL SELECT 'fct_trips', 'trip_key', count_if(trip_key IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'year_month', count_if(year_month IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'pickup_date', count_if(pickup_date IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'pickup_zone_id', count_if(pickup_zone_id IS NULL) FROM fct_trips
  UNION ALL SELECT 'dim_zone', 'zone_id', count_if(zone_id IS NULL) FROM dim_zone
  UNION ALL SELECT 'dim_date', 'date_day', count_if(date_day IS NULL) FROM dim_date
)""",
)

_DUPLICATES = """SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
  FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""

CHECK_UNIQUE_SQL = _with(
    MART_CTES,
    "\nUNION ALL ".join(
        _DUPLICATES.format(m=m, c=c)
        for m, c in (
            ("stg_trips", "trip_key"),
            ("stg_zones", "zone_id"),
            ("fct_trips", "trip_key"),
            ("dim_zone", "zone_id"),
            ("dim_date", "date_day"),
        )
    ),
)

CHECK_UNIQUE_COMBINATION_SQL = _with(
    MART_CTES,
    """SELECT 'agg_daily_zone' AS model, 'pickup_date,pickup_zone_id' AS columns, CAST(count(*) AS BIGINT) AS failures
FROM (SELECT 1 FROM agg_daily_zone GROUP BY pickup_date, pickup_zone_id HAVING count(*) > 1)
UNION ALL
SELECT 'agg_hourly_demand', 'pickup_hour,is_weekend', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM agg_hourly_demand GROUP BY pickup_hour, is_weekend HAVING count(*) > 1)""",
)

CHECK_RELATIONSHIPS_SQL = _with(
    MART_CTES,
    """SELECT 'stg_trips' AS model, 'pickup_zone_id' AS column_name,
  CAST(count(*) FILTER (WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL)) AS BIGINT) AS failures
FROM stg_trips
UNION ALL
SELECT 'fct_trips', 'pickup_zone_id',
  CAST(count(*) FILTER (WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM dim_zone WHERE zone_id IS NOT NULL)) AS BIGINT)
FROM fct_trips
UNION ALL
SELECT 'fct_trips', 'dropoff_zone_id',
  CAST(count(*) FILTER (WHERE dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT zone_id FROM dim_zone WHERE zone_id IS NOT NULL)) AS BIGINT)
FROM fct_trips""",
)

CHECK_ACCEPTED_VALUES_SQL = _with(
    MART_CTES,
    """SELECT 'stg_trips' AS model, 'payment_type' AS column_name, payment_type AS value, CAST(count(*) AS BIGINT) AS n
FROM stg_trips WHERE payment_type NOT IN ('Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip')
GROUP BY payment_type
UNION ALL
SELECT 'fct_trips', 'trip_length_bucket', trip_length_bucket, CAST(count(*) AS BIGINT)
FROM fct_trips WHERE trip_length_bucket NOT IN ('short', 'medium', 'long') GROUP BY trip_length_bucket""",
)

CHECK_ACCEPTED_RANGE_SQL = _with(
    MART_CTES,
    """SELECT 'stg_trips' AS model, 'total_amount' AS column_name,
  CAST(count_if(total_amount < 0 OR total_amount > 5000) AS BIGINT) AS failures FROM stg_trips
UNION ALL SELECT 'fct_trips', 'trip_duration_min',
  CAST(count_if(trip_duration_min < 1 OR trip_duration_min > 360) AS BIGINT) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'total_amount',
  CAST(count_if(total_amount < 0 OR total_amount > 5000) AS BIGINT) FROM fct_trips
UNION ALL SELECT 'agg_daily_zone', 'trips', CAST(count_if(trips < 1) AS BIGINT) FROM agg_daily_zone""",
)

CHECK_NEGATIVE_REVENUE_SQL = _with(
    MART_CTES, "SELECT pickup_date, pickup_zone_id, revenue FROM agg_daily_zone WHERE revenue < 0"
)

CHECK_TIP_OVER_TOTAL_SQL = _with(
    MART_CTES, "SELECT trip_key, tip_amount, total_amount FROM fct_trips WHERE tip_amount > total_amount"
)

CHECK_SUITE_SQL = _with(
    MART_CTES,
    """,
counts AS (
  SELECT 'stg_trips' AS model, 'not_null_trip_key' AS check_name, count_if(trip_key IS NULL) AS failures FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'not_null_year_month', count_if(year_month IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'not_null_pickup_at', count_if(pickup_at IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'not_null_pickup_zone_id', count_if(pickup_zone_id IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'not_null_total_amount', count_if(total_amount IS NULL) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'unique_trip_key', count(*) FROM (SELECT trip_key FROM stg_trips WHERE trip_key IS NOT NULL GROUP BY trip_key HAVING count(*) > 1)
  UNION ALL SELECT 'stg_trips', 'relationships_pickup_zone_id', count_if(pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL)) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'accepted_range_total_amount', count_if(total_amount < 0 OR total_amount > 5000) FROM stg_trips
  UNION ALL SELECT 'stg_trips', 'accepted_values_payment_type', count(DISTINCT payment_type) FILTER (WHERE payment_type NOT IN ('Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip')) FROM stg_trips
  UNION ALL SELECT 'stg_zones', 'not_null_zone_id', count_if(zone_id IS NULL) FROM stg_zones
  UNION ALL SELECT 'stg_zones', 'unique_zone_id', count(*) FROM (SELECT zone_id FROM stg_zones WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1)
  UNION ALL SELECT 'fct_trips', 'not_null_trip_key', count_if(trip_key IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'not_null_year_month', count_if(year_month IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'not_null_pickup_date', count_if(pickup_date IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'not_null_pickup_zone_id', count_if(pickup_zone_id IS NULL) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'unique_trip_key', count(*) FROM (SELECT trip_key FROM fct_trips WHERE trip_key IS NOT NULL GROUP BY trip_key HAVING count(*) > 1)
  UNION ALL SELECT 'fct_trips', 'relationships_pickup_zone_id', count_if(pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT zone_id FROM dim_zone WHERE zone_id IS NOT NULL)) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'relationships_dropoff_zone_id', count_if(dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT zone_id FROM dim_zone WHERE zone_id IS NOT NULL)) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'accepted_values_trip_length_bucket', count(DISTINCT trip_length_bucket) FILTER (WHERE trip_length_bucket NOT IN ('short', 'medium', 'long')) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'accepted_range_trip_duration_min', count_if(trip_duration_min < 1 OR trip_duration_min > 360) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'accepted_range_total_amount', count_if(total_amount < 0 OR total_amount > 5000) FROM fct_trips
  UNION ALL SELECT 'fct_trips', 'tip_lower_than_total', count_if(tip_amount > total_amount) FROM fct_trips
  UNION ALL SELECT 'dim_zone', 'not_null_zone_id', count_if(zone_id IS NULL) FROM dim_zone
  UNION ALL SELECT 'dim_zone', 'unique_zone_id', count(*) FROM (SELECT zone_id FROM dim_zone WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(*) > 1)
  UNION ALL SELECT 'dim_date', 'not_null_date_day', count_if(date_day IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'unique_date_day', count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)
  UNION ALL SELECT 'agg_daily_zone', 'unique_combination_pickup_date_pickup_zone_id', count(*) FROM (SELECT 1 FROM agg_daily_zone GROUP BY pickup_date, pickup_zone_id HAVING count(*) > 1)
  UNION ALL SELECT 'agg_daily_zone', 'accepted_range_trips', count_if(trips < 1) FROM agg_daily_zone
  UNION ALL SELECT 'agg_daily_zone', 'no_negative_revenue', count_if(revenue < 0) FROM agg_daily_zone
  UNION ALL SELECT 'agg_hourly_demand', 'unique_combination_pickup_hour_is_weekend', count(*) FROM (SELECT 1 FROM agg_hourly_demand GROUP BY pickup_hour, is_weekend HAVING count(*) > 1)
)
SELECT model, check_name,
  CASE WHEN check_name = 'unique_trip_key' THEN 'warn' ELSE 'error' END AS severity,
  CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'unique_trip_key' THEN 'warn' ELSE 'fail' END AS status
FROM counts""",
)
