"""Where the job keeps its data: the clean folder, the report store and catalog tables.

A ``TripWarehouse`` is rooted at one shared folder. It holds

* ``clean/trips`` - clean trips as Parquet under ``year=/month=`` folders,
* ``clean/zones`` - the clean zone lookup,
* ``quality`` - one quality report per month, JSON lines under ``year=/month=``,
* ``replaced`` - if asked for, the rows that each load of a month replaced,
* ``quarantine`` - rejected trips with the rules they failed, by source month,
* ``records`` - which delivery of each month the trips table holds, the text of
  the views, and the folders of tables that were moved,
* a catalog database with the trips table (partitioned by ``year_month``), the
  zone table, the marts and the staging views.

Tables are plain Parquet tables, so replacing a month is a static
``INSERT OVERWRITE ... PARTITION``: it clears the month even when the new rows
are none, and never touches another month. Each table has its own folder under
the root, so a process whose catalog does not know the tables yet opens them from
there, and the views from their stored text. One writer at a time is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from farebox.operators.audits import count_month, rows_per_month
from farebox.operators.marts import REQUIRED_TABLE_COLUMNS, TABLE_COLUMNS
from farebox.settings import configure

TRIPS_TABLE = "trips_clean"
ZONES_TABLE = "taxi_zones"
MART_TABLES = ("fct_trips", "dim_zone", "dim_date", "agg_daily_zone", "agg_hourly_demand")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("reject_rate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


class EmptyMonthError(RuntimeError):
    """Raised before loading a month that has no clean rows."""


class LoadVerificationError(RuntimeError):
    """Raised when the report, the loader and the table disagree on a month's rows."""

    def __init__(self, year_month: int, expected: int, loaded: int, in_table: int):
        super().__init__(
            f"month {year_month}: report expects {expected} rows, loader wrote {loaded}, table holds {in_table}"
        )
        self.year_month, self.expected, self.loaded, self.in_table = year_month, expected, loaded, in_table


class TablePartitioningError(RuntimeError):
    """Raised when an existing trips table is not partitioned by year_month."""


class MigrationError(RuntimeError):
    """Raised when a converted table does not hold every month's rows; the old table stays in use."""


def require_not_null(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Fail the job at the first NULL in a required column (checked on the values)."""
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checked)


def _sql_type(field: T.StructField) -> str:
    return field.dataType.simpleString()


class TripWarehouse:
    """Folders and catalog tables of one deployment, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str = "farebox", keep_replaced: bool = False):
        """``keep_replaced`` copies a month's rows before a load replaces them, so that loads can be undone."""
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.database = database
        self.keep_replaced = keep_replaced
        self._folders: dict[str, str] | None = None

    # Paths -------------------------------------------------------------------

    @property
    def clean_trips_path(self) -> str:
        return f"{self.root}/clean/trips"

    @property
    def clean_zones_path(self) -> str:
        return f"{self.root}/clean/zones"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/quality"

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def stream_path(self, name: str) -> str:
        """Folder of a stream's durable state: its checkpoint and its intake log."""
        return f"{self.root}/streams/{name}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def table_path(self, name: str) -> str:
        """A table's folder: the one named after it, unless the table was moved."""
        if self._folders is None:
            self._folders = self.records("folders")
        return self._folders.get(name, f"{self.catalog_path}/{name}")

    # Records ------------------------------------------------------------------

    def records(self, kind: str) -> dict[str, str]:
        """The stored values of a kind of record by name (a handful of tables, views or months)."""
        try:
            stored = self.spark.read.schema("name string, value string").json(f"{self.root}/records/{kind}")
            return {r["name"]: r["value"] for r in stored.collect() if r["value"] is not None}
        except AnalysisException:  # nothing stored yet
            return {}

    def record(self, kind: str, name: str, value: str | None) -> None:
        """Store one value; storing None forgets it."""
        row = self.spark.createDataFrame([(name, value)], "name string, value string")
        row.coalesce(1).write.mode("overwrite").json(f"{self.root}/records/{kind}/entry={name}")

    def table(self, name: str) -> DataFrame:
        self.exists(name)
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        """Whether the table is there; one that an earlier process left is opened from its folder."""
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return True
        try:
            schema = self.spark.read.parquet(self.table_path(name)).schema
        except AnalysisException:  # no folder, or no data in it yet
            return False
        self.open_table(name, schema)
        return True

    def open_table(self, name: str, schema: T.StructType) -> None:
        """Make the catalog know a table that is stored in its folder, with the partitions that its folders show."""
        path = self.table_path(name)
        files = self.spark.read.parquet(path).inputFiles()
        shown = re.findall(r"/([^/=]+)=[^/]*(?=/)", files[0].rpartition(path.rpartition("/")[2])[2]) if files else []
        by = shown or [c for c in schema.names if c == "year_month"]
        self.create_table(name, schema, by)
        if by:
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def create_table(self, name: str, schema: T.StructType, by: list[str] | None = None) -> None:
        """Create a table over its folder, partitioned by year_month, if it has that column, or by ``by``."""
        self.ensure()
        by = [c for c in schema.names if c == "year_month"] if by is None else by
        fields = sorted(schema.fields, key=lambda f: f.name in by)
        columns = [f"`{f.name}` {'bigint' if f.name == 'year_month' else _sql_type(f)}" for f in fields]
        layout = f"PARTITIONED BY ({', '.join(by)}) " if by else ""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({', '.join(columns)}) USING parquet {layout}LOCATION '{self.table_path(name)}'"
        )

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}") if c.isPartition]

    def held_deliveries(self) -> dict[int, int]:
        """The delivery that the trips table holds of each month, where it is known."""
        return {int(month): int(delivery) for month, delivery in self.records("deliveries").items()}

    def record_delivery(self, year_month: int, delivery: int) -> None:
        self.record("deliveries", str(year_month), str(delivery))

    def forget_delivery(self, year_month: int) -> None:
        """Before a month changes: a load that then fails must not leave a wrong record."""
        if year_month in self.held_deliveries():
            self.record("deliveries", str(year_month), None)

    def define_view(self, name: str, query: str) -> None:
        """Create a view and store its text; ``{table}`` stands for a table of this warehouse."""
        self.record("views", name, query)
        self._create_view(name, query)

    def _create_view(self, name: str, query: str) -> None:
        tables = set(re.findall(r"{(\w+)}", query))
        missing = [table for table in tables if not self.exists(table)]
        if missing:
            raise ValueError(f"view {name} reads tables that are not there: {', '.join(missing)}")
        text = query.format(**{table: self.qualified(table) for table in tables})
        self.ensure().spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {text}")

    def view(self, name: str) -> DataFrame:
        """A view; one that an earlier process defined is opened from its stored text."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self._create_view(name, self.records("views")[name])
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, rows: DataFrame, partition: str | None = None, **options: str) -> None:
        """Replace a whole table, keeping its folder; ``options`` of its files also hold for later inserts."""
        self.ensure()
        writer = rows.write.mode("overwrite").options(**options, path=self.table_path(name))
        (writer.partitionBy(partition) if partition else writer).saveAsTable(self.qualified(name))

    # Namespaces and the trips table -------------------------------------------

    def ensure(self) -> "TripWarehouse":
        """Create the database if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.catalog_path}'")
        return self

    def ensure_trips_table(self, schema: T.StructType) -> None:
        """Create the trips table partitioned by year_month; refuse one with another layout."""
        self.ensure()
        name = self.qualified(TRIPS_TABLE)
        if self.exists(TRIPS_TABLE):
            parts = self.partition_columns(TRIPS_TABLE)
            if parts != ["year_month"]:
                raise TablePartitioningError(f"{name} is partitioned by {parts}, expected ['year_month']")
            return
        self.create_table(TRIPS_TABLE, schema)

    def migrate_trips_table(self) -> bool:
        """Partition the trips table by year_month if it is not; whether that was needed.

        The rows are written anew to a folder of their own, sorted as a load
        sorts them. Only when every month's row count agrees does the table move
        there, so a failure before that leaves the old table in use. The old
        folder is kept.
        """
        old = self.trips()
        if self.partition_columns(TRIPS_TABLE) == ["year_month"]:
            return False
        folder = f"{self.catalog_path}/{TRIPS_TABLE}-{uuid.uuid4().hex[:12]}"
        rows = old.select(*TABLE_COLUMNS).hint("rebalance", "year_month")
        rows = rows.sortWithinPartitions("year_month", "pickup_zone_id", "payment_type")
        rows.write.partitionBy("year_month").parquet(folder)
        counts = [{r.year_month: r.n for r in rows_per_month(t).collect()} for t in (old, self.spark.read.parquet(folder))]
        if counts[0] != counts[1]:
            raise MigrationError(f"rows per month were {counts[0]} and are {counts[1]} in {folder}")
        self.record("folders", TRIPS_TABLE, folder)
        self._folders = None
        self.spark.sql(f"DROP TABLE {self.qualified(TRIPS_TABLE)}")
        self.open_table(TRIPS_TABLE, rows.schema)
        return True

    # Clean folder ---------------------------------------------------------------

    def write_trips(self, clean: DataFrame) -> None:
        """Write clean trips under year=/month=, replacing only the months present in the data.

        Each task writes the rows that it read, so the trips are not shuffled
        and the size of the files follows from the size of the scan's parts.
        """
        (
            clean.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(self.clean_trips_path)
        )

    def write_month(self, clean: DataFrame, year: int, month: int) -> None:
        """Replace one month of the clean folder; no rows leave it empty."""
        clean.drop("year", "month").write.mode("overwrite").parquet(f"{self.clean_trips_path}/year={int(year)}/month={int(month)}")

    def clean_trips(self) -> DataFrame:
        return self.spark.read.parquet(self.clean_trips_path)

    def clean_month(self, year: int, month: int) -> DataFrame:
        """One month of the clean folder; the filter prunes to its partition folder."""
        return self.clean_trips().where((F.col("year") == year) & (F.col("month") == month))

    def write_zones(self, zones: DataFrame) -> None:
        """Replace the whole clean zone folder."""
        zones.write.mode("overwrite").parquet(self.clean_zones_path)

    # Quarantine -----------------------------------------------------------------

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def write_quarantine(self, rejects: DataFrame, months: list[int]) -> None:
        """Replace the quarantined rows of ``months``, also those of months that have none left."""
        seen = Observation()
        watched = rejects.observe(seen, F.collect_set("source_year_month").alias("months"))
        watched.hint("rebalance", "source_year_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("source_year_month").parquet(self.quarantine_path)
        for month in set(months) - set(seen.get["months"]):
            none = rejects.drop("source_year_month").limit(0)
            none.write.mode("overwrite").parquet(f"{self.quarantine_path}/source_year_month={int(month)}")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)

    # Report store -------------------------------------------------------------------

    def store_reports(self, report: DataFrame) -> None:
        """Store one report per month; storing a month again replaces its report."""
        (
            report.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .json(self.reports_path)
        )

    def reports(self) -> DataFrame:
        try:
            return self.spark.read.schema(REPORT_SCHEMA).json(self.reports_path)
        except AnalysisException as err:
            raise FileNotFoundError(f"no quality report stored under {self.reports_path}") from err

    def expected_rows(self, year: int, month: int) -> int:
        """The stored clean row count of a month; a month without a report is an error."""
        found = self.reports().where((F.col("year") == year) & (F.col("month") == month)).select("rows_out").collect()
        if not found:
            raise FileNotFoundError(f"no quality report stored for {year}-{month:02d}")
        return int(found[0].rows_out)

    # Loads -----------------------------------------------------------------------------

    def load_month(self, rows: DataFrame, year_month: int, expected: int) -> int:
        """Replace exactly one month of the trips table with ``rows`` and verify the counts.

        The month is refused before the table is touched when the expected
        count is 0. Required columns are checked on the values. The report's
        count, the rows in the written files and the rows that the table
        shows must then agree. The rows are sorted and written by the tasks that
        read them, without a shuffle.
        """
        if expected == 0:
            raise EmptyMonthError(f"month {year_month} has no clean rows; its partition is left as it is")
        typed = rows.select(*[F.col(c).cast(t) for c, t in _table_types(rows)])
        self.ensure_trips_table(typed.schema)
        checked = require_not_null(typed, REQUIRED_TABLE_COLUMNS)
        clustered = checked.sortWithinPartitions("pickup_zone_id", "payment_type")
        self.forget_delivery(year_month)
        loads = self._keep_month(year_month) if self.keep_replaced else None
        view = f"load_{self.database}_{year_month}"
        clustered.drop("year_month").createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in TABLE_COLUMNS if c != "year_month")
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(TRIPS_TABLE)} PARTITION (year_month = {int(year_month)}) "
            f"SELECT {columns} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)
        loaded = self.spark.read.parquet(f"{self.table_path(TRIPS_TABLE)}/year_month={int(year_month)}").count()
        in_table = self.count_month(year_month)
        if not expected == loaded == in_table:
            raise LoadVerificationError(year_month, expected, loaded, in_table)
        if loads is not None:
            self.record("loads", str(year_month), str(loads + 1))
        return loaded

    def add_trips(self, rows: DataFrame) -> None:
        """Add rows to the months of the trips table, and check that each month grew by exactly its new rows."""
        count = lambda table: {r["year_month"]: r["n"] for r in rows_per_month(table).collect()}
        before, new = count(self.trips()), count(rows)
        checked = require_not_null(rows.select(*TABLE_COLUMNS), REQUIRED_TABLE_COLUMNS)
        view = f"add_{self.database}"
        checked.hint("rebalance", "year_month").createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in self.trips().columns)
        self.spark.sql(f"INSERT INTO {self.qualified(TRIPS_TABLE)} ({columns}) SELECT {columns} FROM {view}")
        self.spark.catalog.dropTempView(view)
        after = count(self.trips())
        for month in before | new | after:
            expected = before.get(month, 0) + new.get(month, 0)
            if after.get(month, 0) != expected:
                raise LoadVerificationError(month, expected, new.get(month, 0), after.get(month, 0))

    def _replaced_path(self, year_month: int, load: int) -> str:
        return f"{self.root}/replaced/{int(year_month)}/{load}"

    def _keep_month(self, year_month: int) -> int:
        """Copy what the trips table holds of a month; returns how many loads brought it there."""
        loads = int(self.records("loads").get(str(year_month), 0))
        if loads:
            rows = self.trips().where(F.col("year_month") == year_month).drop("year_month")
            rows.write.mode("overwrite").parquet(self._replaced_path(year_month, loads))
        return loads

    def undo_load(self, year_month: int) -> None:
        """Put a month back to what it held before its last load, from the rows kept then.

        Each further call takes back one more load; without an earlier one the
        month has no rows. Only loads made with ``keep_replaced`` can be undone.
        """
        loads = int(self.records("loads").get(str(year_month), 0))
        if not loads:
            raise ValueError(f"no load of month {year_month} can be undone")
        if loads == 1:
            self.drop_month(year_month)
        else:
            self.forget_delivery(year_month)
            rows = self.spark.read.parquet(self._replaced_path(year_month, loads - 1))
            self.replace_month(TRIPS_TABLE, rows.sortWithinPartitions("pickup_zone_id", "payment_type"), year_month)
        self.record("loads", str(year_month), str(loads - 1) if loads > 1 else None)

    def replace_month(self, name: str, rows: DataFrame, year_month: int) -> None:
        """Replace one ``year_month`` partition of table ``name`` with ``rows``.

        The table is created on first use, partitioned by ``year_month``. The
        rows must not already carry that column. Replacing a month with no
        rows clears it; other months are untouched, so a replay writes the
        same partition again.
        """
        self.ensure()
        if not self.exists(name):
            self.create_table(name, T.StructType([*rows.schema.fields, T.StructField("year_month", T.LongType())]))
        view = f"replace_{self.database}_{name}_{year_month}"
        rows.createOrReplaceTempView(view)
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (year_month = {int(year_month)}) "
            f"SELECT {columns} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)

    def drop_month(self, year_month: int) -> None:
        """Remove one month from the trips table; dropping an absent month changes nothing."""
        if self.exists(TRIPS_TABLE) and self.count_month(year_month):
            self.forget_delivery(year_month)
            # Dropping a partition leaves its files, so they are replaced by none first.
            columns = [f for f in self.trips().schema.fields if f.name != "year_month"]
            self.replace_month(TRIPS_TABLE, self.spark.createDataFrame([], T.StructType(columns)), year_month)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(TRIPS_TABLE)} DROP IF EXISTS PARTITION (year_month = {int(year_month)})"
            )

    def trips(self) -> DataFrame:
        return self.table(TRIPS_TABLE)

    def count_month(self, year_month: int) -> int:
        return int(count_month(self.trips(), year_month).collect()[0].n)

    def rows_per_month(self) -> DataFrame:
        return rows_per_month(self.trips())

    def load_zones(self, zone_table: DataFrame) -> int:
        """Replace the whole zone table; a NULL zone_id fails the load. Returns the row count."""
        self.replace_table(ZONES_TABLE, require_not_null(zone_table, ("zone_id",)))
        return self.zones().count()

    def zones(self) -> DataFrame:
        return self.table(ZONES_TABLE)


def _table_types(rows: DataFrame) -> list[tuple[str, str]]:
    """Column names and the trips table's types for them (integers widened to bigint)."""
    widen = {"int": "bigint", "integer": "bigint", "smallint": "bigint", "tinyint": "bigint"}
    out = []
    for field in rows.schema.fields:
        if field.name not in TABLE_COLUMNS:
            continue
        kind = field.dataType.simpleString()
        out.append((field.name, widen.get(kind, kind)))
    order = {c: i for i, c in enumerate(TABLE_COLUMNS)}
    return sorted(out, key=lambda x: order[x[0]])
