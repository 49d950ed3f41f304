"""Each read-only report equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from farebox.plans import queries, queries_sql
from tests.compare import differences, duckdb_over, rows_of_duckdb, rows_of_spark

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(queries_sql)
    if name.endswith("_SQL") and hasattr(queries, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, folder_name, medium_dir, odd_dir):
    folder = {"sf0.01": medium_dir, "odd": odd_dir}[folder_name]
    sql = getattr(queries_sql, f"{name.upper()}_SQL")
    columns, got = rows_of_spark(getattr(queries, name)(spark, folder))
    sql_columns, want = rows_of_duckdb(duckdb_over(folder), sql)
    assert columns == sql_columns
    assert differences(got, want) == []
