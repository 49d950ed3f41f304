"""Works off a queue of run requests, each as of the moment when it was made.

A request processes its month's highest delivery that had arrived completely by
then. The warehouse records which delivery its trips table holds, so a request
for one that is already there is skipped, unless it is forced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.plans.lake import TRIPS_TABLE, TripWarehouse
from farebox.sources import landing, runs
from farebox.sources.tables import RawTables

log = logging.getLogger(__name__)

INVALID, MISSING, SKIPPED, EMPTY, LOADED = "invalid", "missing", "skipped", "empty", "loaded"


@dataclass(frozen=True)
class RequestResult:
    """What a request did, and what the trips table holds of its month afterwards."""

    run_id: int
    year_month: int
    status: str
    delivery: int | None
    rows_in_table: int


def process_requests(warehouse: TripWarehouse, raw: RawTables) -> list[RequestResult]:
    """Run all requests by the time they were made, ties by run_id, then build the marts once.

    ``invalid`` requests name no calendar month, ``missing`` ones a month of which
    nothing had arrived, ``skipped`` ones a delivery that the table holds already.
    ``empty`` deliveries have no valid row: their report is stored, the table stays
    as it is. ``loaded`` ones replace their month. No request stops those after it.
    """
    made = raw.run_requests.groupBy("run_id").agg(F.min("requested_at").alias("requested_at"))
    queue = runs.resolve_run_period(raw.run_requests).join(made, "run_id").orderBy("requested_at", "run_id")
    deliveries = landing.complete_deliveries(raw.landing).collect()
    held = warehouse.held_deliveries()
    rows = {r.year_month: r.n for r in warehouse.rows_per_month().collect()} if warehouse.exists(TRIPS_TABLE) else {}

    results = []
    for request in queue.collect():  # requests, not rows: a run is a job of its own
        month = request.year_month
        arrived = [d.delivery for d in deliveries if d.year_month == month and d.complete_at <= request.requested_at]
        if not request.is_valid:
            status = INVALID
        elif not arrived:
            status = MISSING
        elif not request.force and held.get(month) == max(arrived):
            status = SKIPPED
        elif not jobs.clean_month(warehouse, raw, request.year, request.month, delivery=max(arrived)).rows_out:
            status = EMPTY
        else:
            status = LOADED
            rows[month] = jobs.load_month(warehouse, request.year, request.month)
            held[month] = max(arrived)
            warehouse.record_delivery(month, held[month])
        log.info("run %s, month %s: %s", request.run_id, month, status)
        results.append(RequestResult(request.run_id, month, status, held.get(month), rows.get(month, 0)))
    if any(result.status == LOADED for result in results):
        jobs.load_zones(warehouse, raw)
        jobs.build_marts(warehouse)
    return results
