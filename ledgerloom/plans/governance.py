"""Audited ETL runs: an append-only run ledger and the governed mart refresh.

Parquet rows cannot be updated, so a run is recorded as events: an opening
event (status ``Running``) and a closing event (final status, duration,
counts, note).  ``run_history`` folds the events into one row per run with a
grouped ``max_by``, so the ledger is never rewritten in place.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ledgerloom.parallel import run_concurrently
from ledgerloom.plans import marts, quality
from ledgerloom.sources.storage import ALL, PublishConflict, TableStore

log = logging.getLogger(__name__)

JOB_NAME = "DataMart_ETL_With_Governance"

RUN_EVENTS = "ETL_Run_Events"
RUN_EVENT_SCHEMA = StructType([
    StructField("Run_ID", LongType()),
    StructField("Event_Seq", IntegerType()),
    StructField("ETL_Job_Name", StringType()),
    StructField("Start_DateTime", TimestampType()),
    StructField("Status", StringType()),
    StructField("Duration_Seconds", IntegerType()),
    StructField("Records_Processed", LongType()),
    StructField("Records_Rejected", LongType()),
    StructField("Notes", StringType()),
])
RUN_COLUMNS = [
    "Run_ID", "ETL_Job_Name", "Start_DateTime", "Status", "Duration_Seconds", "Records_Processed",
    "Records_Rejected", "Notes",
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)  # with its zone: the driver may run in any


def run_history(events: DataFrame) -> DataFrame:
    """One row per run: its latest event."""
    others = [c for c in RUN_COLUMNS if c != "Run_ID"]
    latest = events.groupBy("Run_ID").agg(F.max_by(F.struct(*others), F.col("Event_Seq")).alias("r"))
    return latest.select("Run_ID", *[F.col(f"r.{c}").alias(c) for c in others])


class RunLedger:
    """The ETL run ledger kept in a ``TableStore``."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def events(self) -> DataFrame:
        """Every event published so far, also by other sessions."""
        return TableStore(self.spark, self.store.root).read(RUN_EVENTS, RUN_EVENT_SCHEMA)

    def history(self) -> DataFrame:
        return run_history(self.events())

    def _append(self, row: tuple) -> None:
        self.store.append(self.spark.createDataFrame([row], RUN_EVENT_SCHEMA), RUN_EVENTS)

    def open(self, job_name: str = JOB_NAME) -> tuple[int, dt.datetime]:
        """Record a new run as Running; its id is above every earlier run's.

        If another run is opened at the same moment, one of the two takes the
        next id instead.
        """
        started = _now()
        while True:
            store = TableStore(self.spark, self.store.root)
            store.versions(RUN_EVENTS, ALL)  # from here on, others' runs are noticed
            top = store.read(RUN_EVENTS, RUN_EVENT_SCHEMA).agg(F.max("Run_ID")).first()[0]
            row = (int(top or 0) + 1, 0, job_name, started, "Running", None, None, None, None)
            version = store.write_version(self.spark.createDataFrame([row], RUN_EVENT_SCHEMA), RUN_EVENTS)
            try:
                store.publish(ALL, append={RUN_EVENTS: version}, if_unchanged=True)
                return row[0], started
            except PublishConflict:
                log.info("another run took id %d", row[0])

    def close(self, run_id: int, started: dt.datetime, status: str, processed: int | None,
              rejected: int | None, notes: str | None, job_name: str = JOB_NAME) -> None:
        seconds = int(math.floor((_now() - started).total_seconds()))
        self._append((run_id, 1, job_name, started, status, seconds, processed, rejected, notes))


def governed_refresh(
    spark: SparkSession,
    load: Callable[[], dict[str, DataFrame]],
    store: TableStore,
    catalogue: DataFrame | None = None,
    mode: str = "amount",
) -> DataFrame:
    """Open a run, load the warehouse, rebuild both marts, validate, close.

    ``load`` returns the warehouse tables by name (DimDate, FactSales, ...);
    it is called once the run is recorded, so a crash in it is recorded too.
    The marts are overwritten before validation; quality never blocks them
    and no row is removed.  A crash closes the same run as ``Failed`` with the
    error text and is raised again.  Returns the closed run's ledger row.
    """
    ledger = RunLedger(store)
    run_id, started = ledger.open()
    try:
        tables = load()
        # The two marts are independent: built concurrently, published together.
        versions = run_concurrently({
            "FactSalesMonthly": lambda: store.write_version(
                marts.sales_monthly(tables["FactSales"], tables["DimDate"], tables["DimProduct"], mode),
                "FactSalesMonthly"),
            "FactFinanceMonthly": lambda: store.write_version(
                marts.finance_monthly(tables["FactSales"], tables["FactSalary"], tables["DimDate"], mode),
                "FactFinanceMonthly"),
        })
        store.publish(ALL, replace=versions)
        counts = marts.mart_row_counts(store.read("FactSalesMonthly"), store.read("FactFinanceMonthly"))
        processed = int(counts.filter(F.col("mart") == "total").first()["row_count"])

        catalogue = catalogue if catalogue is not None else quality.rule_catalogue(spark)
        quality.register_views({k: v for k, v in tables.items() if k in quality.RULE_VIEWS})
        results = quality.run_rules(spark, catalogue, run_id)
        store.append(results, "Validation_Results")
        summary = quality.summarize_results(store.read("Validation_Results").filter(F.col("Run_ID") == run_id),
                                            catalogue).first()
        ledger.close(run_id, started, summary["status"], processed, int(summary["total_failed"]), summary["notes"])
    except Exception as exc:
        ledger.close(run_id, started, "Failed", None, None, str(exc))
        raise
    return ledger.history().filter(F.col("Run_ID") == run_id).select(*RUN_COLUMNS)
