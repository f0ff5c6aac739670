"""Orchestrate one operating cycle: access policies, ingestion, star schema refresh, monitoring and row counts."""

import logging
import re
import time
from collections.abc import Callable
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from caudal.lakehouse import ENRICHED, Lakehouse, RootPath
from caudal.monitoring.layers import REPORT_DATE
from caudal.operators.frames import count_rows_by_frame
from caudal.operators.protection import ENGINEERING_GROUP
from caudal.plans.access import protect_personal_data
from caudal.plans.ingestion import run_load
from caudal.plans.observability import open_views, publish_star, publish_views
from caudal.plans.star_schema import refresh_star
from caudal.sources.input_tables import landing_files_table

RETRIES = 2
RETRY_WAIT_SECONDS = 300

RECONCILED_TABLES = ("bronze.transactions", "silver.transactions", ENRICHED)
RECONCILED_VIEWS = (
    "processed_records_by_layer",
    "rejected_records",
    "rejection_rate_by_layer",
)

logger = logging.getLogger(__name__)
Result = TypeVar("Result")


def run_cycle(
    spark: SparkSession,
    landing: str,
    root: str,
    environment: str,
    report_date: date,
    authorized_group: str = ENGINEERING_GROUP,
    retry_wait_seconds: float = RETRY_WAIT_SECONDS,
    database: str | None = None,
) -> DataFrame:
    """Run the cycle for one environment and return the row counts of its main outputs.

    Each environment has its own lakehouse, ``root/<environment>``, and its own views, ``<environment>_v_*``.
    An ``{environment}`` placeholder in ``landing`` also gives it its own landing zone. If ``database`` is set, the
    views and star schema tables (as ``<environment>_<table>``) are published there and persist across sessions.
    Access policies are attached first, so PII is never stored unprotected, even if a step fails.
    """
    if not re.fullmatch("[a-z][a-z0-9_]*", environment):
        raise ValueError(
            f"An environment is named by a lower-case word such as dev or prod, not {environment!r}."
        )
    landing, output_path = (
        landing.replace("{environment}", environment),
        f"{root}/{environment}",
    )

    lakehouse = Lakehouse(spark, output_path)
    protect_personal_data(lakehouse, authorized_group)
    with_retries(lambda: run_load(spark, landing, output_path), retry_wait_seconds)
    star_dfs = with_retries(lambda: refresh_star(lakehouse), retry_wait_seconds)
    views = publish_views(lakehouse, report_date, f"{environment}_v_", database)
    if database:
        publish_star(lakehouse, f"{environment}_", database)

    output_dfs = {
        **{name: lakehouse.data_tables()[name].read() for name in RECONCILED_TABLES},
        **{f"gold.{name}": df for name, df in star_dfs.items()},
        **open_views(
            spark, {f"observability.v_{name}": views[name] for name in RECONCILED_VIEWS}
        ),
    }
    return count_rows_by_frame(output_dfs, "object_name", "total")


def with_retries(step: Callable[[], Result], wait_seconds: float) -> Result:
    """Run an idempotent step, retrying up to ``RETRIES`` times before propagating the error."""
    for attempt in range(1, RETRIES + 1):
        try:
            return step()
        except Exception:
            logger.exception(
                "Attempt %d failed; trying again in %s seconds.", attempt, wait_seconds
            )
            time.sleep(wait_seconds)
    return step()


def operating_cycle_job(
    spark: SparkSession,
    data_dir: str,
    environment: str = "dev",
    report_date: date = REPORT_DATE,
    root: RootPath = None,
) -> DataFrame:
    """Run one cycle over the landing files and return the row counts of its main outputs."""
    landing = landing_files_table(spark, data_dir).location.path
    output_path = Lakehouse.for_job(spark, root).root.path
    return run_cycle(
        spark, landing, output_path, environment, report_date, retry_wait_seconds=0
    )
