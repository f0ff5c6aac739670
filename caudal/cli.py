"""Command-line interface for running scheduled jobs or any query by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from caudal import catalog
from caudal.feeds import open_feeds
from caudal.lakehouse import Lakehouse
from caudal.monitoring.dashboard import Dashboard
from caudal.monitoring.layers import LayerReport
from caudal.operators.frames import count_rows_by_frame
from caudal.operators.protection import ENGINEERING_GROUP
from caudal.plans.access import (
    protect_personal_data,
    get_readable_tables,
    register_tables,
)
from caudal.plans.cycle import run_cycle
from caudal.plans.ingestion import run_load
from caudal.plans.observability import open_views, publish_star, publish_views
from caudal.plans.reloading import full_refresh
from caudal.plans.star_schema import refresh_star
from caudal.session import CALLER_GROUPS, build_session
from caudal.sources.edits import RuleEdits


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:37}{inspect.getdoc(query).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("caudal").setLevel(logging.INFO)
        spark = SparkSession.getActiveSession() or build_session(options.master)
        previous_groups = spark.conf.get(CALLER_GROUPS, "")
        spark.conf.set(
            CALLER_GROUPS, ",".join(getattr(options, "groups", [])) or previous_groups
        )
        try:
            options.run(spark, options)
        finally:
            spark.conf.set(CALLER_GROUPS, previous_groups)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new landing files into the bronze, silver and gold tables."""
    run_load(spark, options.landing, options.lakehouse, options.sources)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the validated, silver and gold tables from the stored changes, applying any rule edits."""
    full_refresh(Lakehouse(spark, options.lakehouse), RuleEdits(**options.edits))


def _refresh_star_schema(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create or refresh the star schema."""
    lakehouse = Lakehouse(spark, options.lakehouse)
    count_rows_by_frame(refresh_star(lakehouse), "table_name", "total").show(
        truncate=False
    )
    if options.database:
        publish_star(lakehouse, database=options.database)


def _apply_access_policies(spark: SparkSession, options: argparse.Namespace) -> None:
    """Attach masks and row filters to the tables that hold personal data."""
    protect_personal_data(
        Lakehouse(spark, options.lakehouse), options.authorized_group, options.layers
    )


def _publish_views(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the monitoring views and show their row counts."""
    published = publish_views(
        Lakehouse(spark, options.lakehouse),
        options.report_date,
        database=options.database,
    )
    views = open_views(spark, {view: view for view in published.values()})
    count_rows_by_frame(views, "view_name", "total").show(truncate=False)


def _refresh_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the dashboard tables and show the headline metrics."""
    report = LayerReport.of(open_feeds(spark, options.lakehouse), options.report_date)
    Dashboard(report).refresh(Lakehouse(spark, options.lakehouse))["headline"].show()


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply access policies, load data, refresh the star schema and publish the views for one environment."""
    arguments = (
        options.landing,
        options.root,
        options.environment,
        options.report_date,
        options.authorized_group,
    )
    run_cycle(spark, *arguments, database=options.database).show(truncate=False)


def _list_stale_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the directories of superseded table versions and failed writes that a retention job can delete."""
    grace_seconds = options.grace_hours * 3600
    for table in get_readable_tables(Lakehouse(spark, options.lakehouse)).values():
        for path in table.superseded(grace_seconds) + table.abandoned(grace_seconds):
            print(path)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query by name and show its first rows or write the full result."""
    query = catalog.queries()[options.name]
    if options.root is None:
        result = query(spark, options.data_dir)
    elif "root" in inspect.signature(query).parameters:
        result = query(spark, options.data_dir, root=options.root)
    else:
        raise SystemExit(f"{options.name} stores no tables, so it takes no --root.")
    _output_result(result, options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the stored tables, enforcing access policies for the given groups."""
    register_tables(Lakehouse(spark, options.lakehouse), options.groups)
    _output_result(spark.sql(options.statement), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "landing": {
            "help": "a folder with one subfolder per source, or a .parquet table of files"
        },
        "lakehouse": {"help": "the folder that holds the tables"},
        "root": {"help": "the folder that holds one lakehouse per environment"},
        "name": {
            "choices": catalog.queries(),
            "metavar": "name",
            "help": "a query's name, as shown by list",
        },
        "data_dir": {
            "help": "a folder of input tables; for reports also a loaded lakehouse"
        },
        "statement": {
            "help": "Spark SQL, in which table layer.name is called layer_name"
        },
        "--groups": {"nargs": "+", "default": [], "help": "the caller's groups"},
        "--sources": {
            "nargs": "+",
            "help": "the sources to load (default: all active ones)",
        },
        "--environment": {"default": "dev"},
        "--authorized-group": {
            "default": ENGINEERING_GROUP,
            "help": "the group that may see personal data",
        },
        "--report-date": {
            "type": date.fromisoformat,
            "default": datetime.now(timezone.utc).date(),
        },
        "--database": {
            "help": "the database of the catalog in which to publish lasting names"
        },
        "--layers": {
            "type": json.loads,
            "help": 'the layers that other groups may read, like {"riesgo": ["gold"]}',
        },
        "--edits": {
            "type": json.loads,
            "default": {},
            "help": "date_formats, spellings and conditions, as JSON",
        },
        "--grace-hours": {
            "type": float,
            "default": 168,
            "help": "how long a reader may take (default: a week)",
        },
        "--root": {
            "help": "where the query stores its tables and progress (default: a new shared folder)"
        },
        "--output": {"help": "a new folder for the result as Parquet"},
    }
    commands = {
        "load": (_run_load, ["landing", "lakehouse", "--sources"]),
        "refresh": (_refresh, ["lakehouse", "--edits"]),
        "star": (_refresh_star_schema, ["lakehouse", "--database"]),
        "protect": (
            _apply_access_policies,
            ["lakehouse", "--authorized-group", "--layers"],
        ),
        "views": (_publish_views, ["lakehouse", "--report-date", "--database"]),
        "dashboard": (_refresh_dashboard, ["lakehouse", "--report-date", "--groups"]),
        "cycle": (
            _run_pipeline,
            [
                "landing",
                "root",
                "--environment",
                "--report-date",
                "--authorized-group",
                "--database",
            ],
        ),
        "superseded": (_list_stale_paths, ["lakehouse", "--grace-hours"]),
        "query": (_run_query, ["name", "data_dir", "--root", "--groups", "--output"]),
        "sql": (_sql, ["lakehouse", "statement", "--groups", "--output"]),
    }
    parser = argparse.ArgumentParser(prog="caudal", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
