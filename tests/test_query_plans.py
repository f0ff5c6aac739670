"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from caudal.feeds import Feeds
from caudal.monitoring.events import flow_progress
from caudal.quality.profiling import parsed_amounts
from caudal.sources import input_tables
from caudal.sources.declarations import TRANSACTIONS

# The JVM does not JIT-compile methods larger than this.
LARGEST_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function that returns a DataFrame's plan, treating inputs as large enough for a parallel scan."""
    monkeypatch.setattr(input_tables, "SMALLEST_SPLIT_BYTES", 1)
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)

    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_validity_filter_does_not_duplicate_cleaning_expressions(
    spark, odd_dir, plan_of
):
    plan_sections = plan_of(Feeds(spark, odd_dir).valid(TRANSACTIONS)).split("\n\n")
    assert sum("regexp_replace(amount" in section for section in plan_sections) == 1


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, odd_dir, plan_of):
    feeds = Feeds(spark, odd_dir)
    # Disable AQE because an adaptive plan has no generated code until it executes.
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        for df in (
            feeds.validated(TRANSACTIONS),
            feeds.valid(TRANSACTIONS),
            feeds.quarantine(),
            feeds.enriched(),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) < LARGEST_COMPILED_METHOD_BYTES
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_versions_are_partially_aggregated_before_single_shuffle(
    spark, odd_dir, plan_of
):
    operators = extract_plan_operators(
        plan_of(Feeds(spark, odd_dir).current(TRANSACTIONS))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_enrichment_does_not_reshuffle_transactions(spark, odd_dir, plan_of):
    operators = extract_plan_operators(plan_of(Feeds(spark, odd_dir).enriched()))
    assert (operators.count("Exchange"), operators.count("BroadcastHashJoin")) == (1, 2)


def test_ingestion_time_filter_is_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(Feeds(spark, odd_dir, before=date(2025, 1, 1)).current(TRANSACTIONS))
    assert re.search(r"PushedFilters: .*LessThan\(ingested_at", plan)


def test_unused_columns_are_pruned(spark, odd_dir, plan_of):
    assert "ReadSchema: struct<amount:string>" in plan_of(
        parsed_amounts(spark, odd_dir)
    )


def test_event_details_are_parsed_once_and_only_for_progress_events(
    spark, odd_dir, plan_of
):
    plan = plan_of(flow_progress(spark, odd_dir))
    assert "EqualTo(event_type,flow_progress)" in plan
    assert plan.count('"reached_end":true') == 1
