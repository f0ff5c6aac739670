"""Compare each exact query with its reference SQL on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caudal import catalog, plain_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = catalog.queries()

# The rescued_data format is library-specific, so the reference SQL for file records omits it.
STATEMENTS = {name: name for name in QUERIES if name in plain_sql.names()} | {
    f"ingest_{entity}_files": f"{entity}_file_records"
    for entity in ("transaction", "merchant", "user")
}

# Queries whose plan depends on table size or hot keys.
SIZE_DEPENDENT_QUERIES = (
    "landing_file_audit",
    "status_transitions",
    "merchant_history",
    "monthly_restatements",
    "risk_score_at_ingestion",
    "blocked_merchant_payments",
    "reversal_reconciliation",
    "reversal_chain_roots",
    "user_identity_clusters",
    "stream_reversal_matching",
)


def compare(spark, data_dir: str, name: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir).drop("rescued_data"),
        run_sql(data_dir, STATEMENTS[name]),
    )


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, spark, data_dir, name) for name in query_names
        }


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, odd_dir, as_on_a_cluster, name):
    compare(spark, odd_dir, name)
