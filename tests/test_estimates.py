"""Tests that approximate reports match exact results within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from caudal.analytics.merchants import approx_active_users
from caudal.analytics.volume import QUANTILES, approx_amount_quantiles
from caudal.quality.profiling import approx_hot_keys, raw_column_profile
from caudal.vocabulary import NULL_PLACEHOLDERS
from tests.comparing import sql_rows
from tests.tables import transaction, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose cardinality is high enough to push every sketch out of exact mode."""
    rng = random.Random(6)
    rows = [
        transaction(
            number if number > 600 else int(math.sqrt(number) / 3),
            rng.choice(["2024-06-01", "2024-07-01"]),
            user=rng.randrange(40_000),
            merchant=int(rng.paretovariate(1)),
            amount=f"{rng.randrange(10 ** rng.randrange(1, 17))}.{rng.randrange(1, 100):02}",
        )
        for number in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), raw_transactions=rows)


@pytest.fixture(params=["crowded_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_amount_quantiles(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in sql_rows(data_dir, "approved_payments"):
        amounts_by_group[row["currency"], row["merchant_category"]].append(
            row["amount"]
        )

    estimates = approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = sorted(amounts_by_group[row.currency, row.merchant_category])
        assert row.payment_count == len(amounts)
        assert row.p50_amount <= row.p90_amount <= row.p99_amount
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= math.ceil(
                (quantile + 0.002) * len(amounts)
            )
            assert bisect_right(amounts, row[name]) >= math.floor(
                (quantile - 0.002) * len(amounts)
            )


def test_column_profile(spark, data_dir):
    profile = raw_column_profile(spark, data_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 25
    for row in profile:
        values = pq.read_table(f"{data_dir}/raw_{row.source_name}.parquet")[
            row.column_name
        ].to_pylist()
        non_nulls = [value for value in values if value is not None]
        assert (row.row_count, row.null_count) == (
            len(values),
            len(values) - len(non_nulls),
        )
        assert row.placeholder_count == sum(
            value.strip(" ").upper() in ("", *NULL_PLACEHOLDERS) for value in non_nulls
        )
        assert row.max_length == max(map(len, non_nulls), default=None)
        assert is_close(row.distinct_values, len(set(non_nulls)))
