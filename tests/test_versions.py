"""Tests for the record hash as the final tiebreaker when selecting the latest version."""

from hashlib import sha256

from pyspark.sql.functions import broadcast, expr

from caudal.feeds import Feeds
from caudal.operators.versions import get_current_records
from caudal.sources.declarations import TRANSACTIONS
from tests.costs import measure_shuffle_bytes
from tests.tables import append_table_files, transaction

KEY_COUNT = 10_000


def test_max_hash_breaks_ties_without_shuffling_hex_digest(spark, tmp_path):
    template_df = Feeds(
        spark, append_table_files(tmp_path, raw_transactions=[transaction(1)])
    ).valid(TRANSACTIONS)
    overrides = {
        "transaction_id": expr("string(id div 2)"),
        "record_hash": expr("sha2(string(id), 256)"),
    }
    changes_df = (
        spark.range(2 * KEY_COUNT, numPartitions=2)
        .crossJoin(broadcast(template_df))
        .withColumns(overrides)
    )

    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, get_current_records(changes_df, TRANSACTIONS).collect
    )
    hashes = [
        sha256(str(row_id).encode()).hexdigest() for row_id in range(2 * KEY_COUNT)
    ]
    assert sorted((int(row.transaction_id), row.record_hash) for row in rows) == [
        (key, max(hashes[2 * key : 2 * key + 2])) for key in range(KEY_COUNT)
    ]
    assert 32 < shuffle_bytes / KEY_COUNT < 64
