"""Tests that stored access policies are enforced on all of the library's lakehouse read paths."""

from datetime import date

import pytest
from caudal.lakehouse import Lakehouse
from caudal.plans import access, cycle
from caudal.quality.profiling import raw_column_profile
from caudal.sources.declarations import TRANSACTIONS, USERS
from caudal.storage.protected import ProtectedTable
from tests.comparing import collect_sorted_tuples
from tests.tables import (
    landing_file_from_records,
    write_landing_files,
    transaction,
    user,
)

MASKED_VALUE = "***MASKED***"


@pytest.fixture(scope="module")
def protected(spark, tmp_path_factory) -> Lakehouse:
    """Build a lakehouse whose first cycle failed at the star schema refresh. The privileged group is ``datos``."""
    base_dir = tmp_path_factory.mktemp("governed")
    records = {
        TRANSACTIONS: [transaction(1), transaction(2, amount="0")],
        USERS: [user(1), user(2, registration_date="")],
    }
    landing_dir = write_landing_files(
        base_dir / "landing",
        *[
            landing_file_from_records(source, "1", rows)
            for source, rows in records.items()
        ]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(cycle, "refresh_star", lambda _: 1 / 0)
        cycle.run_cycle(
            spark,
            landing_dir,
            str(base_dir),
            "prod",
            date(2024, 6, 1),
            "datos",
            retry_wait_seconds=0,
        )
    return Lakehouse(spark, base_dir / "prod")


def test_stored_policy_overrides_query_default(spark, protected):
    root = protected.root.path
    assert access.users_preview(spark, root).isEmpty()
    assert access.users_masked(spark, root, ["ingenieria"]).isEmpty()
    assert collect_sorted_tuples(
        access.enriched_masked(spark, root, ["ingenieria"]), "full_name"
    ) == [(MASKED_VALUE,)]
    assert collect_sorted_tuples(
        access.users_preview(spark, root, ["datos"]), "full_name"
    ) == [("Persona 1",)]


def test_quarantine_masks_only_user_records(protected):
    rejected = dict(
        collect_sorted_tuples(
            ProtectedTable(protected.quarantine).read(["riesgo"]),
            "source_name",
            "raw_record",
        )
    )
    assert rejected["users"] == MASKED_VALUE and "TXN" in rejected["transactions"]


def test_layer_restrictions_persist_after_policies_are_reapplied(spark, protected):
    access.protect_personal_data(
        protected, "datos", {**access.READER_LAYERS, "ingenieria": ["silver", "gold"]}
    )
    access.protect_personal_data(protected, "datos")
    assert "bronze_users" in access.register_tables(protected, ["datos"])
    assert all(
        view.startswith("gold_")
        for view in access.register_tables(protected, ["auditoria"])
    )
    assert not spark.catalog.tableExists("bronze_users")
    with pytest.raises(PermissionError):
        ProtectedTable(protected.quarantine).read(["auditoria"])
    with pytest.raises(PermissionError):
        raw_column_profile(spark, protected.root.path)
