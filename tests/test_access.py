"""Tests for access control and masking of user PII."""

import pytest

from caudal.feeds import Feeds
from caudal.plans.access import ProtectedTable, protect_users, users_preview
from caudal.sources.declarations import USERS
from tests.comparing import collect_sorted_tuples
from tests.tables import user, write_tables


@pytest.fixture
def table(spark, lakehouse, tmp_path):
    lakehouse.current(USERS).replace(
        Feeds(spark, write_tables(tmp_path, raw_users=[user(1)])).current(USERS)
    )
    return lakehouse.current(USERS)


def test_unmasking_pii_requires_exact_group_match(table):
    ProtectedTable(table).attach_masks("datos")
    protected_table = ProtectedTable(table)
    assert collect_sorted_tuples(
        protected_table.read(["riesgo", "datos"]), "full_name"
    ) == [("Persona 1",)]
    for groups in ([], ["Datos"], ["datos "], ["ingenieria"]):
        assert collect_sorted_tuples(protected_table.read(groups), "full_name") == [
            ("***MASKED***",)
        ]
    assert collect_sorted_tuples(table.read(), "full_name") == [("Persona 1",)]


def test_read_rejects_groups_passed_as_string(table):
    with pytest.raises(TypeError):
        protect_users(table).read("ex-ingenieria")


def test_record_hash_is_dropped_to_prevent_dictionary_attacks(table):
    assert "record_hash" not in ProtectedTable(table).read(["riesgo"]).columns


def test_protect_users_is_idempotent_and_policy_persists_after_overwrite(table):
    protect_users(table)
    policy_history = (table.location / "_policy").names()
    protected_table = protect_users(table)
    table.replace(table.read())
    assert (table.location / "_policy").names() == policy_history
    assert (
        protected_table.read(["riesgo"]).count(),
        protected_table.read(["ingenieria"]).count(),
    ) == (0, 1)


def test_users_preview_is_empty_for_unauthorized_group(spark, odd_dir):
    assert users_preview(spark, odd_dir, caller_groups=["riesgo"]).isEmpty()
