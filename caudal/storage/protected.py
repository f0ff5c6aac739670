"""Access-controlled reads of stored tables.

Access control applies only to reads made through the library, such as by a query service. Direct access to the
underlying files must be restricted with file system permissions.
"""

from collections.abc import Collection, Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from caudal.operators.protection import (
    ENGINEERING_GROUP,
    PERSONAL_DATA_MASKS,
    Grants,
    AccessPolicy,
)
from caudal.storage.locations import Location
from caudal.storage.tables import AppendTable, VersionedTable
from caudal.storage.values import StoredValue


def read_grants(root: Location) -> Grants | None:
    """Return the per-layer read grants for the lakehouse at ``root``, or None if it is unprotected."""
    stored_grants = StoredValue(root / "_grants").read()
    return stored_grants and Grants(**stored_grants)


def write_grants(root: Location, grants: Grants) -> None:
    """Persist the grants that apply to all current and future tables under ``root``."""
    StoredValue(root / "_grants").write(asdict(grants))


class ProtectedTable:
    """A table with an access policy stored alongside it. The policy persists across loads and never modifies data."""

    def __init__(self, table: AppendTable | VersionedTable):
        self._table = table
        self._policy = StoredValue(table.location / "_policy")

    def attach_masks(
        self,
        authorized_group: str = ENGINEERING_GROUP,
        masks: Mapping[str, str] = PERSONAL_DATA_MASKS,
    ) -> None:
        """Mask the given columns (PII columns by default) for callers outside ``authorized_group``."""
        self._amend(authorized_group=authorized_group, masks=masks)

    def attach_row_filter(self, authorized_group: str = ENGINEERING_GROUP) -> None:
        """Hide all rows from callers outside ``authorized_group``."""
        self._amend(authorized_group=authorized_group, row_filter=True)

    def has_policy(self) -> bool:
        """Return whether column masks or a row filter have been attached."""
        return self._policy.read() is not None

    def policy(self) -> AccessPolicy:
        """Return the current access policy, or an unrestricted one if none is attached."""
        return AccessPolicy(**self._policy.read() or {})

    def may_read(self, caller_groups: Collection[str]) -> bool:
        """Return whether any of the caller's groups has read access to the table's layer."""
        layer_dir = self._table.location.parent
        grants = read_grants(layer_dir.parent)
        return grants is None or grants.allow(layer_dir.name, caller_groups)

    def require_access(self, caller_groups: Collection[str]) -> None:
        """Raise a ``PermissionError`` unless a caller with these groups may read the table."""
        if not self.may_read(caller_groups):
            raise PermissionError(
                f"None of the groups {sorted(caller_groups)} may read {self._table.location.path}."
            )

    def read(self, caller_groups: Collection[str]) -> DataFrame:
        """Read the table, enforcing the current grants and access policy for ``caller_groups``."""
        self.require_access(caller_groups)
        return self.policy().apply(self._table.read(), caller_groups)

    def _amend(self, **changes: object) -> None:
        self._policy.write(asdict(replace(self.policy(), **changes)))
