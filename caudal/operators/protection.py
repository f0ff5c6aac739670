"""Group-based access control: column masking, row filtering and layer grants."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caudal.functions.masking import MASKS

# The default group authorized to see PII.
ENGINEERING_GROUP = "ingenieria"

# Maps each PII column to the name of its mask.
PERSONAL_DATA_MASKS = {
    "full_name": "hide_all",
    "document_id": "hide_all",
    "email": "keep_domain",
    "phone": "keep_last_digits",
}


@dataclass(frozen=True)
class AccessPolicy:
    """Masks columns for callers outside the authorized group, and hides all rows from them if ``row_filter`` is set.

    The content hash is always dropped for these callers, because it could confirm a guess at the masked values.
    """

    authorized_group: str = ENGINEERING_GROUP
    masks: Mapping[str, str] = field(default_factory=dict)
    row_filter: bool = False

    def apply(self, df: DataFrame, caller_groups: Collection[str]) -> DataFrame:
        """Apply the policy for a caller with these groups. Group names must match exactly."""
        if is_member(self.authorized_group, caller_groups):
            return df
        masked_df = df.withColumns(
            {column: MASKS[mask](col(column)) for column, mask in self.masks.items()}
        )
        return masked_df.drop("record_hash").filter(lit(not self.row_filter))


@dataclass(frozen=True)
class Grants:
    """Read permissions by layer.

    The authorized group can read every layer. Other groups can read the layers granted to them in ``layers``,
    or every layer if ``layers`` is None.
    """

    authorized_group: str = ENGINEERING_GROUP
    layers: Mapping[str, Sequence[str]] | None = None

    def allow(self, layer: str, caller_groups: Collection[str]) -> bool:
        """Return whether a caller with these groups may read the layer's tables."""
        if is_member(self.authorized_group, caller_groups) or self.layers is None:
            return True
        return any(layer in self.layers.get(group, ()) for group in caller_groups)


def is_member(group: str, caller_groups: Collection[str]) -> bool:
    """Return whether the caller belongs to the group, matching its name exactly."""
    if isinstance(caller_groups, str):
        raise TypeError(
            "Pass the caller's groups as a collection; one string would match by substring."
        )
    return group in caller_groups
