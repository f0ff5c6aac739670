"""Access control for PII in the lakehouse: grants, column masks, row filters and per-caller views."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from caudal.feeds import Feeds, open_feeds
from caudal.functions.masking import MASK_PREFIX
from caudal.lakehouse import (
    ENRICHED,
    ENRICHED_JOURNAL,
    EVENT_LOG,
    QUARANTINE,
    Lakehouse,
    RootPath,
)
from caudal.operators.enrichment import (
    ENRICHED_COLUMNS,
    MERCHANT_ATTRIBUTES,
    USER_ATTRIBUTES,
    Enricher,
)
from caudal.operators.frames import (
    coalesce_by_row_count,
    create_literal_df,
    union_with_labels,
    union_all,
)
from caudal.operators.protection import (
    ENGINEERING_GROUP,
    PERSONAL_DATA_MASKS,
    Grants,
    AccessPolicy,
)
from caudal.operators.star import STAR_TABLES
from caudal.plans.ingestion import backfill
from caudal.plans.star_schema import star_table, store_star_table
from caudal.sources.declarations import MERCHANTS, SOURCES, TRANSACTIONS, USERS
from caudal.storage.protected import ProtectedTable, read_grants, write_grants
from caudal.storage.tables import AppendTable, VersionedTable

# Reader groups without PII access, and the layers each one needs.
RISK, AUDIT = "riesgo", "auditoria"
READER_LAYERS = {RISK: ("silver", "gold"), AUDIT: ("gold",)}

# PII columns in the ingested tables and the star schema.
PERSONAL_COLUMNS = {
    QUARANTINE: ["raw_record"],
    **dict.fromkeys(
        [
            *[
                f"bronze.users{suffix}"
                for suffix in ("", "_changes", "_valid_changes", "_invalid_changes")
            ],
            *["silver.users", ENRICHED, "gold.dim_user"],
        ],
        list(PERSONAL_DATA_MASKS),
    ),
}

PREVIEW_ROWS = 20


def protect_users(
    table: VersionedTable, authorized_group: str = ENGINEERING_GROUP
) -> ProtectedTable:
    """Attach the column masks and row filter to a users table. This operation is idempotent."""
    protected_table = ProtectedTable(table)
    protected_table.attach_masks(authorized_group)
    protected_table.attach_row_filter(authorized_group)
    return protected_table


def protect_personal_data(
    lakehouse: Lakehouse,
    authorized_group: str = ENGINEERING_GROUP,
    layers: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Attach access policies to the current users table and every other table that holds or will hold user PII.

    Call this before the first load so PII is never stored unprotected. ``layers`` maps each other group to the
    layers it may read. If omitted, existing grants are kept; if there are none, all layers are readable.
    """
    if layers is None and (existing_grants := read_grants(lakehouse.root)):
        layers = existing_grants.layers
    write_grants(lakehouse.root, Grants(authorized_group, layers))
    for table in (lakehouse.current(USERS), lakehouse.export(USERS)):
        protect_users(table, authorized_group)
    for table in (
        lakehouse.enriched,
        lakehouse.append_table(ENRICHED_JOURNAL),
        star_table(lakehouse, "dim_user"),
    ):
        ProtectedTable(table).attach_masks(authorized_group)
    ProtectedTable(lakehouse.quarantine).attach_masks(
        authorized_group, {"raw_record": "hide_if_from_users"}
    )
    for bronze_table in (
        lakehouse.raw,
        lakehouse.changes,
        lakehouse.valid_changes,
        lakehouse.invalid_changes,
    ):
        ProtectedTable(bronze_table(USERS)).attach_row_filter(authorized_group)


def get_readable_tables(
    lakehouse: Lakehouse,
) -> dict[str, AppendTable | VersionedTable]:
    """Return the tables exposed to readers, keyed by name, including those not yet written."""
    return {
        **lakehouse.data_tables(),
        **{f"gold.{name}": star_table(lakehouse, name) for name in STAR_TABLES},
        **{f"export.{source.name}": lakehouse.export(source) for source in SOURCES},
        **{
            name: lakehouse.append_table(name) for name in (ENRICHED_JOURNAL, EVENT_LOG)
        },
    }


def register_tables(lakehouse: Lakehouse, caller_groups: Collection[str]) -> list[str]:
    """Register a temp view ``layer_name`` for each existing table ``layer.name`` the caller may read.

    Returns the view names. The views are session-scoped snapshots with access policies applied for this caller.
    """
    view_names = []
    for name, table in get_readable_tables(lakehouse).items():
        view_name = name.replace(".", "_")
        protected_table = ProtectedTable(table)
        lakehouse.spark.catalog.dropTempView(view_name)
        if table.exists() and protected_table.may_read(caller_groups):
            protected_table.read(caller_groups).createTempView(view_name)
            view_names.append(view_name)
    return view_names


def governed_access_job(
    spark: SparkSession,
    data_dir: str,
    authorized_group: str = ENGINEERING_GROUP,
    layers: Mapping[str, Sequence[str]] = READER_LAYERS,
    root: RootPath = None,
) -> DataFrame:
    """Attach access policies, load the lakehouse, and report each group's exposure to every PII column."""
    lakehouse = Lakehouse.fresh(spark, root)
    protect_personal_data(lakehouse, authorized_group, layers)
    backfill(lakehouse, Feeds(spark, data_dir))
    store_star_table(lakehouse, "dim_user", lakehouse.enriched.read())
    return exposure_report(lakehouse, list(dict.fromkeys([authorized_group, *layers])))


def exposure_report(lakehouse: Lakehouse, groups: Sequence[str]) -> DataFrame:
    """Count the visible rows and values per group and PII column. Counts are null where read access is denied."""
    tables = {
        name: ProtectedTable(get_readable_tables(lakehouse)[name])
        for name in PERSONAL_COLUMNS
    }
    allowed_reads = {
        (group, name)
        for group in groups
        for name, table in tables.items()
        if table.may_read([group])
    }
    cells = [
        (group, name, column)
        for group in groups
        for name in tables
        for column in PERSONAL_COLUMNS[name]
    ]
    cell_ids = {cell: cell_id for cell_id, cell in enumerate(cells)}
    access_matrix_df = create_literal_df(
        lakehouse.spark,
        [(*cell, cell[:2] in allowed_reads, cell_ids[cell]) for cell in cells],
        "caller_group string, table_name string, column_name string, may_read boolean, cell int",
    )

    def read_visible_values(group: str, name: str) -> DataFrame:
        pairs = [
            f"{cell_ids[group, name, column]}, {column}"
            for column in PERSONAL_COLUMNS[name]
        ]
        values_df = (
            tables[name]
            .read([group])
            .selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (cell, value)")
        )
        # Every transaction partition repeats the same users (up to a million). Coalesce so fewer tasks shuffle them.
        return coalesce_by_row_count(values_df) if name == ENRICHED else values_df

    empty_df = create_literal_df(lakehouse.spark, [], "cell int, value string")
    visible_df = union_all(
        [
            empty_df,
            *[
                read_visible_values(group, name)
                for group, name in sorted(allowed_reads)
            ],
        ]
    )
    # Exact distinct counts require shuffling the values. Each carries only a count and a cell ID instead of the names.
    value_counts_df = visible_df.groupBy("cell", "value").agg(count("*").alias("times"))
    count_exprs = {
        "visible_rows": "sum(times)",
        "filled_values": "sum(times) FILTER (WHERE value IS NOT NULL)",
        "masked_values": f"sum(times) FILTER (WHERE startswith(value, '{MASK_PREFIX}'))",
        "distinct_values": "count(value)",
    }
    counts_df = value_counts_df.groupBy("cell").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    )
    return access_matrix_df.join(counts_df, "cell", "left").selectExpr(
        *access_matrix_df.drop("cell").columns,
        *[f"IF(may_read, ifnull({name}, 0), NULL) AS {name}" for name in count_exprs],
    )


def secured_users_job(
    spark: SparkSession,
    data_dir: str,
    authorized_group: str = ENGINEERING_GROUP,
    root: RootPath = None,
) -> DataFrame:
    """Store the users and read them as the authorized and risk groups: with masks only, then with the row filter too."""
    table = Lakehouse.fresh(spark, root).current(USERS)
    table.replace(open_feeds(spark, data_dir).current(USERS))
    protected_table = ProtectedTable(table)

    def read_as_each_group() -> DataFrame:
        groups = (authorized_group, RISK)
        return union_with_labels(
            {
                group: protected_table.read([group]).select(*USERS.columns)
                for group in groups
            },
            "caller_group",
        )

    protected_table.attach_masks(authorized_group)
    masks_only_df = read_as_each_group()
    protected_table.attach_row_filter(authorized_group)
    return union_with_labels(
        {"masks": masks_only_df, "masks_and_filter": read_as_each_group()},
        "policy_name",
    )


def users_masked(
    spark: SparkSession,
    data_dir: str,
    caller_groups: Collection[str] = (RISK,),
    authorized_group: str = ENGINEERING_GROUP,
) -> DataFrame:
    """Return the current users with column masks only. A protected lakehouse applies its stored policy instead."""
    return _read_users_as_caller(
        spark,
        data_dir,
        caller_groups,
        AccessPolicy(authorized_group, PERSONAL_DATA_MASKS),
    )


def users_preview(
    spark: SparkSession,
    data_dir: str,
    caller_groups: Collection[str] = (ENGINEERING_GROUP,),
    authorized_group: str = ENGINEERING_GROUP,
) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` users by ID, with column masks and the row filter applied for the caller."""
    policy = AccessPolicy(authorized_group, PERSONAL_DATA_MASKS, row_filter=True)
    return (
        _read_users_as_caller(spark, data_dir, caller_groups, policy)
        .orderBy("user_id")
        .limit(PREVIEW_ROWS)
    )


def enriched_masked(
    spark: SparkSession,
    data_dir: str,
    caller_groups: Collection[str] = (AUDIT,),
    authorized_group: str = ENGINEERING_GROUP,
) -> DataFrame:
    """Return enriched transactions with user PII masked once per user, before the join.

    For a protected lakehouse, read the stored enriched table with its own policy instead.
    """
    enriched_table = ProtectedTable(Lakehouse(spark, data_dir).enriched)
    if enriched_table.has_policy():
        return enriched_table.read(caller_groups).selectExpr(*ENRICHED_COLUMNS)
    feeds = open_feeds(spark, data_dir, caller_groups)
    users_df = users_masked(spark, data_dir, caller_groups, authorized_group)
    enricher = Enricher(feeds.current(MERCHANTS, *MERCHANT_ATTRIBUTES), users_df)
    return enricher.enrich(feeds.current(TRANSACTIONS)).selectExpr(*ENRICHED_COLUMNS)


def _read_users_as_caller(
    spark: SparkSession,
    data_dir: str,
    caller_groups: Collection[str],
    default_policy: AccessPolicy,
) -> DataFrame:
    """Read the current users. ``default_policy`` applies only if none is stored, so it cannot weaken a stored policy."""
    users_df = open_feeds(spark, data_dir, caller_groups).current(
        USERS, *USER_ATTRIBUTES
    )
    is_protected = ProtectedTable(
        Lakehouse(spark, data_dir).current(USERS)
    ).has_policy()
    return users_df if is_protected else default_policy.apply(users_df, caller_groups)
