"""Lazy DataFrames for the three sources at each processing stage, used by reports and rebuilds."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caudal.functions.dates import utc_midnight
from caudal.lakehouse import Lakehouse
from caudal.operators.enrichment import Enricher
from caudal.operators.frames import union_all
from caudal.operators.validation import (
    invalid_changes,
    to_quarantine_rows,
    valid_changes,
    validate_records,
)
from caudal.operators.versions import (
    SEQUENCE_COLUMNS,
    get_latest_records,
    get_current_records,
)
from caudal.session import get_caller_groups
from caudal.sources.declarations import MERCHANTS, SOURCES, TRANSACTIONS, USERS, Source
from caudal.sources.input_tables import raw_table
from caudal.storage.protected import ProtectedTable
from caudal.storage.tables import AppendTable, KeyedTable


@dataclass(frozen=True)
class Feeds:
    """Derives each stage from the raw tables in ``data_dir``. ``since`` and ``before`` filter by UTC ingestion date."""

    spark: SparkSession
    data_dir: str
    since: date | None = None
    before: date | None = None

    def raw(self, source: Source) -> DataFrame:
        """Return the raw records as delivered."""
        records = raw_table(self.spark, self.data_dir, source).read()
        if self.since:
            records = records.filter(col("ingested_at") >= utc_midnight(self.since))
        if self.before:
            records = records.filter(col("ingested_at") < utc_midnight(self.before))
        return records

    def validated(self, source: Source) -> DataFrame:
        """Return all records with typed columns and validation results."""
        return validate_records(self.raw(source), source)

    def valid(self, source: Source) -> DataFrame:
        """Return all valid versions of each key."""
        return valid_changes(self.validated(source), source)

    def current(self, source: Source, *columns: str) -> DataFrame:
        """Return the latest valid version of each key.

        If ``columns`` are given, return only the key and those columns. Catalyst can't prune columns inside
        the aggregate that selects the latest version, so listing them keeps unused columns out of the shuffle.
        """
        if not columns:
            return get_current_records(self.valid(source), source)
        projection = dict.fromkeys([source.key, *columns, *SEQUENCE_COLUMNS])
        return get_latest_records(
            self.valid(source).selectExpr(*projection), [source.key]
        ).selectExpr(source.key, *columns)

    def merchant_codes(self) -> DataFrame:
        """Return the category and risk level of each current merchant."""
        return self.current(MERCHANTS, "category", "risk_level")

    def quarantine(self) -> DataFrame:
        """Return the rejected records from all sources."""
        return union_all(
            to_quarantine_rows(invalid_changes(self.validated(source), source), source)
            for source in SOURCES
        )

    def enricher(self) -> Enricher:
        """Build a transaction enricher from the current merchants and users."""
        return Enricher(
            self.current(MERCHANTS, *MERCHANTS.columns[1:]),
            self.current(USERS, *USERS.columns[1:]),
        )

    def enriched(self) -> DataFrame:
        """Return the current transactions with all merchant, user, calendar, channel and risk columns."""
        return self.enricher().enrich(self.current(TRANSACTIONS))


@dataclass(frozen=True)
class StoredFeeds(Feeds):
    """Reads each stage from the lakehouse at ``data_dir``, enforcing access policies for ``caller_groups``."""

    caller_groups: Collection[str] = ()

    @property
    def lakehouse(self) -> Lakehouse:
        """The lakehouse that stores the loaded stages."""
        return Lakehouse(self.spark, self.data_dir)

    def raw(self, source: Source) -> DataFrame:
        return self._read(self.lakehouse.raw(source)).select(
            *source.columns, "source_file", "ingested_at"
        )

    def validated(self, source: Source) -> DataFrame:
        invalid_df = self._read(self.lakehouse.invalid_changes(source))
        return self.valid(source).unionByName(invalid_df, allowMissingColumns=True)

    def valid(self, source: Source) -> DataFrame:
        return self._read(self.lakehouse.valid_changes(source))

    def current(self, source: Source, *columns: str) -> DataFrame:
        current_df = self._read(self.lakehouse.current(source))
        return current_df.select(source.key, *columns) if columns else current_df

    def quarantine(self) -> DataFrame:
        return self._read(self.lakehouse.quarantine)

    def _read(self, table: AppendTable | KeyedTable) -> DataFrame:
        """Read a table under its access policy, returning hidden columns as nulls.

        Reports order versions by their hash, so it is only hidden in tables that contain personal data.
        """
        protected = ProtectedTable(table)
        protected.require_access(self.caller_groups)
        df = table.read()
        visible_df = (
            protected.policy().apply(df, self.caller_groups)
            if protected.has_policy()
            else df
        )
        hidden_columns = set(df.columns) - set(visible_df.columns)
        return visible_df.withColumns(
            {name: lit(None).cast("string") for name in hidden_columns}
        )


def open_feeds(
    spark: SparkSession, data_dir: str, caller_groups: Collection[str] | None = None
) -> Feeds:
    """Open the feeds for a directory of raw tables or a loaded lakehouse, so reports can run on either.

    A lakehouse is read with the permissions of ``caller_groups``, which defaults to the session's groups.
    """
    if not Lakehouse(spark, data_dir).current(TRANSACTIONS).exists():
        return Feeds(spark, data_dir)
    return StoredFeeds(
        spark,
        data_dir,
        caller_groups=(
            get_caller_groups(spark) if caller_groups is None else caller_groups
        ),
    )
