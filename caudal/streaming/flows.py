"""Helpers for running streaming queries that write to tables."""

import json
from collections.abc import Callable, Collection
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caudal.lakehouse import Lakehouse
from caudal.operators.frames import empty_like
from caudal.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    rebind_to_session,
    clone_session,
)
from caudal.sources.declarations import SOURCES, Source
from caudal.sources.input_tables import raw_table
from caudal.storage.tables import AppendTable, KeyedTable
from caudal.storage.values import StoredValue

# Spark keeps a state store per shuffle partition and commits each one in every batch. A few thousand groups
# must not be spread over as many partitions as a large cluster uses for its joins.
SMALL_STATE_PARTITIONS = 4


class Batch(NamedTuple):
    """Identifies a micro-batch of a flow. Spark retries a batch with the same batch ID and rows."""

    flow: str
    number: int | None

    @property
    def label(self) -> str:
        """The batch's commit label. A batch with no number is an empty placeholder until the first rows arrive."""
        return (
            f"{self.flow}-empty"
            if self.number is None
            else f"{self.flow}-{self.number:08d}"
        )


class Flow(NamedTuple):
    """A streaming DataFrame and its micro-batch handler. The name determines the checkpoint location.

    ``state_partitions`` overrides the session's shuffle partition count for the flow's state store.
    """

    name: str
    stream: DataFrame
    write: Callable[[DataFrame, Batch], object]
    output_mode: str = "append"
    state_partitions: int | None = None


def run_flows(lakehouse: Lakehouse, *flows: Flow) -> None:
    """Run the flows concurrently until all data that arrived since their last run is processed.

    A failing flow doesn't block the others; its error is raised after all have terminated.
    A flow that has never received data writes one empty batch, so that its tables are readable.
    A flow with a missing checkpoint fails to start: its batch IDs would reset, and the tables would skip those batches.
    """
    with ExitStack() as stack:
        for flow in flows:
            stack.callback(_start_flow(lakehouse, flow).awaitTermination)
    for flow in flows:
        if not (lakehouse.checkpoint(flow.name) / "commits").names():
            flow.write(empty_like(flow.stream), Batch(flow.name, None))


def require_single_writer(flow_names: Collection[str], *tables: AppendTable) -> None:
    """Raise if another flow has written to a table. Flows checkpoint independently, so rows would be duplicated."""
    for table in tables:
        if other_writers := {
            label.rpartition("-")[0] for label in table.labels()
        }.difference(flow_names):
            raise FileExistsError(
                f"{table.location.path} is filled by {sorted(other_writers)}, so {sorted(flow_names)} can't add to it. "
                "Go on with the job that began it, or use another root."
            )


def append_stream(
    lakehouse: Lakehouse, name: str, stream_df: DataFrame, table: AppendTable
) -> None:
    """Run a stream and append each of its rows exactly once."""
    require_single_writer([name], table)
    run_flows(
        lakehouse,
        Flow(
            name, stream_df, lambda batch_df, batch: table.append(batch_df, batch.label)
        ),
    )


def upsert_aggregate(
    lakehouse: Lakehouse, name: str, agg_df: DataFrame, table: KeyedTable
) -> None:
    """Run a low-cardinality streaming aggregation and upsert the groups updated by each batch."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has(batch.label):
            # The batch was written before a restart, but Spark only commits its state when the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch.label)

    run_flows(
        lakehouse,
        Flow(
            name,
            agg_df,
            write_batch,
            output_mode="update",
            state_partitions=SMALL_STATE_PARTITIONS,
        ),
    )
    table.compact()


def raw_stream(lakehouse: Lakehouse, data_dir: str, source: Source) -> DataFrame:
    """Read a source's raw table from ``data_dir`` as a stream of several micro-batches for this lakehouse."""
    return raw_table(lakehouse.spark, data_dir, source).stream_in_steps(
        lakehouse.stream_inputs
    )


def raw_streams(lakehouse: Lakehouse, data_dir: str) -> dict[Source, DataFrame]:
    """Return the raw stream for each source."""
    streams = run_concurrently(
        lakehouse.spark,
        *[partial(raw_stream, lakehouse, data_dir, source) for source in SOURCES],
    )
    return dict(zip(SOURCES, streams, strict=True))


def _start_flow(lakehouse: Lakehouse, flow: Flow) -> StreamingQuery:
    # The query ID is stored with the tables, separately from the checkpoint, before the first batch is written.
    checkpoint, metadata_store = lakehouse.checkpoint(flow.name), StoredValue(
        lakehouse.root / "_flows" / flow.name
    )
    stored_metadata = metadata_store.read()

    def read_checkpoint_metadata() -> dict | None:
        has_progress = (checkpoint / "metadata").exists() and (
            checkpoint / "offsets"
        ).names()
        return (
            json.loads((checkpoint / "metadata").read_text()) if has_progress else None
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal stored_metadata
        if stored_metadata is None:
            metadata_store.write(stored_metadata := read_checkpoint_metadata())
        flow.write(batch_df, Batch(flow.name, batch_id))

    if stored_metadata is not None and stored_metadata != read_checkpoint_metadata():
        raise FileNotFoundError(
            f"The tables hold batches of flow {flow.name}, but its checkpoint {checkpoint.path} is lost or "
            "another stream's. Restore it, or load into a new root."
        )
    stream_df = (
        _with_shuffle_partitions(flow.stream, flow.state_partitions)
        if flow.state_partitions
        else flow.stream
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(flow.output_mode)
        .trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()


def _with_shuffle_partitions(stream_df: DataFrame, partitions: int) -> DataFrame:
    """Rebind the stream to a cloned session, so its shuffle partition count doesn't affect other queries."""
    return rebind_to_session(
        clone_session(stream_df.sparkSession, {SHUFFLE_PARTITIONS: str(partitions)}),
        stream_df,
    )
