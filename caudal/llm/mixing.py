"""Weighted source mixing on a low-discrepancy schedule, using only built-in DataFrame functions.

Each source's documents are randomly ordered (differently in each epoch), concatenated and split into blocks with a
fixed word count. Slot ``n`` of the mixture is assigned to the source whose cumulative weight interval contains the
``n``-th van der Corput point. A source's ``r``-th slot gets its ``r``-th block. Any contiguous range of the mixture
therefore contains each source in its target proportion, to within a few blocks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    ifnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from caudal.operators.frames import run_with_observation
from caudal.operators.joins import Lookup
from caudal.session import get_shuffle_partitions
from caudal.storage.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Prefix sums are split into this many slices per task, so that a single large source does not cause skew.
SLICES_PER_TASK = 4


class Mixture(NamedTuple):
    """A sampling plan for a data mixture.

    ``sizes`` has one row per document, keyed by ``row_key``: ``doc_id``, ``source`` and ``size`` in words.
    ``targets`` has one row per source: ``source``, ``source_size``, ``weight`` and ``target`` in words.
    ``pieces`` has one row per document segment: ``length`` words of ``doc_id`` from word ``start`` in a given
    ``epoch``, placed at ``offset`` in ``slot``. Slot numbers define the order but are not contiguous.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document with its source's size and target, and the words ``taken`` from it across all epochs."""
        doc_cols = ["row_key", "doc_id", "source_key", "size"]
        lengths = self.pieces.select(*doc_cols, "length").unionByName(
            self.sizes.selectExpr(*doc_cols, "0L AS length")
        )
        doc_totals = lengths.groupBy(*doc_cols).agg(F.sum("length").alias("taken"))
        with_targets = Lookup(self.targets, ["source_key"]).attach_to(doc_totals)
        return with_targets.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` in mixture order, once per occurrence, with their columns unchanged.

        Texts are never truncated: a document that crosses its source's target is included if at least half is sampled.
        """
        occurrences = self.pieces.groupBy("row_key", "epoch", "content", "size").agg(
            F.min(struct("slot", "offset")).alias("place"),
            F.sum("length").alias("taken"),
        )
        distinct_rows = docs.select(
            _row_identity().alias("content"), struct("*").alias("row")
        )
        distinct_rows = distinct_rows.dropDuplicates(["content"])
        return (
            distinct_rows.join(occurrences.filter("2 * taken >= size"), "content")
            .orderBy("place")
            .select("row.*")
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[position % len(cycle)])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the word count of ``docs``, allocated by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_repeats`` times the source size, and any shortfall is redistributed to the other
    sources by weight. Each source contributes its target rounded to a whole word, so only its last block is partial.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and multiple
    weights for one source are summed. Null or empty texts have size 0 and are never sampled. Every row counts as a
    document, including duplicates and rows with a null id. Other columns are ignored, and empty input produces an empty
    mixture. The result is deterministic for the given rows and seed, regardless of row order or partitioning.

    Only ids and sizes are shuffled, and only the table with one row per source is sorted in a single task.
    """
    if share < 0 or max_repeats < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_repeats and block_words must be at least 1."
        )
    sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_key"),
            _row_identity().alias("content"),
            "doc_id",
            "source",
            _source_join_key(),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    quotas = _with_block_counts(
        _compute_source_targets(sizes, weights, share, max_repeats), block_words
    )
    targets, num_blocks = run_with_observation(
        materialize, quotas, "ifnull(sum(blocks), 0)"
    )
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    segments = _assign_documents_to_blocks(
        sizes, targets, block_words, num_slices, seed
    )
    return Mixture(
        sizes,
        targets,
        segments.join(
            _schedule_blocks(targets, num_blocks, num_slices), ["source_key", "block"]
        ),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources saturate in order of capacity per unit weight. For each source, assuming all earlier ones are saturated
    gives a candidate level (words per unit weight) for the rest. The maximum candidate is the actual level.
    """
    source_sizes = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    capacity = max_repeats * col("source_size")
    weight = col("weight")
    saturation_order = Window.orderBy(
        (capacity / weight).asc_nulls_last(), "source_key"
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.orderBy(
        (capacity / weight).desc_nulls_first(), desc("source_key")
    )

    remaining_words = float(share) * F.sum("source_size").over(full_window) - ifnull(
        F.sum(capacity).over(preceding_window), lit(0)
    )
    levels = source_sizes.join(source_weights, "source_key", "left").withColumn(
        "level", remaining_words / F.sum(weight).over(reverse_window)
    )
    target = when(
        weight.isNotNull(), least(capacity, weight * F.max("level").over(full_window))
    ).otherwise(0.0)
    return levels.select(
        "source_key", "source", "source_size", "weight", target.alias("target")
    )


def _with_block_counts(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's ``words``, ``blocks`` and ``first_point``, the cumulative block count of preceding sources."""
    with_counts = targets.withColumn("words", F.round("target").cast("long"))
    with_counts = with_counts.withColumn(
        "blocks", expr(f"(words + {block_words - 1}) div {block_words}")
    )
    return with_counts.withColumn(
        "first_point",
        F.sum("blocks").over(Window.orderBy("source_key")) - col("blocks"),
    )


def _schedule_blocks(targets: DataFrame, num_blocks: int, num_slices: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, which is the slot's rank within that source.

    The first 2^k van der Corput points are the bit-reversed k-bit integers. They are a permutation of the integers
    below 2^k, so each source gets exactly one slot per block. Slots whose point is outside every interval are skipped.
    """
    num_bits = max(num_blocks - 1, 1).bit_length()
    slice_size = max((1 << num_bits) // num_slices, 1)
    slots = targets.sparkSession.range(1 << num_bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10)) AS point",
    )
    # Explode each source's interval into the grid cells it overlaps, turning the range join into an equi-join.
    intervals = targets.filter("blocks > 0").selectExpr(
        "source_key",
        "first_point",
        "first_point + blocks AS end_point",
        f"explode(sequence(first_point div {slice_size}, (first_point + blocks - 1) div {slice_size})) AS cell",
    )
    assigned_slots = (
        slots.withColumn("cell", expr(f"point div {slice_size}"))
        .join(intervals, "cell")
        .filter("first_point <= point AND point < end_point")
        .selectExpr("source_key", "slot", f"slot div {slice_size} AS slice")
    )
    return _with_exclusive_prefix_sum(
        assigned_slots, ["source_key"], ["slot"], lit(1), "block"
    )


def _assign_documents_to_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int, num_slices: int, seed: int
) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source."""
    active_sources = Lookup(
        targets.filter("words > 0").select("source_key", "source_size", "words"),
        ["source_key"],
    )
    occurrences = (
        active_sources.join(sizes.filter("size > 0"))
        .withColumn("epoch", expr("explode(sequence(0L, (words - 1) div source_size))"))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(seed), "epoch", "content"), 32)
        )
        .withColumn("slice", shiftright(col("draw") * num_slices, 32))
    )
    segments = (
        _with_exclusive_prefix_sum(
            occurrences,
            ["source_key", "epoch"],
            ["draw", "content", "row_key"],
            col("size"),
            "before",
        )
        .withColumn("begin", expr("epoch * source_size + before"))
        .withColumn("end", expr("least(begin + size, words)"))
        .filter("begin < end")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("piece_begin", expr(f"greatest(begin, block * {block_words})"))
    )
    return segments.selectExpr(
        *sizes.columns,
        "epoch",
        "block",
        f"piece_begin % {block_words} AS offset",
        "piece_begin - begin AS start",
        f"least(end, (block + 1) * {block_words}) - piece_begin AS length",
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over each group's preceding rows as ``output_col``, and drop ``slice``.

    ``slice`` must be non-decreasing in ``order_cols``. Sums are computed within each slice and offset by the totals
    of preceding slices, so no single task has to process a whole group.
    """
    slice_totals = df.groupBy(*group_cols, "slice").agg(F.sum(value).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - col("total")
    slice_offsets = slice_totals.select(
        *group_cols, "slice", preceding_total.alias("carried")
    )
    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("carried") + F.sum(value).over(running_window) - value
    return (
        df.join(slice_offsets, [*group_cols, "slice"])
        .withColumn(output_col, prefix_sum)
        .drop("slice", "carried")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return ifnull(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _row_identity() -> Column:
    """Return a row identifier that is stable across runs, even if ``doc_id`` is null or shared by different texts."""
    return concat_ws(" ", "doc_id", xxhash64(_source_join_key(), "text"))
