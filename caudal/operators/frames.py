"""Small helpers for creating, combining, partitioning and observing DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from caudal.session import estimate_task_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def count_rows_by_frame(
    dfs: Mapping[str, DataFrame], label_column: str, count_column: str
) -> DataFrame:
    """Return one row per DataFrame with its row count, including empty DataFrames."""
    return union_with_labels(
        {name: df.agg(count("*").alias(count_column)) for name, df in dfs.items()},
        label_column,
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of ``df``, which may be streaming."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.sparkSession.range(0).select(*null_columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small config DataFrame from plan literals, so reading it starts no Python workers on the executors."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by key into partitions small enough to sort in memory.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count,
    which only suits small inputs.
    """
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_tasks, *key)
        if num_tasks > num_cores
        else df.repartition(*key)
    )


def coalesce_by_row_count(df: DataFrame, row_count: int = 0) -> DataFrame:
    """Coalesce a cheap final stage to a partition count suited to about ``row_count`` rows, at least one per core.

    When Spark does not coalesce small shuffle partitions itself, each one costs a task and an output file.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
        )
    )


def run_with_observation(
    action: Callable[[DataFrame], object], df: DataFrame, agg_expr: str = "count(*)"
) -> tuple:
    """Run an action on ``df`` and return its result along with a SQL aggregate observed in the same pass."""
    observation = Observation()
    result = action(df.observe(observation, expr(f"{agg_expr} AS measure")))
    return result, observation.get["measure"]
