"""Landing file reports: schema drift and a per-file audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    lit,
    nullif,
    sha2,
    struct,
    when,
)

from caudal.operators.frames import union_with_labels, union_all
from caudal.operators.joins import salted_join
from caudal.operators.validation import validate_changes
from caudal.sources.declarations import SOURCES
from caudal.sources.inlets import file_records
from caudal.sources.input_tables import landing_files_table
from caudal.sources.records import ORIGIN_COLUMNS, RESCUED_DATA_SCHEMA
from caudal.storage.workspace import materialize

# Placeholder field name for extra values that have no matching header column.
UNNAMED_FIELD = "(unnamed)"


def rescued_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields outside the declared schema, with record and file counts and first and last arrival times."""
    files_df = landing_files_table(spark, data_dir).read()
    source_dfs = {
        source.name: file_records(files_df, source).select(
            "rescued_data", *ORIGIN_COLUMNS
        )
        for source in SOURCES
    }
    named_fields = array_distinct(coalesce("rescued.fields.name", array()))
    rescued_fields = when(col("rescued.surplus").isNull(), named_fields).otherwise(
        array_union(named_fields, lit([UNNAMED_FIELD]))
    )
    return (
        union_with_labels(source_dfs, "source_name")
        .withColumn("rescued", from_json("rescued_data", RESCUED_DATA_SCHEMA))
        .withColumn("field_name", explode(rescued_fields))
        .groupBy("source_name", "field_name")
        .agg(
            count("*").alias("record_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("ingested_at").alias("first_arrived_at"),
            F.max("ingested_at").alias("last_arrived_at"),
        )
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its total, rescued and invalid record counts and, for duplicates, the original file.

    Files in folders that match no declared source are included with null counts.
    """
    files_df = landing_files_table(spark, data_dir).read()
    validated_df = union_all(
        validate_changes(file_records(files_df, source), source).selectExpr(
            "source_file AS file_path", "is_rescued", "is_valid"
        )
        for source in SOURCES
    )
    counts_df = validated_df.groupBy("file_path").agg(
        count("*").alias("record_count"),
        count_if("is_rescued").alias("rescued_count"),
        count_if(~col("is_valid")).alias("invalid_count"),
    )
    is_declared = col("source_name").isin([source.name for source in SOURCES])
    return (
        _with_original_file(files_df)
        .join(counts_df, "file_path", "left")
        .select(
            "file_path",
            "source_name",
            "arrived_at",
            is_declared.alias("is_declared"),
            *[
                when(is_declared, coalesce(name, lit(0))).alias(name)
                for name in counts_df.columns[1:]
            ],
            nullif("original", "file_path").alias("copy_of"),
        )
    )


def _with_original_file(files_df: DataFrame) -> DataFrame:
    """Add the path of the earliest identical file in the same folder. Shuffles digests instead of file contents."""
    digest = when(col("file_text") != "", sha2("file_text", 256))
    digests_df = materialize(files_df.withColumn("digest", digest).drop("file_text"))
    join_keys = ["source_name", "digest"]
    originals_df = digests_df.groupBy(*join_keys).agg(
        F.min(struct("arrived_at", "file_path"))["file_path"].alias("original")
    )
    return salted_join(digests_df, originals_df, join_keys)
