"""Parse JSON files, possibly multiline, that contain a single object or an array of objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    expr,
    forall,
    map_entries,
    when,
)

from caudal.functions.json_text import parse_json_strict_sql
from caudal.sources.declarations import Source
from caudal.sources.records import ORIGIN_COLUMNS, rescue_columns, spread_in_chunks

_OBJECT = "MAP<STRING, STRING>"


def parse_files(files_df: DataFrame, source: Source) -> DataFrame:
    """Parse records from the whole-file contents in the ``file_text`` column.

    All values are kept as strings. A malformed file yields one record with null fields, which fails
    validation, so the file is quarantined instead of silently dropped.
    """
    file_text = col("file_text")
    parsed_objects = (
        when(
            file_text.rlike(r"\A\s*+\{"),
            array(expr(parse_json_strict_sql("file_text", _OBJECT))),
        )
        .when(
            file_text.rlike(r"\S"),
            expr(parse_json_strict_sql("file_text", f"ARRAY<{_OBJECT}>")),
        )
        .otherwise(array())
    )
    has_only_objects = forall("objects", lambda item: item.isNotNull())
    parsed_df = files_df.select(
        *ORIGIN_COLUMNS, parsed_objects.alias("objects")
    ).withColumn(
        "objects",
        when(has_only_objects, col("objects")).otherwise(
            array(create_map().cast(_OBJECT))
        ),
    )
    undeclared_entries = F.filter(
        map_entries("members"),
        lambda entry: ~entry["key"].isin(source.columns) & entry["value"].isNotNull(),
    )
    objects_df = spread_in_chunks(parsed_df, "objects").withColumn(
        "members", explode("objects")
    )
    return objects_df.withColumn("extras", undeclared_entries).select(
        *[col("members")[name].alias(name) for name in source.columns],
        *rescue_columns(col("extras")),
        *ORIGIN_COLUMNS,
    )
