"""Parse delimited text files whose headers may differ from file to file.

Spark's CSV reader maps columns by position, so a reordered header could load amounts into an
ID column. This parser maps fields by name, using each file's own header.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from caudal.operators.joins import Lookup
from caudal.sources.declarations import Source
from caudal.sources.records import ORIGIN_COLUMNS, rescue_columns, spread_in_chunks

BYTE_ORDER_MARK = r"\A\ufeff"
BLANK_LINES = r"(?:[^\S\n]*+\n)*+"
NOT_BLANK = r"\S"


def parse_files(files_df: DataFrame, source: Source) -> DataFrame:
    """Parse records from the whole-file contents in the ``file_text`` column."""
    trimmed_text = regexp_replace("file_text", f"{BYTE_ORDER_MARK}?{BLANK_LINES}", "")
    lines = split(replace(trimmed_text, lit("\r\n"), lit("\n")), "\n")
    lines_df = files_df.select(*ORIGIN_COLUMNS, lines.alias("lines"))
    with_header_df = lines_df.withColumns(
        {"header": get("lines", 0), "lines": F.slice("lines", 2, size("lines"))}
    )
    chunks_df = _with_header_layout(spread_in_chunks(with_header_df, "lines"), source)
    return _parse_records(
        chunks_df.withColumn("line", explode("lines")).filter(
            col("line").rlike(NOT_BLANK)
        ),
        source,
    )


def parse_lines(lines_df: DataFrame, source: Source) -> DataFrame:
    """Parse records from a line-by-line text scan, which supports files of any size.

    ``lines_df`` must come directly from the scan, with the byte offset of each line's input split in
    ``split_start``. Splits are read sequentially, so line numbering is deterministic across task retries.
    """
    numbered_df = lines_df.select(
        *ORIGIN_COLUMNS,
        struct("split_start", monotonically_increasing_id().alias("number")).alias(
            "place"
        ),
        regexp_replace("line", r"\r\z", "").alias("line"),
    ).filter(col("line").rlike(NOT_BLANK))
    headers_df = numbered_df.groupBy("source_file").agg(
        min_by("line", "place").alias("header"),
        F.min("place")["number"].alias("header_number"),
    )
    with_header_df = Lookup(
        _with_header_layout(headers_df, source), ["source_file"]
    ).attach_to(numbered_df)
    return _parse_records(
        with_header_df.filter(col("place.number") != col("header_number")), source
    )


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields. Double-quoted fields may contain delimiters, and escape quotes by doubling them."""
    escaped_delimiter = re.escape(delimiter)
    field_pattern = (
        rf'\G(?:"((?:[^"]++|"")*+)"|([^{escaped_delimiter}]*+)){escaped_delimiter}'
    )
    # Lines never contain a newline, so it is a safe placeholder for delimiters outside quotes.
    unquoted_line = regexp_replace(
        concat(line, lit(delimiter)), field_pattern, "\n$1$2"
    )
    quoted_fields = split(
        replace(substr(unquoted_line, lit(2)), lit('""'), lit('"')), "\n"
    )
    return when(line.contains('"'), quoted_fields).otherwise(
        split(line, escaped_delimiter)
    )


def _with_header_layout(headers_df: DataFrame, source: Source) -> DataFrame:
    """Parse ``header`` into column names, declared column indices (-1 if missing) and undeclared column indices."""
    with_names_df = headers_df.withColumn(
        "names", split_fields(col("header"), source.delimiter)
    ).drop("header")
    declared_indices = transform(
        lit(source.columns),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    undeclared_indices = array_except(sequence(lit(0), size("names") - 1), "declared")
    return with_names_df.withColumn("declared", declared_indices).withColumn(
        "undeclared", undeclared_indices
    )


def _parse_records(lines_df: DataFrame, source: Source) -> DataFrame:
    non_empty_indices = F.filter("undeclared", lambda index: get("values", index) != "")
    field_count_diff = col("excess")
    fields_df = lines_df.withColumn(
        "values", split_fields(col("line"), source.delimiter)
    ).withColumns(
        {
            "extras": transform(
                non_empty_indices,
                lambda index: struct(get("names", index), get("values", index)),
            ),
            "excess": size("values") - size("names"),
        }
    )
    return fields_df.select(
        *[
            expr(f"nullif(get(values, declared[{i}]), '') AS {name}")
            for i, name in enumerate(source.columns)
        ],
        *rescue_columns(
            col("extras"),
            surplus=when(
                field_count_diff > 0,
                F.slice("values", -field_count_diff, field_count_diff),
            ),
            missing=when(field_count_diff < 0, -field_count_diff),
        ),
        *ORIGIN_COLUMNS,
    )
