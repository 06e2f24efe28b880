"""Read large multiline CSV files in parallel.

Spark reads a multiline CSV file in a single task, but can split it when reading it as text. Records
are reassembled using a running quote count: a line continues the previous record if an odd number
of quotes precede it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestage.functions.csv_text import split_fields
from lakestage.functions.text import blank_to_null, string_array_literal
from lakestage.operators.columns import with_column_evaluated_once
from lakestage.sources.scratch import materialize

_LINES_PER_RUN = 10_000


def parse_lines(text_df: DataFrame, schema: StructType, file_column: str) -> DataFrame:
    """Parse a text scan into the columns of ``schema``, followed by ``file_column``.

    The files must use this library's output format: LF line endings, with quotes only in quoted
    fields. The read fails if a header or field count does not match the schema.
    """
    records_df = _assemble_records(_number_lines(text_df, file_column))
    records_df = with_column_evaluated_once(
        records_df, "fields", split_fields(F.col("text"))
    )
    is_valid = F.when(
        F.col("is_header"), F.col("fields") == string_array_literal(schema.names)
    ).otherwise(F.size("fields") == len(schema))
    column_names = F.lit(", ".join(schema.names))
    message = F.format_string(
        "A line of %s does not fit the columns %s", "file", column_names
    )
    typed_columns = [
        blank_to_null(F.get("fields", position)).cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    # Use a single filter; otherwise Spark would drop the headers before validating them.
    is_data_row = F.when(is_valid, ~F.col("is_header")).otherwise(
        F.raise_error(message)
    )
    return records_df.filter(is_data_row).select(
        *typed_columns, F.col("file").alias(file_column)
    )


def _number_lines(text_df: DataFrame, file_column: str) -> DataFrame:
    """Assign lines to bounded-size runs. Within a file, ``run`` and ``line`` define their order."""
    block_start = F.col("_metadata.file_block_start")
    line_id = F.monotonically_increasing_id()
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines_df = text_df.select(
        file_column, block_start, line_id, "value", quote_count % 2 == 1
    )
    # Materialize so that all downstream steps see the same line IDs.
    materialized_df = materialize(
        lines_df.toDF("file", "start", "line", "text", "is_odd")
    )
    run_key = F.struct("start", F.expr(f"line DIV {_LINES_PER_RUN}").alias("number"))
    return materialized_df.withColumn("run", run_key).drop("start")


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records with the columns ``file``, ``text`` and ``is_header``.

    Lines with an odd quote count come in pairs that open and close a multiline record. They are
    counted per run first, so that no window partition holds all lines of a file.
    """
    prior_runs_window = Window.partitionBy("file").orderBy("run")
    prior_runs_window = prior_runs_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        lines_df.groupBy("file", "run")
        .agg(F.count_if("is_odd").alias("odd"))
        .select("file", "run", F.sum("odd").over(prior_runs_window).alias("carried"))
    )
    run_window = Window.partitionBy("file", "run").orderBy("line")
    run_window = run_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted_df = lines_df.join(offsets_df, ["file", "run"]).withColumns(
        {
            "odd": F.zeroifnull("carried") + F.count_if("is_odd").over(run_window),
            "is_header": F.col("carried").isNull()
            & (F.row_number().over(run_window) == 1),
        }
    )
    is_partial = F.col("is_odd") | (F.col("odd") % 2 == 1)
    parts = F.sort_array(F.collect_list(F.struct("run", "line", "text")))["text"]
    multiline_df = (
        counted_df.filter(is_partial)
        .groupBy("file", F.expr("(odd + 1) DIV 2"))
        .agg(
            F.array_join(parts, "\n").alias("text"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    columns = ("file", "text", "is_header")
    return (
        counted_df.filter(~is_partial)
        .select(*columns)
        .union(multiline_df.select(*columns))
    )
