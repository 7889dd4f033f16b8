"""Rating text files, with one ``user::item::rating`` per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastewatch.functions.columns import evaluate_once
from tastewatch.functions.numbers import parse_decimal

# Field delimiter within a line.
DELIMITER = "::"
# Output schemas for valid and rejected lines.
IMPORTED_SCHEMA = "user_key string, item_key string, rating double"
REJECTED_SCHEMA = "file_name string, line string, n_fields int, reason string"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Spark's placeholder for a null or empty value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files under ``folder`` as ``(file_name, line)`` rows.

    A large file may be split into part files inside a ``file_name=<name>`` partition directory.
    """
    return _with_file_name(spark.read.option("recursiveFileLookup", True).text(folder))


def read_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of :func:`read_lines`. Each file is read once, when it arrives."""
    return _with_file_name(
        spark.readStream.option("recursiveFileLookup", True).text(folder)
    )


def write_lines(lines: DataFrame, folder: str, *extra_partition_cols: str) -> None:
    """Write ``(file_name, line)`` rows as text to a new directory, with one or more part files per file name.

    ``extra_partition_cols`` are additional columns to partition the output by.
    """
    file_cols = [*extra_partition_cols, "file_name"]
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    # Readers strip a byte order mark (BOM) at the start of a file. To preserve lines that start with one, write them
    # to separate part files and prepend an extra BOM to each file.
    row_number = F.row_number().over(
        Window.partitionBy("piece", *file_cols).orderBy("line")
    )
    bom_lines = (
        lines.filter(has_bom)
        .withColumn("piece", F.spark_partition_id())
        .withColumn("place", row_number)
    )
    bom_lines = bom_lines.withColumn(
        "line", F.concat_ws("", F.when(F.col("place") == 1, BYTE_ORDER_MARK), "line")
    )
    all_lines = lines.filter(~has_bom).unionByName(bom_lines, allowMissingColumns=True)
    partition_cols = [*extra_partition_cols, "piece", "file_name"]
    all_lines.sortWithinPartitions(*partition_cols, "place").select(
        *partition_cols, "line"
    ).write.partitionBy(*partition_cols).text(folder)


def _with_file_name(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    partition_value = _percent_decode(
        _percent_decode(F.substr(parent, F.lit(len("file_name=") + 1)))
    )
    file_name = (
        F.when(parent == f"file_name={HIVE_DEFAULT_PARTITION}", "")
        .when(parent.startswith("file_name="), partition_value)
        .otherwise(_percent_decode(F.substring_index(path, "/", -1)))
    )
    return text_df.select(file_name.alias("file_name"), F.col("value").alias("line"))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_key``, ``item_key``, ``rating``, ``n_fields`` and a rejection ``reason`` (null for valid lines).

    Trailing empty fields are ignored.
    """
    reason = F.when(F.col("n_fields") != 3, "field_count").when(
        F.isnull("rating"), "rating_not_numeric"
    )
    return (
        lines.withColumn("_fields", evaluate_once(F.split("line", DELIMITER)))
        .withColumns({"user_key": F.get("_fields", 0), "item_key": F.get("_fields", 1)})
        .withColumn("rating", evaluate_once(parse_decimal(F.get("_fields", 2))))
        .withColumn("n_fields", _trimmed_field_count(F.size("_fields"), F.col("line")))
        .withColumn("reason", reason)
        .drop("_fields")
    )


def _trimmed_field_count(n_fields: Column, line: Column) -> Column:
    # Lines are split left to right, so an odd number of trailing colons leaves ':' as the last field.
    trailing_colons = F.length(line) - F.length(F.rtrim(line, F.lit(":")))
    return (
        F.when(line == "", 0)
        .when(~line.endswith(DELIMITER) | (trailing_colons % 2 == 1), n_fields)
        .when(trailing_colons == F.length(line), 0)
        .otherwise(n_fields - F.shiftright(trailing_colons, 1))
    )


def select_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the ratings parsed from valid lines."""
    return parsed_df.filter("reason IS NULL").to(StructType.fromDDL(IMPORTED_SCHEMA))


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").to(
        StructType.fromDDL(REJECTED_SCHEMA)
    )
