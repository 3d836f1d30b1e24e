"""Headed CSV files: scans with or without inference, and a sink."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


#: Stands for null while a file is read, so that a quoted empty text stays a text.
_NO_TEXT = "\u0000"

#: Rows in a written file at most.  A quoted field may hold line breaks, so one task reads a whole file.
ROWS_PER_FILE = 500_000


def _reader(spark: SparkSession, sep: str) -> DataFrameReader:
    """A reader of what `csv_sink` writes: quotes doubled, line breaks within quotes."""
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", _NO_TEXT).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",",
                      schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV file or directory of parts.

    With `schema` the types are declared and no inference pass runs, which is
    what production jobs should do; without it the types are inferred.
    """
    reader = _reader(spark, sep)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", True).csv(path)


def _files_by_header(spark: SparkSession, path: str, sep: str) -> list[tuple[list[str], list[str]]]:
    """The different headers among the files, each with its files, in the order of the file names.

    A header is the first line of a file, so column names must not hold line breaks.  The driver
    gets a line per header and the names of the files.
    """
    first_lines = (
        spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
        .where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
        .groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).orderBy(F.col("files")[0])
    )
    return [(next(csv.reader([row["header"].removeprefix("\ufeff")], delimiter=sep)), [unquote(f) for f in row["files"]])
            for row in first_lines.collect()]


def csv_scan_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read headed CSV files with every column as text.

    Files may differ in their headers: columns are matched by name, and a column that a
    file lacks is null in its rows.  The columns of the first file come first.
    """
    reader = _reader(spark, sep).option("enforceSchema", False)
    groups = _files_by_header(spark, path, sep)
    if len(groups) < 2:
        return reader.csv(path)
    parts = [reader.schema(StructType([StructField(name, StringType()) for name in header])).csv(files)
             for header, files in groups]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write headed CSV parts to a new folder `path`; null is an empty field.

    Fields holding the separator, quotes or line breaks are quoted, and
    quotes inside are escaped by doubling, as RFC 4180 readers expect.
    """
    (df.write.option("header", True)
       .option("maxRecordsPerFile", ROWS_PER_FILE)
       .option("sep", sep)
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
