"""Plain text files as ordered logs.

Text files carry no line numbers, and Spark cuts large ones into blocks that
different tasks read. A line's number is its place within its block plus the lines
of the file's earlier blocks, so a file of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.functions.ordered import running_count
from relaykit.functions.text import split_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_no, value)``: every line of every text file under
    ``path``, numbered from 1 within its file. Lines end at ``\\r\\n``, ``\\r`` or
    ``\\n``, which are removed; a final one does not start an empty line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read"),
        "value",
    )
    return running_count(lines, ["file"], ["_read"], F.col("_block"), "line_no").select("file", "line_no", "value")


def number_across_files(lines: DataFrame, name: str = "seq") -> DataFrame:
    """Adds a 1-based number running over all lines, files in name order: the
    line's number plus the lines of earlier files, from a table of one row a file."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("file").agg(F.count(F.lit(1)).alias("_lines"))
    starts = files.select("file", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_start"))
    return lines.join(starts, "file").withColumn(name, F.col("_start") + F.col("line_no")).drop("_start")


def keyed(line: Column) -> tuple[Column, Column]:
    """``key:value`` lines: the key is the text before the first colon, the
    value the text between the first and second colon (or to the end); a
    line without a colon is all key and has no value."""
    first = F.instr(line, ":")
    fields = F.split(line, ":", 3)
    return fields[0], F.when(first > 0, F.get(fields, F.lit(1)))


def split_words(text: Column) -> Column:
    """Words between single U+0020 spaces, as the producer split them:
    empty words between or before spaces stay, trailing ones go, so an
    all-space line has no words and an empty line has one empty word."""
    return split_fields(text, " ")
