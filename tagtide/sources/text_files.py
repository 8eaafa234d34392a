"""Read text files as rows of `line_id`, `file_name` and `line`.

`line_id` is null for plain files. In numbered files, as written by `cat -n` and many log shippers,
each line starts with its line number and a tab; that number is parsed into `line_id`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substr, substring_index, when

from tagtide.sources.files import FileSource, IngestOptions


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read the lines of a file, or of all files under a folder."""
    return _to_lines(
        spark.read.option("recursiveFileLookup", True).text(path), numbered
    )


def line_file_source(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    intake: IngestOptions = IngestOptions(),
) -> FileSource:
    """Create a source for text lines in a landing folder. Each file is read once, in full."""
    decode = partial(_to_lines, numbered=numbered)
    return FileSource(spark, path, "text", "value string", intake, decode)


def stream_lines(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame from `line_file_source`."""
    return line_file_source(
        spark, path, numbered, IngestOptions(max_files_per_trigger)
    ).stream()


def _to_lines(text: DataFrame, numbered: bool) -> DataFrame:
    line_id, line = lit(None), col("value")
    if numbered:
        prefix = substring_index("value", "\t", 1)
        line_id = when(line.contains("\t"), prefix.try_cast("bigint"))
        line = when(line_id.isNull(), line).otherwise(substr(line, length(prefix) + 2))
    return text.select(
        line_id.cast("bigint").alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        line.alias("line"),
    )
