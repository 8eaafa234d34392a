"""Text archives partitioned by batch, with compaction into longer periods.

Each text is written verbatim, followed by a newline. A text with embedded line breaks is read
back as multiple lines.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    substring_index,
)

from tagtide.functions.time import MIN_TIMESTAMP_MS, MINUTE, period_start
from tagtide.schemas import create_empty_df
from tagtide.session import cached, get_shuffle_partitions
from tagtide.sinks.folders import Folder
from tagtide.sinks.partitions import Partitions

Layout = Literal["one_file", "few_files", "as_is"]

_COMPACTION_PREFIX = "compaction="
_MANIFEST_PATH = "_manifest/files"
_MANIFEST_SCHEMA = "file_path string, batch_ms bigint, period_ms bigint, n_lines bigint"


def repartition_for_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select `batch_ms` and `text`, and repartition for the given output layout.

    - "one_file": one task, and therefore one file, per batch regardless of its size.
    - "few_files": a range of batches per task. A large batch is split across several tasks.
    - "as_is": no shuffle. Each task writes one file for every batch in its partition.
    """
    df, num_partitions = df.select("batch_ms", "text"), get_shuffle_partitions(
        df.sparkSession
    )
    if layout == "one_file":
        return df.repartition(num_partitions, "batch_ms")
    if layout == "few_files":
        salted_df = df.withColumn("salt", F.hash(spark_partition_id(), "text"))
        return salted_df.repartitionByRange(num_partitions, "batch_ms", "salt").drop(
            "salt"
        )
    if layout == "as_is":
        return df
    raise ValueError(f"unknown layout {layout!r}")


def read_text_folders(folder: Folder, *names: str) -> DataFrame:
    """Read every `line` under a folder, with the partition columns `names` and file metadata."""
    partition_ddl = "".join(f"{name} bigint, " for name in names)
    if folder.exists():
        lines_df = folder.spark.read.text(folder.path)
        if set(names) <= set(lines_df.columns):
            return lines_df.select(
                *(col(name).cast("bigint") for name in names),
                col("value").alias("line"),
                "_metadata.file_path",
                "_metadata.file_size",
            )
    return create_empty_df(
        folder.spark, f"{partition_ddl}line string, file_path string, file_size bigint"
    )


class TextArchive:
    """Stores texts in `batches/batch_ms=T/delivery-N-K.txt` and compacts them into `compacted/`.

    With the "one_file" layout, a micro-batch adds one file to each `batch_ms` partition it touches.
    If the file system supports concatenation, a large batch is still written by several tasks, and
    the part files are concatenated before they are published. If `expiring` is set, `expire` can
    delete old partitions.
    """

    def __init__(
        self, folder: Folder, layout: Layout = "one_file", expiring: bool = False
    ) -> None:
        self.batches = folder / "batches"
        self.compacted = folder / "compacted"
        self.layout = layout
        self._partitions = Partitions(self.batches, "batch_ms", disposable=expiring)

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        """Write `batch_ms` and `text` rows, unless this micro-batch has already been written."""
        should_concat = self.layout == "one_file" and self.batches.can_join_files()

        def write(staging_dir: Folder) -> None:
            repartitioned_df = repartition_for_layout(
                df, "few_files" if should_concat else self.layout
            )
            repartitioned_df.write.partitionBy("batch_ms").text(staging_dir.path)
            for name in staging_dir.names("batch_ms="):
                batch_dir = staging_dir / name
                part_files = batch_dir.names("part-")
                if should_concat and len(part_files) > 1:
                    batch_dir.join_files(part_files, f"delivery-{micro_batch_id}-0.txt")
                    continue
                for index, part_file in enumerate(part_files):
                    batch_dir.adopt(
                        batch_dir / part_file, f"delivery-{micro_batch_id}-{index}.txt"
                    )

        self._partitions.add(micro_batch_id, write)

    def folders_until(self, batch_ms: int) -> list[Folder]:
        return [
            self._partitions[ms] for ms in self._partitions.values() if ms <= batch_ms
        ]

    def expire(self, batch_ms: int) -> int:
        """Delete batches up to `batch_ms` created by this process; return the number skipped."""
        return sum(not folder.discard() for folder in self.folders_until(batch_ms))

    def batch_sizes(self) -> DataFrame:
        """Return `n_files` and `n_bytes` per batch, using only the file listing."""
        spark = self.batches.spark
        if not self._partitions.values():
            return create_empty_df(
                spark, "batch_ms bigint, n_files bigint, n_bytes bigint"
            )
        files_df = spark.read.load(self.batches.path, "binaryFile")
        return files_df.groupBy(col("batch_ms").cast("bigint").alias("batch_ms")).agg(
            count("*").alias("n_files"), F.sum("length").alias("n_bytes")
        )

    def batch_lines(self) -> DataFrame:
        """Return the uncompacted lines as `batch_ms` and `line`."""
        return self._live_lines().select("batch_ms", "line")

    def compacted_lines(self) -> DataFrame:
        """Return the compacted lines as `period_ms` (the period start) and `line`."""
        return read_text_folders(self.compacted, "period_ms").select(
            "period_ms", "line"
        )

    def lines(self) -> DataFrame:
        """Return every `line` in the archive exactly once, whether compacted or not."""
        return (
            self.batch_lines()
            .select("line")
            .union(self.compacted_lines().select("line"))
        )

    def compact(self, period: int = MINUTE, include_newest: bool = False) -> None:
        """Compact the batch folders into one folder per period and mark their files as superseded.

        The latest period may still be receiving data and is skipped unless `include_newest` is set.
        The output is first read back to validate line counts. A single rename then publishes it
        and supersedes the source files, so an interrupted run has no effect.
        """
        period_ms = period_start(col("batch_ms") - 1, period)
        is_committed = col("delivery") <= self._partitions.last_delivery()
        active_df = (
            self._live_lines().filter(is_committed).withColumn("period_ms", period_ms)
        )
        by_file = active_df.groupBy("file_path", "delivery", "batch_ms", "period_ms")
        line_counts_df = by_file.agg(count("*").alias("n_lines"))
        with cached(line_counts_df):
            latest_ms = F.max("batch_ms" if include_newest else "period_ms")
            last_micro_batch_id, earliest_ms, cutoff_ms = line_counts_df.agg(
                F.max("delivery"),
                F.min("batch_ms"),
                greatest(latest_ms, lit(self._retired()[1])),
            ).first()
            if earliest_ms is None or earliest_ms > cutoff_ms:
                return
            is_eligible = col("batch_ms") <= cutoff_ms
            compaction_id = len(self.compacted.numbered(_COMPACTION_PREFIX))
            with self.compacted.publishing(
                f"{_COMPACTION_PREFIX}{compaction_id}"
            ) as staging_dir:
                compacted_df = (
                    active_df.filter(is_eligible)
                    .select("period_ms", "line")
                    .hint("rebalance", "period_ms")
                )
                compacted_df.write.partitionBy("period_ms").text(staging_dir.path)
                _check_line_counts(
                    line_counts_df.filter(is_eligible),
                    read_text_folders(staging_dir, "period_ms"),
                )
                line_counts_df.filter(is_eligible).write.parquet(
                    (staging_dir / _MANIFEST_PATH).path
                )
                staging_dir.write_note(
                    {"last_delivery": last_micro_batch_id, "last_batch_ms": cutoff_ms}
                )

    def compacted_sizes(self) -> DataFrame:
        """Return `n_batches`, `n_lines` and `n_bytes` for each compacted period."""
        batch_count = count_distinct("batch_ms").alias("n_batches")
        size_aggs = [
            count("*").alias("n_lines"),
            F.sum(octet_length("line")).alias("n_bytes"),
        ]
        batch_counts_df = self._manifest().groupBy("period_ms").agg(batch_count)
        return batch_counts_df.join(
            self.compacted_lines().groupBy("period_ms").agg(*size_aggs), "period_ms"
        )

    def retired_files(self) -> DataFrame:
        """Return the `file_path` of each file superseded by compaction and safe to delete."""
        return self._manifest().select("file_path")

    def _compactions(self) -> list[Folder]:
        return [
            self.compacted / f"{_COMPACTION_PREFIX}{n}"
            for n in self.compacted.numbered(_COMPACTION_PREFIX)
        ]

    def _manifest(self) -> DataFrame:
        spark = self.compacted.spark
        paths = [(folder / _MANIFEST_PATH).path for folder in self._compactions()]
        if not paths:
            return create_empty_df(spark, _MANIFEST_SCHEMA)
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(*paths)

    def _retired(self) -> tuple[int, int]:
        """Return the compaction high-water marks as (micro-batch ID, `batch_ms`).

        A file is superseded only if it is at or below both.
        """
        compaction_ids = self.compacted.numbered(_COMPACTION_PREFIX)
        if not compaction_ids:
            return -1, MIN_TIMESTAMP_MS
        metadata = (
            self.compacted / f"{_COMPACTION_PREFIX}{compaction_ids[-1]}"
        ).read_note()
        return metadata["last_delivery"], metadata["last_batch_ms"]

    def _live_lines(self) -> DataFrame:
        last_micro_batch_id, last_batch_ms = self._retired()
        micro_batch_id = substring_index(substring_index("file_path", "-", -2), "-", 1)
        lines_df = read_text_folders(self.batches, "batch_ms")
        lines_df = lines_df.withColumn("delivery", micro_batch_id.cast("bigint"))
        if last_micro_batch_id < 0:
            return lines_df
        # Use two separate filters so that Spark can prune the superseded files in each scan.
        late_df = lines_df.filter(
            (col("batch_ms") <= last_batch_ms) & (col("delivery") > last_micro_batch_id)
        )
        return lines_df.filter(col("batch_ms") > last_batch_ms).union(late_df)


def _check_line_counts(expected_counts_df: DataFrame, written_df: DataFrame) -> None:
    diff_df = (
        written_df.select("period_ms", lit(1).alias("n"))
        .union(expected_counts_df.select("period_ms", -col("n_lines")))
        .groupBy("period_ms")
        .agg(F.sum("n").alias("surplus"))
    )
    mismatch = diff_df.filter(col("surplus") != 0).first()
    if mismatch is not None:
        raise RuntimeError(f"compaction would change the number of lines: {mismatch}")
