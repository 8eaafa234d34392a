"""Partitioned folders with exactly-once micro-batch writes.

Each micro-batch is fully written to a staging folder and then moved into its partitions. If a
failure interrupts the moves, the retry only completes the remaining ones. Nothing is overwritten.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tagtide.schemas import conform_to_schema, create_empty_df
from tagtide.sinks.folders import Folder
from tagtide.sinks.tables import MICRO_BATCH_PREFIX

_ENTRY_PREFIX = "delivery"


class Partitions:
    """Manages `column=VALUE` partition folders, whose entry names must start with "delivery".

    If `disposable` is set, partitions can be deleted by the process that created them.
    """

    def __init__(self, folder: Folder, column: str, disposable: bool = False) -> None:
        self.folder, self.disposable = folder, disposable
        self._prefix = f"{column}="
        self._written = folder / "_deliveries"

    def __getitem__(self, value: int) -> Folder:
        return self.folder / f"{self._prefix}{value}"

    def values(self) -> list[int]:
        return self.folder.numbered(self._prefix)

    def values_of(self, micro_batch_id: int) -> list[int]:
        staging_dir = self._written / f"{MICRO_BATCH_PREFIX}{micro_batch_id}"
        return staging_dir.read_note()["values"] if staging_dir.exists() else []

    def has_delivery(self, micro_batch_id: int) -> bool:
        """Return whether the micro-batch is fully committed to its partitions."""
        staging_dir = self._written / f"{MICRO_BATCH_PREFIX}{micro_batch_id}"
        pending_entries = (
            (staging_dir / name).names(_ENTRY_PREFIX)
            for name in staging_dir.names(self._prefix)
        )
        return staging_dir.exists() and not any(pending_entries)

    def last_delivery(self) -> int:
        """Return the ID of the last fully committed micro-batch, or -1 if there is none."""
        return next(
            filter(
                self.has_delivery, reversed(self._written.numbered(MICRO_BATCH_PREFIX))
            ),
            -1,
        )

    def add(self, micro_batch_id: int, write: Callable[[Folder], None]) -> None:
        """Stage a micro-batch with `write` unless already staged, then commit its partitions."""
        staging_dir = self._written / f"{MICRO_BATCH_PREFIX}{micro_batch_id}"
        is_new = not staging_dir.exists()
        if is_new:
            with self._written.publishing(
                f"{MICRO_BATCH_PREFIX}{micro_batch_id}", self.disposable
            ) as temp_dir:
                write(temp_dir)
                temp_dir.write_note({"values": temp_dir.numbered(self._prefix)})
        for name in staging_dir.names(self._prefix):
            source = staging_dir / name
            if not self.folder.try_adopt(
                source, name, disposable=self.disposable and is_new
            ):
                for entry in source.names(_ENTRY_PREFIX):
                    (self.folder / name).adopt(source / entry, entry)
                if is_new:
                    source.remove()
        if self.disposable:
            # Only the latest micro-batch can be replayed.
            for previous_id in self._written.numbered(MICRO_BATCH_PREFIX)[:-1]:
                (self._written / f"{MICRO_BATCH_PREFIX}{previous_id}").discard()


class PartitionedTable:
    """An append-only Parquet table partitioned as `block=B/delivery=N`.

    `block` is an integer partition expression, such as each row's minute. Reading specific blocks
    lists only their folders, regardless of how much history the table holds.
    """

    def __init__(self, folder: Folder, schema: str, block: Column) -> None:
        self.folder = folder
        self.schema = schema
        self.block = block
        self._partitions = Partitions(folder, "block")

    def __contains__(self, micro_batch_id: int) -> bool:
        return self._partitions.has_delivery(micro_batch_id)

    def next_delivery(self) -> int:
        return self._partitions.last_delivery() + 1

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        def write(staging_dir: Folder) -> None:
            output_df = conform_to_schema(df, self.schema).withColumn(
                "block", self.block
            )
            output_df = output_df.hint("rebalance", "block").withColumn(
                "delivery", lit(micro_batch_id)
            )
            output_df.write.partitionBy("block", "delivery").parquet(staging_dir.path)

        self._partitions.add(micro_batch_id, write)

    def read(self, micro_batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given micro-batches, or the whole table by default."""
        if micro_batch_ids is None:
            return self._read([self.folder])
        return self._read(
            self._partitions[block] / f"{MICRO_BATCH_PREFIX}{micro_batch_id}"
            for micro_batch_id in micro_batch_ids
            for block in self._partitions.values_of(micro_batch_id)
        )

    def read_blocks(self, blocks: Iterable[int]) -> DataFrame:
        return self._read(self._partitions[block] for block in sorted(set(blocks)))

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        spark = self.folder.spark
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)
