"""Parquet tables with exactly-once micro-batch writes.

After a failure, Spark replays the last micro-batch with the same ID and the same rows. To make
writes idempotent, each micro-batch is published as a `delivery=N` folder and is skipped if that
folder already exists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tagtide.schemas import conform_to_schema, create_empty_df
from tagtide.sinks.folders import Folder

MICRO_BATCH_PREFIX = "delivery="
_TIER_PREFIX = "tier="


class AppendTable:
    """An append-only table that any Parquet reader can open."""

    def __init__(self, folder: Folder, schema: str, disposable: bool = False) -> None:
        self.folder = folder
        self.schema = schema
        self.disposable = disposable

    def __contains__(self, micro_batch_id: int) -> bool:
        return (self.folder / f"{MICRO_BATCH_PREFIX}{micro_batch_id}").exists()

    def deliveries(self) -> list[int]:
        return self.folder.numbered(MICRO_BATCH_PREFIX)

    def next_delivery(self) -> int:
        """Return the next unused micro-batch ID, for tables that are not written by a stream."""
        return max(self.deliveries(), default=-1) + 1

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id not in self:
            with self.folder.publishing(
                f"{MICRO_BATCH_PREFIX}{micro_batch_id}", self.disposable
            ) as staging_dir:
                conform_to_schema(df, self.schema).write.parquet(staging_dir.path)

    def read(self, micro_batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given micro-batches, or the whole table by default."""
        if micro_batch_ids is None:
            folders = [self.folder]
        else:
            folders = [
                self.folder / f"{MICRO_BATCH_PREFIX}{micro_batch_id}"
                for micro_batch_id in micro_batch_ids
            ]
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return (
            self.folder.spark.read.schema(self.schema).parquet(*paths).drop("delivery")
        )

    def read_numbered(self) -> DataFrame:
        """Read all rows, with the micro-batch ID in the `delivery` column."""
        spark = self.folder.spark
        schema = f"{self.schema}, delivery int"
        paths = [
            (self.folder / f"{MICRO_BATCH_PREFIX}{micro_batch_id}").path
            for micro_batch_id in self.deliveries()
        ]
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest micro-batch."""
        return self.read(self.deliveries()[-1:])


class SnapshotTable(AppendTable):
    """Stores a full snapshot per micro-batch and retains the last `keep`, or all if it is None.

    A process deletes only the snapshots that it wrote. Older ones are listed by `leftovers`.
    """

    def __init__(self, folder: Folder, schema: str, keep: int | None) -> None:
        if keep is not None and keep < 1:
            raise ValueError("at least one snapshot must be kept")
        super().__init__(folder, schema, disposable=keep is not None)
        self.keep = keep

    def deliveries(self) -> list[int]:
        return super().deliveries()[-(self.keep or 0) :]

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        super().append(df, micro_batch_id)
        for folder in self._outdated():
            folder.discard()

    def read(self, micro_batch_ids: Sequence[int] | None = None) -> DataFrame:
        return super().read(
            self.deliveries() if micro_batch_ids is None else micro_batch_ids
        )

    def leftovers(self) -> list[str]:
        """Return the paths of expired snapshots from earlier processes, for manual cleanup."""
        return [folder.path for folder in self._outdated()]

    def _outdated(self) -> list[Folder]:
        expired_ids = super().deliveries()[: -(self.keep or 0)]
        return [
            self.folder / f"{MICRO_BATCH_PREFIX}{micro_batch_id}"
            for micro_batch_id in expired_ids
        ]


class UpsertTable:
    """A merge-on-read table with one current row per key, updated by upserts.

    `merge` reduces rows to one per key and must be associative and commutative, e.g. a sum, a
    minimum or the latest version. An upsert writes only the changed keys, and a read merges the
    changes. To limit read amplification, every `fan_in` segments (folders) of one tier are
    compacted into one segment of the next, so a row is rewritten only once per tier.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 32,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.fan_in = fan_in

    def upsert(self, df: DataFrame, micro_batch_id: int) -> None:
        """Upsert a micro-batch. IDs must be consecutive and start at 0."""
        tier, segment_id = 0, micro_batch_id
        self._tier(tier).append(self.merge(df), segment_id)
        while (segment_id + 1) % self.fan_in == 0:
            segments_df = self._tier(tier).read(
                range(segment_id + 1 - self.fan_in, segment_id + 1)
            )
            tier = tier + 1
            segment_id = segment_id // self.fan_in
            self._tier(tier).append(self.merge(segments_df), segment_id)

    def changed_by(self, micro_batch_id: int) -> DataFrame:
        return self._tier(0).read([micro_batch_id])

    def read(self) -> DataFrame:
        df, num_segments, next_id = (
            create_empty_df(self.folder.spark, self.schema),
            0,
            0,
        )
        for tier in map(self._tier, reversed(self.folder.numbered(_TIER_PREFIX))):
            next_id *= self.fan_in
            segment_ids = [
                segment_id for segment_id in tier.deliveries() if segment_id >= next_id
            ]
            if segment_ids != list(range(next_id, next_id + len(segment_ids))):
                raise FileNotFoundError(
                    f"a delivery is missing from {tier.folder.path}"
                )
            df = df.unionByName(tier.read(segment_ids))
            num_segments += len(segment_ids)
            next_id += len(segment_ids)
        return (
            conform_to_schema(self.merge(df), self.schema) if num_segments > 1 else df
        )

    def _tier(self, tier: int) -> AppendTable:
        return AppendTable(self.folder / f"{_TIER_PREFIX}{tier}", self.schema)
