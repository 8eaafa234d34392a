"""Topics as Parquet folders, for pipelines that have a shared file system but no broker."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
)

from tagtide.operators.ranking import number_rows_without_shuffle, range_sort
from tagtide.schemas import conform_to_schema, create_empty_df
from tagtide.session import ObservedMetrics, cached
from tagtide.sinks.folders import Folder
from tagtide.sources.files import stream_files
from tagtide.topics.broker import STORED_RECORDS_SCHEMA, ProducerBatch, StartingOffsets

_APPEND_PREFIX = "append-"
_START_OFFSETS_PATH = "_start_offsets"


class FolderBroker:
    """File-based broker that adds a subfolder to the topic on each publish.

    A topic supports one producer at a time. Metadata in the latest subfolder records each
    partition's end offset and each producer's last batch ID, which gives exactly-once publishing.
    """

    def __init__(self, spark: SparkSession, path: str, partitions: int = 8) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partitions = partitions

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        producer: ProducerBatch | None = None,
        in_order: bool = False,
    ) -> DataFrame | None:
        """Append messages to the topic, assigning offsets in parallel even for skewed partitions.

        Records are written once and not rescanned: the new end offsets come from metrics observed
        during the write.
        """
        metadata = self._head(topic)
        if producer is not None and producer.delivery <= metadata["senders"].get(
            producer.job, -1
        ):
            return None
        key = coalesce("message_key", col("message_id").cast("string"))
        partitioned_df = messages.withColumn(
            "partition_no", pmod(F.hash(key), lit(self.partitions))
        )
        sort_cols = ["sent_at", "message_id"] if in_order else []
        if in_order:
            partitioned_df = range_sort(partitioned_df, ["partition_no", *sort_cols])
        base_offsets = lit(
            [metadata["ends"].get(str(n), 0) for n in range(self.partitions)]
        )
        partition = col("partition_no")
        offset = col("record_offset")
        record_cols = {
            "record_key": col("message_key"),
            "record_value": col("message_value"),
            "topic": lit(topic),
            "record_offset": base_offsets[partition] + col("position"),
            "record_time": col("sent_at"),
        }
        end_offset_aggs = {
            str(n): F.max(when(partition == n, offset + 1))
            for n in range(self.partitions)
        }
        # A range sort resamples its boundaries on each evaluation, so cache it for both passes.
        with cached(partitioned_df) if in_order else nullcontext():
            numbered_df = number_rows_without_shuffle(
                partitioned_df, ["partition_no"], sort_cols, "position"
            )
            observed = ObservedMetrics(
                numbered_df.withColumns(record_cols), **end_offset_aggs
            )
            return self._append(
                topic, observed.rows, observed.values, metadata, producer
            )

    def restore(self, topic: str, records: DataFrame) -> None:
        """Append records copied from another broker, preserving their offsets."""
        topic_df = records.filter(col("topic") == topic).withColumn(
            "message_id", lit(None)
        )
        end_offsets = topic_df.groupBy(col("partition_no").cast("string")).agg(
            F.max("record_offset") + 1
        )
        self._append(
            topic,
            topic_df,
            lambda: dict(end_offsets.collect()),
            self._head(topic),
            None,
        )

    def read(self, topic: str) -> DataFrame:
        folder = self.folder / topic
        if not folder.exists():
            return create_empty_df(self.spark, STORED_RECORDS_SCHEMA)
        reader = self.spark.read.schema(STORED_RECORDS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(folder.path)

    def subscribe(
        self,
        topics: Sequence[str],
        start: StartingOffsets = "earliest",
        job_folder: str | None = None,
    ) -> DataFrame:
        start_offsets = (
            self._pin_latest(topics, job_folder) if start == "latest" else {}
        )
        streams = [
            self._stream(topic, start_offsets.get(topic, {})) for topic in topics
        ]
        return reduce(DataFrame.union, streams)

    def start_offsets(self, job_folder: str) -> DataFrame:
        """Return each partition's starting offset for a job that subscribed at "latest"."""
        offsets = (Folder(self.spark, job_folder) / _START_OFFSETS_PATH).read_note()
        rows = [
            (topic, int(n), offset)
            for topic in offsets
            for n, offset in offsets[topic].items()
        ]
        schema = "topic string, partition_no int, start_offset bigint"
        return self.spark.createDataFrame(rows, schema)

    def _stream(self, topic: str, start_offsets: dict[str, int]) -> DataFrame:
        folder = self.folder / topic
        folder.create()
        records = stream_files(
            self.spark, folder.path, "parquet", STORED_RECORDS_SCHEMA
        )
        if not start_offsets:
            return records
        offset_map = map_from_arrays(
            lit([int(partition) for partition in start_offsets]),
            lit(list(start_offsets.values())),
        )
        start_offset = try_element_at(offset_map, col("partition_no"))
        return records.filter(
            start_offset.isNull() | (col("record_offset") >= start_offset)
        )

    def _pin_latest(
        self, topics: Sequence[str], job_folder: str | None
    ) -> dict[str, Any]:
        if job_folder is None:
            raise ValueError(
                "subscribing at the latest offsets needs a job folder to keep them in"
            )
        return Folder(self.spark, job_folder).note_once(
            _START_OFFSETS_PATH,
            lambda: {topic: self._head(topic)["ends"] for topic in topics},
        )

    def _head(self, topic: str) -> dict[str, Any]:
        append_ids = (self.folder / topic).numbered(_APPEND_PREFIX)
        if not append_ids:
            return {"appends": 0, "ends": {}, "senders": {}}
        return (self.folder / f"{topic}/{_APPEND_PREFIX}{append_ids[-1]}").read_note()

    def _append(
        self,
        topic: str,
        records: DataFrame,
        get_end_offsets: Callable[[], dict[str, int | None]],
        metadata: dict[str, Any],
        producer: ProducerBatch | None,
    ) -> DataFrame:
        name = f"{_APPEND_PREFIX}{metadata['appends']}"
        end_offsets = dict(metadata["ends"])
        last_batch_ids = dict(metadata["senders"])
        if producer is not None:
            last_batch_ids[producer.job] = producer.delivery
        with (self.folder / topic).publishing(name) as staging:
            conform_to_schema(records, STORED_RECORDS_SCHEMA).write.parquet(
                staging.path
            )
            for partition, end_offset in get_end_offsets().items():
                if end_offset is not None:
                    end_offsets[partition] = max(
                        end_offset, end_offsets.get(partition, 0)
                    )
            staging.write_note(
                {
                    "appends": metadata["appends"] + 1,
                    "ends": end_offsets,
                    "senders": last_batch_ids,
                }
            )
        return self.spark.read.schema(STORED_RECORDS_SCHEMA).parquet(
            (self.folder / topic / name).path
        )
