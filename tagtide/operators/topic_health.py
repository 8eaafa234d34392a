"""Topic health checks: offsets, throughput and consumer positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from tagtide.functions.json_text import infer_field_types
from tagtide.functions.payloads import PAYLOAD_FIELD_NAMES
from tagtide.functions.text import decode_utf8
from tagtide.functions.time import MINUTE, period_start, record_ms
from tagtide.operators.running import with_running_aggregates

_PARTITION_KEYS = ["topic", "partition_no"]


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count offset gaps, out-of-order timestamps and duplicate records per partition."""
    offset_and_time = struct("record_offset", "record_time")
    offsets = records.select(
        *_PARTITION_KEYS, "record_offset", "record_time", offset_and_time.alias("stamp")
    )
    agg_specs = {"previous": (F.max, "stamp")}
    gap_size = col("record_offset") - col("previous.record_offset") - 1
    offset_stats = (
        with_running_aggregates(
            offsets, "record_offset", agg_specs, by=_PARTITION_KEYS, inclusive=False
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            count("*").alias("n_records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            coalesce(F.sum(gap_size), lit(0)).alias("n_missing"),
            count_if(gap_size > 0).alias("n_gaps"),
            count_if(col("record_time") < col("previous.record_time")).alias(
                "n_backwards"
            ),
        )
    )
    # Compare values by SHA-256 digest so that only 32 bytes per value are shuffled.
    digest = unhex(sha2("record_value", 256))
    distinct_counts = (
        records.select(*_PARTITION_KEYS, "record_key", digest, "record_time")
        .distinct()
        .groupBy(*_PARTITION_KEYS)
        .agg(count("*").alias("n_originals"))
    )
    return (
        offset_stats.join(distinct_counts, _PARTITION_KEYS)
        .withColumn("n_resent", col("n_records") - col("n_originals"))
        .drop("n_originals")
    )


def compute_throughput(records: DataFrame) -> DataFrame:
    """Compute throughput per topic and minute.

    Reports record, byte and distinct key counts, and the busiest partition's share of records.
    """
    record_bytes = zeroifnull(octet_length("record_key")) + zeroifnull(
        octet_length("record_value")
    )
    busiest_first = struct(-col("n"), "partition_no")
    with_minute = records.withColumn("minute_ms", period_start(record_ms(), MINUTE))
    throughput = (
        with_minute.groupBy("topic", "minute_ms", "partition_no")
        .agg(count("*").alias("n"), F.sum(record_bytes).alias("n_bytes"))
        .groupBy("topic", "minute_ms")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            min_by("partition_no", busiest_first).alias("busiest_partition"),
            (F.max("n") / F.sum("n")).alias("busiest_share"),
        )
    )
    key_counts = with_minute.groupBy("topic", "minute_ms").agg(
        count_distinct("record_key").alias("n_keys")
    )
    return throughput.join(key_counts, ["topic", "minute_ms"]).select(
        "topic",
        "minute_ms",
        "n_records",
        "n_bytes",
        "n_keys",
        "busiest_partition",
        "busiest_share",
    )


def compute_consumer_positions(
    start_offsets: DataFrame, consumed: DataFrame
) -> DataFrame:
    """Return a consumer's start offset, records and bytes read, and next offset per partition."""
    consumed_totals = consumed.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("n_consumed"),
        F.sum("n_bytes").alias("n_bytes"),
        (F.max("record_offset") + 1).alias("next_offset"),
    )
    return (
        start_offsets.join(consumed_totals, _PARTITION_KEYS, "full")
        .fillna(0, ["start_offset", "n_consumed", "n_bytes"])
        .withColumn("next_offset", coalesce("next_offset", "start_offset"))
    )


def extract_payload_fields(records: DataFrame) -> DataFrame:
    """Return one row per present or expected `field` of each record, with `kind` and `record_ms`.

    A record that is not a single JSON object yields one row, with a null field and the kind
    "unreadable".
    """
    field_types = infer_field_types(
        decode_utf8(col("record_value")), PAYLOAD_FIELD_NAMES
    )
    fields = records.select(inline_outer(field_types), record_ms().alias("record_ms"))
    return fields.fillna({"kind": "unreadable"})
