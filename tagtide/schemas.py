"""Explicit schemas for all inputs; schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

TWEETS_SCHEMA = (
    "id bigint, text string, lang string, created_at timestamp, "
    "hashtag_entities array<struct<text: string>>, received_at timestamp"
)

TWEET_DELIVERIES_SCHEMA = f"{TWEETS_SCHEMA}, delivery_no int"

TOPIC_RECORDS_SCHEMA = (
    "record_key binary, record_value binary, topic string, partition_no int, "
    "record_offset bigint, record_time timestamp"
)

KEYED_MESSAGES_SCHEMA = "message_id bigint, message_key string, message_value string"

TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line string"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema).fields
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the columns in `schema`, in schema order, and cast them to the declared types."""
    fields = StructType.fromDDL(schema).fields
    return df.select(*(col(f.name).cast(f.dataType) for f in fields))
