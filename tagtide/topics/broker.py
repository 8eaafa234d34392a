"""The message broker interface used by jobs."""

from collections.abc import Sequence
from typing import Literal, NamedTuple, Protocol

from pyspark.sql import DataFrame

from tagtide.schemas import TOPIC_RECORDS_SCHEMA

# The default topics: one for plain text messages and one for JSON tweets.
MESSAGE_TOPIC = "topic"
TWEET_TOPIC = "twitter"

# Stored records also include the source message ID, when known.
STORED_RECORDS_SCHEMA = f"{TOPIC_RECORDS_SCHEMA}, message_id bigint"

StartingOffsets = Literal["earliest", "latest"]


class ProducerBatch(NamedTuple):
    """The producer job and the ID of the micro-batch it is publishing."""

    job: str
    delivery: int


class Broker(Protocol):
    def publish(
        self,
        topic: str,
        messages: DataFrame,
        producer: ProducerBatch | None = None,
        in_order: bool = False,
    ) -> DataFrame | None:
        """Publish rows of `message_id`, `message_key`, `message_value` and `sent_at`.

        Messages with the same key go to the same partition. With `in_order`, they are ordered by
        `sent_at` and `message_id`. Where supported, the broker skips a batch that `producer` has
        already published, and returns the records it stored.
        """

    def read(self, topic: str) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""

    def subscribe(
        self,
        topics: Sequence[str],
        start: StartingOffsets = "earliest",
        job_folder: str | None = None,
    ) -> DataFrame:
        """Return a streaming DataFrame of the topics' records.

        "latest" is resolved when the job in `job_folder` first subscribes and is reused on restart.
        """
