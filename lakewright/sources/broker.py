"""Read Kafka topics as a stream of message envelopes. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Subscription:
    """Kafka source configuration. ``security`` holds Kafka client settings such as 'sasl.mechanism'."""

    servers: str
    topics: Sequence[str]
    starting_offsets: str = "latest"
    offsets_per_batch: int = 50_000
    security: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the Kafka source options. Offsets already deleted by retention are skipped."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.offsets_per_batch),
            "failOnDataLoss": "false",
            **{
                f"kafka.{name.removeprefix('kafka.')}": value
                for name, value in self.security.items()
            },
        }


def as_envelopes(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the topic_messages schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def stream_topics(spark: SparkSession, subscription: Subscription) -> DataFrame:
    return as_envelopes(
        spark.readStream.format("kafka").options(**subscription.options()).load()
    )
