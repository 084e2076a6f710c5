"""Message topics stored as tables: ``msg_id, series_id, shard, sent_at, payload``.

``msg_id`` is the topic offset (unique, increasing with delivery) and
``payload`` the raw message bytes, meant to be one UTF-8 JSON object.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast import schema as S
from hourcast.functions import columns as C
from hourcast.session import read_table

TOPIC_TABLES = {"energy": "energy_msgs", "weather": "weather_msgs"}
MESSAGE_COLUMNS = ["msg_id", "series_id", "sent_at", "payload"]


# Layout of a stored topic: offset, series, shard, arrival time and raw bytes.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """All messages of one topic (``energy`` or ``weather``), parsed in the
    file splits they are stored in: payloads are never shuffled."""
    return read_table(spark, data_dir, TOPIC_TABLES[topic], MESSAGE_SCHEMA)


#: Standard JSON only: no single quotes, and "NaN" is text, not a number.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Time of the record that is put behind every payload to see where it ends.
END = "<end of payload>"


def decode(messages: DataFrame, feed: S.Feed, keys: Iterable[str] | None = None) -> DataFrame:
    """Parses every message once.

    Adds ``is_object`` (payload is UTF-8 holding one JSON object and nothing
    else), ``p`` (the payload parsed with the declared schema: unknown keys
    ignored; absent, null or mistyped keys NULL; keys matched exactly) and
    ``timestamp`` (the UTC instant of the time key, NULL when it does not
    parse). Of the payload only ``keys`` and the time key are converted; all
    declared keys by default.

    The text is read as the first of two elements of an array. The parser by
    itself would ignore whatever follows a complete object; here it would
    displace or break the second element.
    """
    text = C.payload_text(F.col("payload"))
    wanted = set(feed.fields if keys is None else keys) | {feed.time_key}
    record = T.StructType([f for f in feed.payload_schema.fields if f.name in wanted])
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{feed.time_key}":"{END}"}}]'))
    parsed = messages.select(
        *[c for c in MESSAGE_COLUMNS if c in messages.columns], F.from_json(wrapped, T.ArrayType(record), STRICT).alias("_read")
    )
    read = F.col("_read")
    whole = (F.size(read) == 2) & (F.get(read, 1).getField(feed.time_key) == END) & F.get(read, 0).isNotNull()
    is_object = F.coalesce(F.call_function("is_valid_utf8", text) & whole, F.lit(False))
    decoded = parsed.withColumn("is_object", is_object)
    decoded = decoded.withColumn("p", F.when(F.col("is_object"), F.get(read, 0))).drop("_read")
    return decoded.withColumn("timestamp", C.event_time(F.col("p").getField(feed.time_key)))


def quarantine_reason() -> F.Column:
    """``not_json`` or ``bad_time`` for messages curation drops, else NULL."""
    return (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time"))
    )
