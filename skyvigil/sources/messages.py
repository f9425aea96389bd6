"""Queue message serialization: decode reports from JSON payloads and encode alerts as keyed JSON values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, from_json, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from skyvigil.functions.evaluation import evaluate_once
from skyvigil.schemas import Table
from skyvigil.sources.long_json import JVM_JSON_LIMIT, extract_scalar_fields
from skyvigil.sources.report_files import CORRUPT_RECORD_COLUMN

# Schema of published messages, as expected by Spark's Kafka sink.
KEYED_MESSAGES = Table("messages", {"key": "string", "value": "string"})

_FIELDS = {
    "drone_id": "bigint",
    "event_timestamp": "string",
    "latitude": "double",
    "longitude": "double",
    "speed_mps": "int",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"
_VALUE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def decode_reports(messages_df: DataFrame) -> DataFrame:
    """Parse each message's payload and add the report columns, using `message_id` as the `report_id`.

    Missing fields and fields of the wrong JSON type are null. A payload that is not exactly one JSON
    object is flagged as corrupt. Report validation rejects these messages downstream. Extra fields are
    ignored: a payload that may exceed the JVM parser's limits is reduced to the report fields and reparsed.
    """
    retry_payload = expr(
        f"CASE WHEN _report IS NULL AND length(payload) >= {JVM_JSON_LIMIT} THEN payload END"
    )
    timestamp_expr = f"""CASE WHEN _report.event_timestamp RLIKE r'{_TIME_PATTERN}'
               THEN try_cast(_report.event_timestamp AS timestamp) END"""
    return (
        messages_df.withColumn(
            "_values", evaluate_once(_parse_with_sentinel("payload"))
        )
        .withColumn("_report", evaluate_once(_extract_verified_value("payload")))
        .withColumn(
            "_cut_down", evaluate_once(extract_scalar_fields(retry_payload, _FIELDS))
        )
        .withColumn("_values", evaluate_once(_parse_with_sentinel("_cut_down")))
        .withColumn(
            "_report",
            evaluate_once(coalesce("_report", _extract_verified_value("_cut_down"))),
        )
        .withColumn("event_timestamp", evaluate_once(expr(timestamp_expr)))
        .selectExpr(
            *messages_df.columns,
            "message_id AS report_id",
            "_report.drone_id",
            "event_timestamp",
            "_report.latitude",
            "_report.longitude",
            "_report.speed_mps",
            f"if(_report IS NULL, '', NULL) AS {CORRUPT_RECORD_COLUMN}",
        )
    )


def to_messages(df: DataFrame, table: Table) -> DataFrame:
    """Serialize each row of `table` as a JSON `value`, with `drone_id` as the `key`."""
    value = to_json(struct(*table.columns), _VALUE_OPTIONS)
    return df.select(expr("string(drone_id) AS key"), value.alias("value"))


def from_messages(messages_df: DataFrame, table: Table) -> DataFrame:
    """Deserialize the output of `to_messages` into rows, each with its `message_key`."""
    decoded_df = messages_df.withColumn(
        "_row", from_json("value", table.ddl, _VALUE_OPTIONS)
    )
    return decoded_df.selectExpr("key AS message_key", "_row.*")


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, deriving `message_id` from the offset and partition."""
    return records_df.selectExpr(
        "shiftleft(offset, 16) + partition AS message_id",
        "timestamp AS received_at",
        "string(key) AS message_key",
        "string(value) AS payload",
    )


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a Kafka topic as a stream of messages. Requires Spark's Kafka connector on the classpath.

    The topic should timestamp records on arrival (`LogAppendTime`). `options`, such as
    `maxOffsetsPerTrigger`, are passed to the reader.
    """
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    return from_kafka_records(reader.options(subscribe=topic, **options).load())


def relay_to_kafka(
    spark: SparkSession,
    source_dir: str,
    bootstrap_servers: str,
    topic: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Stream everything written to a `messages` target to a Kafka topic, with at-least-once delivery."""
    reader = spark.readStream.schema(KEYED_MESSAGES.ddl).option(
        "recursiveFileLookup", True
    )
    writer = reader.parquet(source_dir).writeStream.format("kafka")
    return writer.option("kafka.bootstrap.servers", bootstrap_servers).start(
        topic=topic, checkpointLocation=checkpoint_dir
    )


def _parse_with_sentinel(json_col: str) -> Column:
    """Parse a JSON column after wrapping it in an array with a trailing sentinel.

    Spark's parser ignores anything after the first value. The sentinel is the second element only if
    there is no trailing content. It holds a hash of the input, so the input cannot forge it.
    """
    wrapped_json = expr(
        f"""concat('[', {json_col}, ',{{"_seal":', xxhash64({json_col}), '}}]')"""
    )
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _FIELDS.items())
    return from_json(
        wrapped_json, f"array<struct<{fields}, _seal: bigint>>", _STRICT_JSON
    )


def _extract_verified_value(json_col: str) -> Column:
    return expr(
        f"CASE WHEN size(_values) = 2 AND get(_values, 1)._seal = xxhash64({json_col}) THEN _values[0] END"
    )
