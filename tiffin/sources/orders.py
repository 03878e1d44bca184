"""Order records: decoding topic messages, reading the history, JSON lines.

Decoding is written once as column expressions, so batch reads of a topic,
streaming reads and JSON-lines files all apply the same validity rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tiffin.functions.numbers import json_whole_number, trimmed_integer
from tiffin.functions.times import format_us_time, parse_us_time
from tiffin.schemas import ORDER_FIELDS, ORDER_JSON_SCHEMA, RECORD_KEY

_JSON_SPACE = " \t\r\n"
# Spark would also take single quotes and words such as NaN and Infinity, which are not JSON.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ID_FIELDS = ["user_id", "restaurant_id", "order_id"]
_NUMBER_FIELDS = [*_ID_FIELDS, "score"]
_TEXT_FIELDS = ["app_name", "city_name", "food_category", "order_time"]


def _with_json(df: DataFrame, keep: list[str]) -> DataFrame:
    """Adds ``_j``, the value parsed once, as an array of structs of texts, and ``_n``, its whole numbers.

    The value is read as the first of two array elements: text after the object
    changes the number of elements or breaks the array.

    Both sit behind a one-element explode: later filters and projections read
    the columns, so the optimizer cannot copy the parse into every predicate
    that checks a field.  Copies would also make the generated method so long
    that the JVM only interprets it.
    """
    array = F.concat(F.lit("["), F.col("value"), F.lit(",{}]"))
    parsed = F.explode(F.array(F.from_json(array, ArrayType(ORDER_JSON_SCHEMA), _STRICT_JSON)))
    j = F.get("_j", 0)
    numbers = F.transform(F.array(*[j[name] for name in _NUMBER_FIELDS]), lambda text: json_whole_number(text))
    return df.select(*keep, "value", parsed.alias("_j")).select("*", F.explode(F.array(numbers)).alias("_n"))


def _parsed_columns(value: Column, elements: Column, numbers: Column) -> list[Column]:
    """Typed order columns plus the first problem found (null when valid)."""
    j = F.get(elements, 0)
    typed = {name: F.get(numbers, i) for i, name in enumerate(_NUMBER_FIELDS)}
    typed["score"] = typed["score"].try_cast("int")
    text = F.btrim(value, F.lit(_JSON_SPACE))
    # Trimming walks through the whole text, so only values with something around the braces are trimmed.
    in_braces = (value.startswith("{") & value.endswith("}")) | (text.startswith("{") & text.endswith("}"))
    is_object = in_braces & (F.coalesce(F.size(elements), F.lit(0)) == 2)

    def bad(name: str) -> Column:
        return F.when(j[name].isNull(), F.lit(f"{name} missing or null")).when(
            typed[name].isNull(), F.lit(f"{name} is not a whole number that fits"))

    reason = (F.when(is_object, F.lit(None))
              .when(value.isNull(), F.lit("null value"))
              .when(text == "", F.lit("empty value"))
              .otherwise(F.lit("not a JSON object")))
    reason = F.coalesce(reason, *[bad(name) for name in _NUMBER_FIELDS])
    typed |= {name: j[name] for name in _TEXT_FIELDS}
    typed["ts"] = parse_us_time(j["ts"])
    return [typed[name].alias(name) for name in ORDER_FIELDS] + [reason.alias("reason")]


def parse_order_values(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with its typed order columns and a ``reason`` (null if valid)."""
    keep = list(records.columns) if keep is None else keep
    parsed = _with_json(records, [c for c in keep if c != "value"])
    return parsed.select(*keep, *_parsed_columns(F.col("value"), F.col("_j"), F.col("_n")))


def decode_orders(records: DataFrame) -> DataFrame:
    """Valid order records, typed; repeated records are NOT collapsed here.

    Output: partition_id, msg_offset, arrival_ts and the nine order columns.
    """
    parsed = parse_order_values(records, keep=["partition_id", "msg_offset", "arrival_ts"])
    return parsed.where(F.col("reason").isNull()).drop("reason")


def order_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become a typed order, with the first problem found."""
    parsed = parse_order_values(records, keep=["partition_id", "msg_offset", "arrival_ts", "value"])
    return parsed.where(F.col("reason").isNotNull()).select(
        "partition_id", "msg_offset", "arrival_ts", "value", "reason")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic record: copies share (partition_id, msg_offset)."""
    return records.dropDuplicates(RECORD_KEY)


def valid_orders(records: DataFrame) -> DataFrame:
    """Decoded valid orders, each distinct record once (batch).

    Records are decoded before the de-duplicating shuffle so that only the
    typed columns a query keeps (not the raw JSON) cross the network.
    """
    return distinct_records(decode_orders(records))


def orders_to_history(orders: DataFrame) -> DataFrame:
    """Typed orders in the stored history layout (IDs as text, score as double)."""
    return orders.select(
        F.col("user_id").cast("string").alias("user_id"), "app_name", "city_name",
        F.col("restaurant_id").cast("string").alias("restaurant_id"), "food_category",
        F.col("order_id").cast("string").alias("order_id"),
        F.col("score").cast("double").alias("score"), "order_time", "ts")


def history_to_orders(history: DataFrame) -> DataFrame:
    """Stored history rows as typed orders; unreadable IDs become null."""
    return history.select(
        trimmed_integer(F.col("user_id")).alias("user_id"), "app_name", "city_name",
        trimmed_integer(F.col("restaurant_id")).alias("restaurant_id"), "food_category",
        trimmed_integer(F.col("order_id")).alias("order_id"),
        F.col("score").try_cast("int").alias("score"), "order_time", "ts")


def history_rejects(history: DataFrame) -> DataFrame:
    """Stored rows whose IDs cannot be read, with the names of the failing columns."""
    failing = F.filter(
        F.array(*[F.when(trimmed_integer(F.col(c)).isNull(), F.lit(c)) for c in _ID_FIELDS]),
        lambda x: x.isNotNull())
    return (history.select(*history.columns, failing.alias("bad_columns"))
            .where(F.size("bad_columns") > 0))


def order_json_lines(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Orders as one JSON object per row (column ``value``), after the columns to ``keep``.

    Keys are written in the producer's order; ``ts`` is US-style text in UTC
    and is left out when null, as are other null fields.
    """
    body = F.struct(*[F.col(c) for c in ORDER_FIELDS if c != "ts"],
                    format_us_time(F.col("ts")).alias("ts"))
    return orders.select(*keep, F.to_json(body).alias("value"))


def decode_json_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed orders from a DataFrame of JSON text lines (column ``value``)."""
    parsed = _with_json(lines, list(keep)).select(*keep, *_parsed_columns(F.col("value"), F.col("_j"), F.col("_n")))
    return parsed.where(F.col("reason").isNull()).drop("reason")


def read_order_json_lines(spark, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Typed orders from JSON-lines text files; invalid lines are skipped.

    ``folders`` names the columns that the files are partitioned by.

    Use :func:`count_skipped_json_lines` on the same path for the number of
    lines that were skipped.
    """
    return decode_json_lines(spark.read.text(path), folders)


def count_skipped_json_lines(spark, path: str) -> int:
    """Number of lines in a JSON-lines folder that do not decode to an order."""
    parsed = _with_json(spark.read.text(path), []).select(
        _parsed_columns(F.col("value"), F.col("_j"), F.col("_n"))[-1])
    return parsed.where(F.col("reason").isNotNull()).count()


def write_order_json_lines(orders: DataFrame, path: str, folders: Sequence[str] = (), compression: str = "none") -> None:
    """Write orders as JSON-lines text files into a new folder, partitioned by ``folders``."""
    order_json_lines(orders, folders).write.partitionBy(*folders).text(path, compression=compression)


def publish_orders(orders: DataFrame, bootstrap_servers: str, topic: str,
                   options: dict[str, str] | None = None) -> None:
    """Send orders to a Kafka topic as unkeyed JSON messages (acks=1)."""
    writer = (order_json_lines(orders).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("kafka.acks", "1")
              .option("kafka.linger.ms", "5")
              .option("kafka.batch.size", "32768"))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
