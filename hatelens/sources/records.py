"""Decoding chat records landed from the message topics.

A record's ``value`` is UTF-8 JSON in one of three producer shapes. Values are
parsed once into Spark's VARIANT type, which keeps each field's JSON type, so
a number can be told from a string of digits and a timestamp keeps its exact
written decimal. Field rules:

* ``timestamp``: a JSON number; epoch milliseconds when at least 1e11, else
  epoch seconds (the float clock of one producer); truncated to microseconds.
* ``datetime``: local wall time text ``yyyy-MM-dd HH:mm:ss``.
* ``userid``: a string, or an integer kept as its decimal digits.
* ``predict``: rendered labels; ``predict-time``: scoring seconds.
Absent or mistyped fields decode to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEYS = ["topic", "partition", "offset"]
#: How many landed rows a distinct record stands for, where that is counted.
COPIES = "copies"
MILLIS_THRESHOLD = 10 ** 11

# The first and last microsecond of the years 1 to 9999.
FIRST_MICROS, LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999

_JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def json_type(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` (null when absent)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_number(type_name: Column) -> Column:
    return (type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | type_name.startswith("DECIMAL"))


def is_integer(type_name: Column) -> Column:
    return (type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
            | (type_name.startswith("DECIMAL") & type_name.endswith(",0)")))


def typed(v: Column, path: str, spark_type: str, accept: Column) -> Column:
    """The value at ``path`` cast to ``spark_type`` when ``accept`` holds for its type."""
    return F.when(accept, F.try_variant_get(v, path, spark_type))


def distinct_records(topic_records: DataFrame, counted: bool = False) -> DataFrame:
    """One row per (topic, partition, offset), with its number of ``copies`` if ``counted``.

    Rows equal in those keys are whole-row copies, so a plain ``distinct``
    gives the same rows; unlike ``dropDuplicates`` on the keys (which keeps the
    first binary value per key and plans a sort-based aggregate), it is a hash
    aggregate with map-side partial dedupe. Counted records are distinct already.
    """
    if COPIES in topic_records.columns:
        return topic_records
    if counted:
        return topic_records.groupBy(*topic_records.columns).agg(F.count(F.lit(1)).alias(COPIES))
    return topic_records.distinct()


def with_parsed_value(records: DataFrame) -> DataFrame:
    """Add ``raw`` (value as UTF-8 text), ``v`` (parsed VARIANT) and ``is_object``.

    Spark's parser stops after the first JSON value. Parsed as an array's only element, with more
    of an object after it, a value with anything behind it is invalid, unless that closes the array
    and goes on like an object. Such a value is invalid inside an array of arrays. Of a repeated key
    the last value counts.

    ``v`` comes out of a generator, which the planner moves no filter below: it would parse every value
    again for each use of ``v`` in the filter, and do so before copies are dropped.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col("value").cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":['), F.col("raw"), F.lit('],"end":1}')))
    alone = (F.variant_get("w", "$.v[1]", "variant").isNull()
             & F.try_parse_json(F.concat(F.lit("[["), F.col("raw"), F.lit("],1]"))).isNotNull())
    return (records.withColumn("raw", raw).withColumn("w", wrapped)
            .select("*", F.explode_outer(F.array(F.when(alone, F.variant_get("w", "$.v[0]", "variant")))).alias("v")).drop("w")
            .withColumn("is_object", F.col("v").isNotNull() & F.col("raw").rlike(_JSON_OBJECT_START)))


def _whole(number: Column) -> Column:
    return F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def event_micros(v: Column) -> Column:
    """Epoch microseconds of the JSON timestamp, truncated.

    Null when it is not a JSON number or names no time in the years 1 to 9999.
    """
    exact = typed(v, "$.timestamp", "decimal(38,18)", is_number(json_type(v, "$.timestamp")))
    micros = computed_once(exact, _exact_micros)
    return computed_once(micros, lambda us: F.when(us.between(FIRST_MICROS, LAST_MICROS), us))


def _exact_micros(exact: Column) -> Column:
    # Whole and fraction are scaled apart: their product in one decimal would be rounded.
    whole = _whole(exact).cast("decimal(20,0)")
    fraction = (exact - whole).cast("decimal(19,18)")

    def scaled(factor: int) -> Column:
        return whole * F.lit(factor) + _whole(fraction * F.lit(factor).cast("decimal(7,0)"))

    return F.when(exact >= MILLIS_THRESHOLD, scaled(1000)).otherwise(scaled(1_000_000)).try_cast("long")


#: Names of the decoded fields.
FIELDS = ["ts_raw", "datetime_text", "user_id", "username", "message", "predict", "predict_time", "event_us"]


def decoded_fields(v: Column) -> list[Column]:
    """Typed columns of a parsed record, in the decoded-record layout."""
    ts_type = json_type(v, "$.timestamp")
    uid_type = json_type(v, "$.userid")
    return [
        typed(v, "$.timestamp", "decimal(20,6)", is_number(ts_type)).alias("ts_raw"),
        typed(v, "$.datetime", "string", json_type(v, "$.datetime") == "STRING").alias("datetime_text"),
        F.when(uid_type == "STRING", F.try_variant_get(v, "$.userid", "string"))
         .when(is_integer(uid_type), F.try_variant_get(v, "$.userid", "decimal(38,0)").cast("string"))
         .alias("user_id"),
        typed(v, "$.username", "string", json_type(v, "$.username") == "STRING").alias("username"),
        typed(v, "$.message", "string", json_type(v, "$.message") == "STRING").alias("message"),
        typed(v, "$.predict", "array<string>", json_type(v, "$.predict").startswith("ARRAY")).alias("predict"),
        typed(v, "$['predict-time']", "double", is_number(json_type(v, "$['predict-time']"))).alias("predict_time"),
        event_micros(v).alias("event_us"),
    ]


def with_decoded_value(records: DataFrame) -> DataFrame:
    """Add the decoded fields to ``with_parsed_value``, and ``reason``, which tells why a record is malformed.

    Records that have them already stay as they are, so a job that needs them more than once can store them.
    """
    if "reason" in records.columns:
        return records
    parsed = with_parsed_value(records)
    return parsed.select("*", *decoded_fields(F.col("v"))).withColumn("reason", (
        F.when(F.col("v").isNull(), F.lit("unparseable")).when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("event_us").isNull(), F.lit("bad_timestamp"))))


def decode_records(records: DataFrame) -> DataFrame:
    """Typed chat records from topic rows whose value is a JSON object.

    Works for batch and streaming frames (no aggregation). Output columns:
    ``channel`` (the topic), ``topic, partition, offset, broker_time, raw``,
    the decoded fields and ``event_time``.
    """
    out = with_decoded_value(records).filter("is_object").select("topic", "partition", "offset", "broker_time", "raw", *FIELDS)
    return (out.withColumn("channel", F.col("topic"))
            .withColumn("event_time", F.timestamp_micros("event_us")))


def local_time(datetime_text: Column) -> Column:
    """Local wall time parsed as ``yyyy-MM-dd HH:mm:ss`` without zone, null when it does not parse."""
    return F.try_to_timestamp(datetime_text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def utc_date(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def broker_lag_seconds(broker_time: Column, micros: Column) -> Column:
    return (F.unix_micros(broker_time) - micros) / F.lit(1_000_000.0)


def record_labels(predict: Column) -> Column:
    """Known labels of a record as ``array<struct<target, level>>`` (unknown ones dropped)."""
    from hatelens.functions.labels import known_label
    return F.filter(F.transform(F.coalesce(predict, F.array().cast("array<string>")), known_label),
                    lambda x: x.isNotNull())
