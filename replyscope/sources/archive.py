"""Saved message archives: raw JSON records, one per line.

Lines are parsed once into Spark's VARIANT type, which keeps each value's JSON
type. That lets a field of the wrong JSON type become null (a number where text
is expected stays out), and a line that is not one JSON object go to quarantine
instead of failing the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyscope.functions.timestamps import parse_api_time
from replyscope.sources.json_arrays import all_values, read_array_ids, read_array_objects

log = logging.getLogger(__name__)

# Keys every archived message record must carry.
REQUIRED_KEYS = ("id", "created_at", "text", "lang", "source", "favorited", "retweeted", "truncated")

# Typed message fields read from an archive record: (output name, JSON path, SQL type, JSON type).
ARCHIVE_FIELDS = (
    ("id", "$.id", "bigint", "BIGINT"),
    ("user_id", "$.user.id", "bigint", "BIGINT"),
    ("created_at", "$.created_at", "string", "STRING"),
    ("text", "$.text", "string", "STRING"),
    ("lang", "$.lang", "string", "STRING"),
    ("source", "$.source", "string", "STRING"),
    ("in_reply_to_status_id", "$.in_reply_to_status_id", "bigint", "BIGINT"),
    ("in_reply_to_user_id", "$.in_reply_to_user_id", "bigint", "BIGINT"),
    ("favorite_count", "$.favorite_count", "bigint", "BIGINT"),
    ("retweet_count", "$.retweet_count", "bigint", "BIGINT"),
)


def _typed(v: str, path: str, sql_type: str, json_type: str) -> F.Column:
    """The value at ``path`` if its JSON type is ``json_type``, else null."""
    kind = F.expr(f"schema_of_variant(variant_get({v}, '{path}'))")
    return F.when(kind == F.lit(json_type), F.expr(f"try_variant_get({v}, '{path}', '{sql_type}')"))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed record, null if the line is not valid JSON) and ``_is_object``."""
    # A record may repeat a key; its last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows a complete value. Within an array and within an object,
    # nothing can follow the record unseen.
    listed, held = (F.expr(f"try_parse_json(concat('{a}', {line_col}, '{b}'))") for a, b in (("[", "]"), ('{"v":', "}")))
    parsed = lines.withColumn("_list", listed).withColumn("_held", held).withColumn(
        "_v", F.expr("if(_held IS NOT NULL AND variant_get(_list, '$[1]') IS NULL, variant_get(_list, '$[0]'), NULL)")
    ).drop("_list", "_held")
    return parsed.withColumn(
        "_is_object", F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    )


def archive_ingest(archive_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse archive lines into typed message rows; return ``(messages, quarantine)``.

    A line is valid if it is one JSON object whose ``id`` is an integer that fits a
    signed 64-bit value. Valid lines give one row per id, from the line with the
    highest ``line_no``; invalid lines go to the quarantine with their position.
    """
    parsed = parse_lines(archive_lines)
    fields = [_typed("_v", path, sql_type, json_type).alias(name) for name, path, sql_type, json_type in ARCHIVE_FIELDS]
    typed = parsed.select("line_no", "source_file", "_is_object", *fields)
    valid = typed.where(F.col("_is_object") & F.col("id").isNotNull())
    quarantine = typed.where(~(F.col("_is_object") & F.col("id").isNotNull())).select("line_no", "source_file")
    cols = [name for name, *_ in ARCHIVE_FIELDS if name != "id"] + ["line_no"]
    latest = valid.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("line_no")).alias("r"))
    messages = latest.select(
        "id",
        F.col("r.user_id").alias("user_id"),
        parse_api_time(F.col("r.created_at")).alias("created_ts"),
        F.col("r.text").alias("text"),
        F.col("r.lang").alias("lang"),
        F.col("r.source").alias("source"),
        F.col("r.in_reply_to_status_id").alias("in_reply_to_status_id"),
        F.col("r.in_reply_to_user_id").alias("in_reply_to_user_id"),
        F.col("r.favorite_count").alias("favorite_count"),
        F.col("r.retweet_count").alias("retweet_count"),
        F.col("r.line_no").alias("line_no"),
    )
    return messages, quarantine


def archive_line_ids(archive_lines: DataFrame) -> DataFrame:
    """The lines with the ``message_id`` of their record; null for lines that ``archive_ingest`` puts in quarantine."""
    name, *how = ARCHIVE_FIELDS[0]
    parsed = parse_lines(archive_lines)
    return parsed.select(*archive_lines.columns, F.when(F.col("_is_object"), _typed("_v", *how)).alias("message_id"))


def _record_keys(archive_lines: DataFrame) -> DataFrame:
    """Records (lines that parse as a JSON object) with their distinct top-level and author keys."""
    parsed = parse_lines(archive_lines).where(F.col("_is_object"))
    user = F.expr("variant_get(_v, '$.user')")
    user_is_object = F.coalesce(F.expr("schema_of_variant(variant_get(_v, '$.user'))").startswith("OBJECT"), F.lit(False))
    return parsed.select(
        "line_no",
        F.array_distinct(F.json_object_keys(F.col("line"))).alias("message_keys"),
        F.when(user_is_object, F.array_distinct(F.json_object_keys(F.to_json(user)))).alias("user_keys"),
    )


def field_presence(archive_lines: DataFrame) -> DataFrame:
    """How many records carry each key, at message level and author level (null values count)."""
    records = _record_keys(archive_lines)
    message = records.select(F.lit("message").alias("level"), F.explode("message_keys").alias("key"))
    user = records.select(F.lit("user").alias("level"), F.explode("user_keys").alias("key"))
    return message.unionByName(user).groupBy("level", "key").agg(F.count(F.lit(1)).alias("n"))


def required_field_audit(archive_lines: DataFrame, keys: tuple[str, ...] = REQUIRED_KEYS) -> DataFrame:
    """For each required key: records having it, all records, and whether every record has it."""
    records = _record_keys(archive_lines)
    counts = records.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.array_contains("message_keys", F.lit(k))).alias(f"k{i}") for i, k in enumerate(keys)],
    )
    stacked = counts.select(
        "total",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col(f"k{i}").alias("n")) for i, k in enumerate(keys)])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.key").alias("key"),
        F.col("s.n").cast("long").alias("n"),
        F.col("total").cast("long").alias("total"),
        (F.col("s.n") == F.col("total")).alias("ok"),
    )


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines archive files as ``(line_no, source_file, line)``, numbered by file path, then line.

    Spark reads large files in pieces and in any order. A piece has no more lines than bytes, so
    the offset where it begins, plus the line's place in it, orders the lines of a file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    pieces = raw.groupBy("source_file", "piece").agg(F.min("pos").alias("first_pos"))
    # This window sees one row per piece of a file, never the lines.
    ranked = pieces.withColumn("file_rank", F.dense_rank().over(Window.orderBy("source_file")) - 1)
    place = F.col("piece") + (F.col("piece") > 0).cast("long") + F.col("pos") - F.col("first_pos")
    return raw.join(ranked, ["source_file", "piece"]).select(
        (F.col("file_rank") * F.lit(1 << 40) + place).alias("line_no"), "source_file", "line"
    )


# What the message store needs of a saved message; other fields are skipped while parsing.
SAVED_MESSAGE = (
    "id bigint, seq bigint, user struct<id: bigint>, created_at string, text string, lang string, "
    "in_reply_to_status_id bigint, in_reply_to_user_id bigint, favorited boolean, favorite_count bigint, "
    "retweeted boolean, retweet_count bigint, possibly_sensitive boolean"
)


def read_message_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files that hold one JSON array of message objects each.

    Large files are split between tasks. A file that is not one complete array stops the read,
    as does a record with a value of the wrong type: a report without its messages would be wrong unnoticed.
    """
    (records,) = all_values(read_array_objects(spark, path, lambda text: F.from_json(text, SAVED_MESSAGE, {"mode": "FAILFAST"})))
    return records.select("record.*")


def read_tombstone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read files holding one bare JSON array of ids each, as ``(id)``. Broken files are left out and named in the log."""
    files = read_array_ids(spark, path)
    for row in files.broken.collect():
        log.warning("not one complete JSON array, left out: %s", row.source_file)
    return files.values.select("id")
