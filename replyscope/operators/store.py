"""The message store and account store, and their set-based merges.

The raw archive holds one row per fetched copy of a message. The store keeps one
row per id: fields fixed at creation come from the first copy (lowest ``seq``);
counters and text, which change between fetches, come from the latest copy.

Texts are shuffled once: each task first reduces its copies to one row per id, so a
message with very many copies never lands whole on one task. Copies are counted apart,
on ``(id, seq)`` alone, so that repeated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.functions.timestamps import parse_api_time, parse_created_at
from replyscope.session import materialize

# Fields a later copy may change.
MUTABLE = ("text", "favorited", "favorite_count", "retweeted", "retweet_count", "possibly_sensitive")
# Fields fixed by the first copy.
FIXED = ("user_id", "created_at", "in_reply_to_status_id", "in_reply_to_user_id", "lang")

STORE_COLUMNS = (
    "id",
    "user_id",
    "created_ts",
    "text",
    "in_reply_to_status_id",
    "in_reply_to_user_id",
    "lang",
    "favorited",
    "favorite_count",
    "retweeted",
    "retweet_count",
    "possibly_sensitive",
    "copies",
)

# Account columns besides the key, in table order.
ACCOUNT_FIELDS = (
    "name",
    "created_at",
    "screen_name",
    "url",
    "description",
    "statuses_count",
    "favourites_count",
    "followers_count",
    "friends_count",
    "listed_count",
    "location",
    "time_zone",
    "lang",
    "protected",
    "verified",
    "geo_enabled",
)


def raw_copies(thread_messages: DataFrame) -> DataFrame:
    """Every delivered copy: ``id``, ``seq``, its fixed fields ``f`` and its changing fields ``m``."""
    fixed = [F.col("user.id").alias("user_id") if c == "user_id" else F.col(c) for c in FIXED]
    return thread_messages.select("id", "seq", F.struct(*fixed).alias("f"), F.struct(*MUTABLE).alias("m"))


def _finish(store: DataFrame) -> DataFrame:
    ts, _ = parse_created_at(F.col("created_at"))
    return store.select(
        "id",
        "user_id",
        ts.alias("created_ts"),
        "text",
        "in_reply_to_status_id",
        "in_reply_to_user_id",
        "lang",
        "favorited",
        "favorite_count",
        "retweeted",
        "retweet_count",
        "possibly_sensitive",
        F.col("copies").cast("long").alias("copies"),
        "created_at",
        "first_seq",
        "last_seq",
    )


def message_store(thread_messages: DataFrame) -> DataFrame:
    """Collapse the raw archive to one current row per message id, with a typed creation time.

    Besides the report columns the result keeps ``created_at`` (raw text) and the
    first and last ``seq`` seen, which later merges need.
    """
    counts = thread_messages.select("id", "seq").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    merged = raw_copies(thread_messages).unionByName(counts, allowMissingColumns=True).groupBy("id").agg(
        F.min_by("f", "seq").alias("f"),
        F.max_by("m", "seq").alias("m"),
        F.sum("copies").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return _finish(merged.select("id", "f.*", "m.*", "copies", "first_seq", "last_seq"))


def store_columns(thread_messages: DataFrame, *columns: str) -> DataFrame:
    """``id`` and the given columns of ``message_store``, reading and shuffling only what they are made of.

    For jobs that need a few columns once: one aggregation that combines before the shuffle. Repeated
    deliveries are equal, so they can't change a first or latest copy.
    """
    raw = {"user_id": F.col("user.id"), "created_ts": F.col("created_at")}
    fixed = [c for c in columns if c not in MUTABLE]
    latest = [c for c in columns if c in MUTABLE]
    flat = thread_messages.select("id", "seq", *[raw.get(c, F.col(c)).alias(c) for c in columns])
    if not columns:
        return flat.select("id").distinct()
    aggs = [F.min_by(F.struct(*fixed), F.col("seq")).alias("f")] if fixed else []
    aggs += [F.max_by(F.struct(*latest), F.col("seq")).alias("m")] if latest else []
    rows = flat.groupBy("id").agg(*aggs)
    source = {c: F.col(f"f.{c}" if c in fixed else f"m.{c}") for c in columns}
    if "created_ts" in source:
        source["created_ts"] = parse_created_at(source["created_ts"])[0]
    return rows.select("id", *[source[c].alias(c) for c in columns])


def upsert_messages(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge raw incoming copies into a store built by ``message_store``.

    New ids take their first incoming copy for the fixed fields; existing ids keep
    theirs. Mutable fields take the latest copy. Copies at or below a row's last
    seen ``seq`` were already applied, so replaying a batch changes nothing.
    """
    seen = current.select("id", F.col("last_seq").alias("_seen"))
    counts = (
        incoming.select("id", "seq")
        .distinct()
        .join(seen, "id", "left")
        .where(F.col("_seen").isNull() | (F.col("seq") > F.col("_seen")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    cur = current.select(
        "id",
        F.struct(*FIXED).alias("f"),
        F.struct(*MUTABLE).alias("m"),
        "copies",
        "first_seq",
        "last_seq",
        F.lit(0).alias("src"),
    )
    new = raw_copies(incoming).select(
        "id", "f", "m", F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"), F.lit(1).alias("src")
    )
    both = cur.unionByName(new, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
    # Copies that were already applied lose to the stored row: it comes first and wins ties.
    first = F.struct("src", "first_seq")
    merged = both.groupBy("id").agg(
        F.min_by("f", F.when(F.col("src").isNotNull(), first)).alias("f"),
        F.max_by("m", F.when(F.col("last_seq").isNotNull(), F.struct("last_seq", -F.col("src")))).alias("m"),
        F.sum("copies").alias("copies"),
        F.min_by("first_seq", F.when(F.col("first_seq").isNotNull(), first)).alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return _finish(merged.select("id", "f.*", "m.*", "copies", "first_seq", "last_seq"))


def first_seen(archive: DataFrame) -> DataFrame:
    """Keep the first copy (lowest ``seq``) of every id."""
    cols = ("seq", "fetched_at", "favorite_count", "retweet_count", "text")
    return (
        archive.select("id", *cols)
        .groupBy("id")
        .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r"))
        .select("id", "r.*")
    )


def merge_first_seen(archive: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add unseen messages to a first-seen archive; the first copy of an id always wins."""
    cols = ("id", "seq", "fetched_at", "favorite_count", "retweet_count", "text")
    return first_seen(archive.select(*cols).unionByName(fetched.select(*cols)))


def author_snapshots(thread_messages: DataFrame) -> DataFrame:
    """The latest author snapshot (highest ``seq``) per account id, typed like the account table."""
    snap = thread_messages.select(F.col("seq"), F.col("user.*")).where(F.col("id").isNotNull())
    present = [c for c in ACCOUNT_FIELDS if c in snap.columns]
    latest = (
        snap.groupBy("id")
        .agg(F.max_by(F.struct(*present), F.col("seq")).alias("s"))
        .select("id", "s.*")
    )
    return latest.withColumn("created_at", parse_api_time(F.col("created_at")))


def upsert_accounts(accounts: DataFrame, thread_messages: DataFrame) -> DataFrame:
    """Upsert accounts with author snapshots: the latest snapshot wins on every field, nulls included."""
    snaps = author_snapshots(thread_messages)
    snap_cols = [c for c in ACCOUNT_FIELDS if c in snaps.columns]
    s = snaps.select("id", F.lit(True).alias("_snap"), *[F.col(c).alias(f"_s_{c}") for c in snap_cols])
    joined = accounts.join(s, "id", "full_outer")
    out = [F.col("id")]
    for c in ACCOUNT_FIELDS:
        cur = F.col(c) if c in accounts.columns else F.lit(None)
        if c in snap_cols:
            out.append(F.when(F.col("_snap"), F.col(f"_s_{c}")).otherwise(cur).alias(c))
        else:
            out.append(cur.alias(c))
    result = joined.select(*out)
    return result.select([result[c].cast(accounts.schema[c].dataType).alias(c) if c in accounts.columns else result[c] for c in ["id", *ACCOUNT_FIELDS]])


def live_messages(store: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Stored messages that are not known to be dead."""
    return store.join(tombstones.select("id").distinct(), "id", "left_anti")


def lookup_by_ids(store: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Stored rows for a table of ids; unknown or null ids give no row and no error."""
    keys = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return store.join(keys, "id", "left_semi")


def hydrate_messages(store: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each stored message to its stored author; messages without one are dropped."""
    authors = accounts.select(
        F.col("id").alias("user_id"),
        F.col("screen_name").alias("author_screen_name"),
        F.col("name").alias("author_name"),
        F.col("followers_count").alias("author_followers_count"),
    )
    return store.join(authors, "user_id", "inner").select(
        "id",
        "created_ts",
        "text",
        F.col("user_id").alias("author_id"),
        "author_screen_name",
        "author_name",
        "author_followers_count",
    )


def late_arrivals(thread_messages: DataFrame) -> DataFrame:
    """Stored replies whose first copy arrived before their stored parent's first copy.

    First copies are stored before they meet their parents: both sides of that join are then
    shuffled, and adaptive execution can split a parent with very many answers.
    """
    first = materialize(
        thread_messages.select("id", "seq", "in_reply_to_status_id")
        .groupBy("id")
        .agg(F.min_by("in_reply_to_status_id", F.col("seq")).alias("parent_id"), F.min("seq").alias("seq"))
    )
    parents = first.select(F.col("id").alias("parent_id"), F.col("seq").alias("parent_seq"))
    return (
        first.where(F.col("parent_id").isNotNull())
        .join(parents, "parent_id", "inner")
        .where(F.col("seq") < F.col("parent_seq"))
        .select("id", "parent_id", "seq", "parent_seq")
    )
