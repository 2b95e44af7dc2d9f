"""Deleting what is still held of messages that were deleted or made private.

A dead message can lie in three raw tables: as fetched copies, as saved JSON records, and as
rows of the listening export. Each table is split into the rows to keep and the rows to delete.
Rows whose message can't be told are kept, and listed for a person to look at.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replyscope.session import materialize
from replyscope.sources.archive import archive_line_ids


class Purge(NamedTuple):
    """One table's rows after a purge.

    ``kept`` has the table's columns. ``deleted`` has ``record_no``, ``id`` and ``n_rows``, one row
    per record; ``unreadable`` has the ``record_no`` of the kept rows without a message id.
    """

    kept: DataFrame
    deleted: DataFrame
    unreadable: DataFrame


def linked_message_id(url: str | Column) -> Column:
    """The message that a link names: the digits right after ``/status/``, whatever follows them."""
    return F.regexp_extract(url, "/status/([0-9]+)", 1).try_cast("long")


def purge(rows: DataFrame, message_id: str | Column, record_no: str, dead: DataFrame) -> Purge:
    """Split ``rows`` by whether ``message_id`` is in ``dead`` (distinct ids in column ``id``).

    Repeated rows of one record are deleted together and counted in ``n_rows``.
    """
    marked = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.col(record_no).cast("long").alias("record_no"),
        (F.col(message_id) if isinstance(message_id, str) else message_id).alias("id"),
    )
    deleted = marked.select("record_no", "id").join(dead, "id", "left_semi").groupBy("record_no", "id")
    return Purge(
        marked.join(dead, "id", "left_anti").select("row.*"),
        deleted.agg(F.count("*").alias("n_rows")),
        marked.where(F.col("id").isNull()).select("record_no"),
    )


def purge_dead_content(
    thread_messages: DataFrame, archive_lines: DataFrame, listening_export: DataFrame, tombstones: DataFrame
) -> dict[str, Purge]:
    """Split the three raw tables, by name, into what stays and what goes of the messages in ``tombstones``."""
    # Stored, so that adaptive execution can split a dead message with very many copies.
    dead = materialize(tombstones.select("id").where(F.col("id").isNotNull()).distinct())
    lines = archive_line_ids(archive_lines)
    saved = purge(lines, "message_id", "line_no", dead)
    return {
        "thread_messages": purge(thread_messages, "id", "seq", dead),
        "archive_lines": saved._replace(kept=saved.kept.drop("message_id")),
        "listening_export": purge(listening_export, linked_message_id("article_url"), "row_no", dead),
    }
