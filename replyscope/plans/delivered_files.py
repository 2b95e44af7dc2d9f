"""The thread reports, run from files as they are delivered instead of from stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import Rules
from replyscope.plans.context import ThreadContext
from replyscope.plans.output import write_table
from replyscope.session import materialize, new_work_dir
from replyscope.sources.archive import read_message_arrays, read_tombstone_file
from replyscope.sources.export import read_listening_csv

REPORT_RUN = {
    "report": "string",
    "post_id": "string",
    "post_ts": "timestamp",
    "post_text": "string",
    "reply_ts": "timestamp",
    "reply_text": "string",
    "gos": "double",
}


def thread_reports_from_files(
    spark: SparkSession, exports: str, archives: str, dead_ids: str, rules: Rules, out: str | None = None
) -> DataFrame:
    """Write the first-touch, support and unanswered reports of one delivery and return their rows.

    ``exports`` holds CSV listening exports, read in the order of their paths; ``archives`` files
    with one JSON array of messages each; ``dead_ids`` JSON arrays of ids that no longer exist.
    Every report becomes a table under ``out``. The result has one row per report row, named by
    ``report``; an unanswered message has no reply columns.
    """
    # Parsed once and stored, so that later steps know how large the archive is.
    messages = write_table(read_message_arrays(spark, archives), "archive")
    ctx = ThreadContext(
        spark,
        thread_messages=messages,
        listening_export=materialize(read_listening_csv(spark, exports)),  # several reports read it
        tombstones=read_tombstone_file(spark, dead_ids),
        rules=rules,
    )
    out = out or new_work_dir(spark, "reports")
    reports = {"first_touch": ctx.first_touch(), "support": ctx.first_support(), "unanswered": ctx.unanswered()}
    written = []
    for name, report in reports.items():
        named = report.withColumn("report", F.lit(name))
        columns = [
            (F.col(c) if c in named.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_RUN.items()
        ]
        written.append(write_table(named.select(*columns), name, out))
    return reduce(DataFrame.unionByName, written)
