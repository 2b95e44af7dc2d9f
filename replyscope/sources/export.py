"""Listening exports: rows that name messages by link, split into brand seeds and customer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyscope.config import Rules


def message_id_from_url(url) -> F.Column:
    """The id after the link's last ``/`` if it is only ASCII digits and fits a signed 64-bit integer."""
    col = F.col(url) if isinstance(url, str) else url
    tail = F.substring_index(col, "/", -1)
    return F.when(tail.rlike(r"\A[0-9]+\z"), tail.try_cast("long"))


def export_seeds(export: DataFrame, rules: Rules) -> DataFrame:
    """One row per export row, in export order, with the message id and the brand-seed flag.

    ``is_seed`` compares the author with the thread brand screen names exactly and
    case-sensitively; a null author is not a seed. Rows with unusable links stay,
    with a null id.
    """
    names = list(rules.thread_brand_names)
    is_seed = F.coalesce(F.col("author").isin(*names), F.lit(False)) if names else F.lit(False)
    return export.select(
        F.col("row_no").cast("long").alias("seed_ord"),
        message_id_from_url("article_url").alias("message_id"),
        is_seed.alias("is_seed"),
        F.col("author"),
        F.col("content"),
    )


def read_listening_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read headered export CSV files, keeping file and row order as ``row_no``.

    Multi-line quoted fields are allowed, so each file is read whole by one task;
    parallelism comes from having many files. Order is file path, then position in
    the file: positions are taken at the scan, before any shuffle, and files are
    ranked in a table of one row per file, which is joined back to the rows.
    A line break inside a quoted field is kept and comes back as ``\n``.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .csv(path)
    )
    cols = {c.lower(): c for c in raw.columns}
    tagged = raw.select(
        F.col("_metadata.file_path").alias("export_file"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col(cols.get("article_url", "article_url")).alias("article_url"),
        F.col(cols.get("author", "author")).alias("author"),
        (F.col(cols["content"]) if "content" in cols else F.lit(None).cast("string")).alias("content"),
    )
    # One row per file: where its rows start, and its rank by path. The window
    # sees only this per-file table, never the rows.
    files = tagged.groupBy("export_file").agg(F.min("_pos").alias("_first")).withColumn(
        "file_rank", F.row_number().over(Window.orderBy("export_file")) - F.lit(1)
    )
    return (
        tagged.join(files, "export_file")
        .select(
            (F.col("file_rank") * F.lit(1 << 40) + (F.col("_pos") - F.col("_first")) + 1)
            .cast("long")
            .alias("row_no"),
            "export_file",
            "article_url",
            "author",
            "content",
        )
    )
