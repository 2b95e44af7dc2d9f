"""Writers: versioned tables, report CSV and JSON files, and the report pack.

Tables are never changed in place. Each write goes to a new version folder, and
readers take the highest committed version, so a failed or repeated write leaves
the previous version usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote moments ago (for example an empty dataset it decided to skip)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write finished (a ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                number = int(name[len(VERSION_PREFIX):])
            except ValueError:
                continue
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(number)
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version}"


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Write ``df`` as a new Parquet version of the table at ``table_dir`` and return its path.

    With an explicit ``version`` (for example a stream batch id) a replay rewrites
    the same folder with the same rows, so repeating it changes nothing.
    """
    spark = df.sparkSession
    if version is None:
        existing = committed_versions(spark, table_dir)
        version = (existing[-1] + 1) if existing else 0
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return path


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table_dir, versions[-1]))


def render_for_csv(report: DataFrame) -> DataFrame:
    """Render every column as text: times ``yyyy-MM-dd HH:mm:ss``, days ``yyyy-MM-dd``, doubles to one decimal."""
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType | T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DoubleType | T.FloatType):
            c = F.when(c.isNotNull(), F.format_string("%.1f", c))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return report.select(*cols)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Stands for a quoted empty value while a file is read, to tell it from a null; no report text holds it.
EMPTY_TEXT = "\ue000empty\ue000"


def write_report_csv(report: DataFrame, path: str, bom: bool = True) -> str:
    """Write a report as UTF-8 CSV with a header; with ``bom`` the header starts with U+FEFF."""
    rendered = render_for_csv(report)
    names = rendered.columns
    if bom and names:
        rendered = rendered.toDF(BOM + names[0], *names[1:])
    rendered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read report CSV files back as text columns; the byte-order mark is not part of the first name."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", EMPTY_TEXT)
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )
    return rows.select(*[F.when(F.col(n) == EMPTY_TEXT, "").otherwise(F.col(n)).alias(n) for n in names])


def write_report_json(report: DataFrame, path: str) -> str:
    """Write one JSON object per row with the column names as keys; Unicode is kept as is."""
    report.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return path


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "false").json(path)


def snapshot(new_archive: DataFrame, tombstones: DataFrame, folder: str) -> DataFrame:
    """Save the archive and tombstone sets as new versions; keep the previous archive if the new one shrank.

    Returns one row per dataset with the row count of the version that stands
    afterwards and whether a new version was written.
    """
    spark = new_archive.sparkSession
    archive_dir = f"{folder.rstrip('/')}/archive"
    previous = read_latest(spark, archive_dir)
    before = previous.count() if previous is not None else -1
    staged = write_version(new_archive, f"{folder.rstrip('/')}/_staged_archive")
    new_rows = spark.read.parquet(staged).count()
    replaced = new_rows >= before
    if replaced:
        write_version(spark.read.parquet(staged), archive_dir)
    archive_rows = new_rows if replaced else before
    dead_path = write_version(tombstones.select("id").distinct(), f"{folder.rstrip('/')}/tombstones")
    dead_rows = spark.read.parquet(dead_path).count()
    schema = "dataset string, rows bigint, replaced boolean"
    return spark.createDataFrame([("archive", archive_rows, replaced), ("tombstones", dead_rows, True)], schema)
