"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by the
session's checkpoint directory, so that every executor can read what another one
wrote. On a cluster that setting must be given; only a local session may fall back
to a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "replyscope", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All times are UTC: parsing, rendering and calendar days use the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="replyscope-ckpt-"))
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder in compressed columns and return the written rows.

    Rows with texts take a fraction of what their checkpoint takes, and later reads skip columns.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Target size of one bucket file of a work table.
BUCKET_BYTES = 256 * 1024 * 1024


def bucket_count(df: DataFrame, target_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for ``df``: its estimated size over ``target_bytes``, at least the shuffle partition count.

    The estimate is the optimizer's (file sizes of the scanned tables carried
    through the plan), so no job runs to compute it.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    return min(most, max(floor, -(-size // target_bytes)))


def bucketed(df: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` in the shared folder and return it.

    Unlike a checkpoint, a bucketed table keeps its hash layout when read back
    under adaptive execution, so later joins on ``key`` shuffle only the other side.
    The bucket count grows with the data (see ``bucket_count``), so buckets stay
    a few hundred megabytes however large the table is.
    """
    spark = df.sparkSession
    n = buckets or bucket_count(df)
    path = new_work_dir(spark, f"bucketed-{key}")
    name = "replyscope_" + path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    (
        df.repartition(n, key)
        .write.bucketBy(n, key)
        .option("path", path)
        .mode("error")
        .saveAsTable(name)
    )
    return spark.table(name)
