"""Session settings shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tickflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Times are compared and bucketed in UTC, and adaptive execution is on so
    shuffle partitions coalesce and skewed joins split at run time.  Stream
    state lives in RocksDB on executor disks (checkpointed to the shared
    folder), so large de-duplication and tick state does not sit in the heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def s3a_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True, ssl: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible object store reached through S3A.

    Pass the result to :func:`build_session`.  Credentials come from the
    caller (a secret store, the environment); this library never logs them.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def ensure_utc(spark: SparkSession) -> None:
    """Bucket and parse times in UTC: naive tick text means UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs keep stream checkpoints and intermediate tables there so that any
    executor, and a restarted driver, can read them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts a long lineage before it is read several times (model fitting runs
    many passes); the copy survives the loss of any executor.
    """
    spark = df.sparkSession
    try:
        has_dir = spark.sparkContext.getCheckpointDir() is not None
    except Exception:
        has_dir = True
    if not has_dir:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tickflow/rdd-checkpoints")
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tickflow/{name}-{uuid.uuid4().hex}"
