"""A SparkSession configured the way the jobs expect.

Adaptive query execution re-plans at run time: it coalesces small shuffle
partitions, splits skewed join partitions and broadcasts a join side only
after measuring it below the broadcast threshold.  Session time is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per feed or fetch period) grows with the data;
    # RocksDB keeps it on local disk with bounded memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "snapline", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    ``checkpoint_dir`` is the shared folder where jobs write their tables; it
    is only applied when the cluster does not already name one.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED, **(extra or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str | None:
    """Use the session's ``spark.checkpoint.dir``; set ``fallback`` only when it is unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and fallback:
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    if current:
        spark.sparkContext.setCheckpointDir(current)
    return current
