"""Where jobs write, and how.

Jobs never overwrite a path they read.  Each run writes to a fresh folder
under the shared output root, so an earlier version stays readable until the
new one is complete (Spark's commit protocol marks it with ``_SUCCESS``).
The root is the cluster's ``spark.checkpoint.dir``: a shared folder every
executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    A single-machine ``local[...]`` session without one gets a fresh folder
    of its own (set once per session); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs write their tables and checkpoints "
                "under this shared folder"
            )
        root = tempfile.mkdtemp(prefix="snapline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run used: ``<root>/snapline/<name>/<stamp>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/snapline/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet; refuses to replace an existing folder by default."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing is there; any other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as CSV with one header row per part file.

    Quotes are escaped by doubling, a null is an empty field and an empty
    string is written quoted, so a read back tells the two apart.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def append_csv(df: DataFrame, path: str) -> str:
    """Append rows to a CSV table folder; each new part file carries its own header."""
    return write_csv(df, path, mode="append")


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with every column as text."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and return the stored copy.

    Used to cut lineage before a table is read more than once (for example a
    fetch log whose rows feed both outcomes and parsing), and to make later
    stages restart from stored data when an executor is lost.
    """
    path = new_path(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV table (header row, ``as_of_date``, any amount columns)
    and convert it: the date parsed, every other column an amount.

    Cells are read as text and converted explicitly, so a bad cell becomes
    null instead of changing a column's inferred type.  Part files whose
    headers disagree fail the read instead of being matched by position.
    """
    from snapline.functions.parse import amount, iso_date

    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    keys = [c for c in ("feed_id",) if c in raw.columns]
    values = [c for c in raw.columns if c not in ("as_of_date", *keys)]
    return raw.select(
        *[F.col(k).cast("bigint").alias(k) for k in keys],
        iso_date("as_of_date").alias("as_of_date"),
        *[amount(c).alias(c) for c in values],
    )


def read_long_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a long CSV table (as_of_date, category, amount) with typed date and amount."""
    from snapline.functions.parse import amount, iso_date

    raw = spark.read.option("header", True).option("escape", '"').option("enforceSchema", False).csv(path)
    keys = [c for c in ("feed_id",) if c in raw.columns]
    return raw.select(
        *[F.col(k).cast("bigint").alias(k) for k in keys],
        iso_date("as_of_date").alias("as_of_date"),
        "category",
        amount("amount").alias("amount"),
    )


def publish(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet",
            partition_by: tuple[str, ...] = ()) -> str:
    """Write a new version of table ``name`` and only then mark it current.

    The version goes to a fresh folder; after its write has committed, one
    row (version path, time) is appended to ``<root>/snapline/<name>/_versions``.
    Readers of :func:`current` keep seeing the previous version until that
    row exists, so a failed write never replaces a good table.
    """
    path = new_path(spark, name)
    if fmt == "parquet":
        write_parquet(df, path, partition_by)
    elif fmt == "csv":
        write_csv(df, path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    stamp = _dt.datetime.now(_dt.timezone.utc)
    log = spark.createDataFrame([(path, fmt, stamp)], "path string, format string, published_at timestamp")
    log.write.mode("append").parquet(_versions_path(spark, name))
    return path


def _versions_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/snapline/{name}/_versions"


def current_path(spark: SparkSession, name: str) -> str | None:
    """Folder of the latest published version of ``name``; None if never published."""
    log = read_if_written(spark, _versions_path(spark, name))
    if log is None:
        return None
    latest = log.orderBy(F.desc("published_at"), F.desc("path")).select("path").head(1)
    return latest[0].path if latest else None
