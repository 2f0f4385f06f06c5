"""Epoch-partitioned changelog tables used as streaming sinks.

Each micro-batch writes to ``<sink>/epoch=N/attempt=<id>``, a folder no other
write uses.  Only after its job has committed is the attempt named in
``<sink>/_commits``, and readers see named attempts alone, so part files left
by a stopped write are never read.  A replayed micro-batch whose attempt was
named writes nothing again.

Sinks that hold rows of a feed and date are stored by feed part and year below
each attempt.  A micro-batch mostly brings recent weeks, so looking up what is
stored for its keys reads the few folders that can hold them, not the whole sink.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.outputs import read_if_written


FEED_PARTS = 16
#: Partition folders of keyed sinks, and the column that each comes from.
KEY_FOLDERS = {"feed_part": "feed_id", "year": "as_of_date"}


def _with_folders(rows: DataFrame) -> DataFrame:
    """Adds the partition columns whose source column ``rows`` has."""
    values = {"feed_part": F.pmod("feed_id", F.lit(FEED_PARTS)).cast("int"), "year": F.year("as_of_date")}
    return rows.withColumns({f: values[f] for f, source in KEY_FOLDERS.items() if source in rows.columns})


def _store(df: DataFrame, folder: str, by_key: bool, gather: bool = True) -> None:
    """``gather`` brings the rows of a folder together first; else each task would write a small file to every folder."""
    if by_key:
        rows = _with_folders(df)
        rows = rows.hint("rebalance", *KEY_FOLDERS) if gather else rows
        rows.write.mode("errorifexists").partitionBy(*KEY_FOLDERS).parquet(folder)
    else:
        df.write.mode("errorifexists").parquet(folder)


def write_epoch(df: DataFrame, path: str, epoch_id: int, by_key: bool = False, gather: bool = True) -> DataFrame:
    """Write one micro-batch's rows, unless its epoch is complete already; returns them read back.

    ``by_key`` stores rows that have a feed and date by feed part and year.
    Rows made one by one from what another keyed sink read back are in that
    order already and need no ``gather``.
    """
    spark, epoch = df.sparkSession, int(epoch_id)
    root = f"{path.rstrip('/')}/epoch={epoch}"
    named = read_if_written(spark, _commits(path))
    attempt = named.filter(F.col("epoch") == epoch).agg(F.min("attempt")).first()[0] if named is not None else None
    if not attempt:
        attempt = f"t{uuid.uuid4().hex}"  # the letter keeps it from being read as a number
        _store(df, f"{root}/attempt={attempt}", by_key, gather)
        spark.createDataFrame([(epoch, attempt)], "epoch bigint, attempt string").coalesce(1).write.mode("append").parquet(_commits(path))
    return spark.read.schema(df.schema).parquet(f"{root}/attempt={attempt}").select(*df.columns)


def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def latest_compaction(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(through_epoch, base_path) of the latest compaction of a sink, if any."""
    log = read_if_written(spark, f"{path.rstrip('/')}/_compactions")
    if log is None:
        return None
    row = log.orderBy(F.desc("through_epoch"), F.desc("base")).head(1)
    return (row[0].through_epoch, row[0].base) if row else None


def _read_sink(spark: SparkSession, path: str) -> DataFrame | None:
    """All folders of a sink, or None while none of them holds a row."""
    try:
        return read_if_written(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # raised where there are folders but no files
            raise
        return None


def _near(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """The rows in the partition folders that can hold ``keys``, without the partition columns.

    Only the names of folders are collected: at most 16 feed parts times the years.
    """
    if keys is not None and "feed_part" in df.columns:
        wanted = _with_folders(keys)
        folders = [f for f in KEY_FOLDERS if f in wanted.columns]
        found = wanted.select(*folders).distinct().collect()
        for f in folders:
            df = df.filter(F.col(f).isin(sorted({r[f] for r in found if r[f] is not None})))
    return df.drop(*KEY_FOLDERS)


def read_epochs(spark: SparkSession, path: str, before: int | None = None, upto: int | None = None,
                keys: DataFrame | None = None) -> DataFrame | None:
    """The changelog rows with their ``epoch`` (its complete attempt's), optionally
    only epochs before ``before`` or up to ``upto``; None while the sink is empty.

    With ``keys`` (feed_id, and as_of_date where known) a keyed sink is read only
    where it can hold them; other rows may come along and are for the caller to leave out.

    After a compaction through epoch E, the compacted base replaces epochs up
    to E (when the requested range covers E) and later epochs are read as usual.
    """
    df = _read_sink(spark, path)
    if df is None or "epoch" not in df.columns:
        return None
    base = None
    comp = latest_compaction(spark, path)
    limit = before - 1 if before is not None else upto
    if comp is not None and (limit is None or limit >= comp[0]):
        base = _near(spark.read.parquet(comp[1]), keys)
        df = df.filter(F.col("epoch") > comp[0])
    if before is not None:
        df = df.filter(F.col("epoch") < before)
    if upto is not None:
        df = df.filter(F.col("epoch") <= upto)
    named = read_if_written(spark, _commits(path))
    if named is None:
        return None
    chosen = named.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    out = _near(df, keys).join(chosen, ["epoch", "attempt"], "left_semi").drop("attempt")
    return out if base is None else base.unionByName(out.select(*base.columns))


def compact(spark: SparkSession, path: str, through_epoch: int, reduce) -> str:
    """Fold the epochs up to ``through_epoch`` into one base table.

    ``reduce`` maps the changelog rows (with ``epoch``) to the fewest rows that
    resolve to the same view, keeping each kept row's epoch.  The base goes to
    a new folder and only then is logged in ``_compactions``; nothing is
    deleted, and readers skip the compacted epochs from then on.
    """
    rows = read_epochs(spark, path, upto=through_epoch)
    base = f"{path.rstrip('/')}/_base/{int(through_epoch)}-{uuid.uuid4().hex}"
    _store(reduce(rows), base, by_key="feed_part" in _read_sink(spark, path).columns)
    log = spark.createDataFrame([(int(through_epoch), base)], "through_epoch bigint, base string")
    log.write.mode("append").parquet(f"{path.rstrip('/')}/_compactions")
    return base


def latest_per_key(df: DataFrame, keys: list[str], keep_epoch: bool = False) -> DataFrame:
    """For each key, the row from its latest epoch (a partial-aggregating max)."""
    rest = [c for c in df.columns if c not in keys and c != "epoch"]
    g = df.groupBy(*keys).agg(F.max(F.struct("epoch", *rest)).alias("_l"))
    cols = (["epoch"] if keep_epoch else []) + rest
    return g.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])
