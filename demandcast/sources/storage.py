"""Warehouse storage on plain Parquet: monthly partitions, staged rewrites, CSV and JDBC.

Parquet has no row updates, so a load computes the next state of every month
it touches, stages it to a fresh folder and then overwrites exactly those
month partitions (dynamic partition overwrite).  Only the touched months are
rewritten; a retry recomputes the same next state, so it converges.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "event_month"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging); never a caller's path."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def with_month(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the ``event_month`` partition column (``yyyy-MM`` of ``ts_col`` in UTC)."""
    return df.withColumn(MONTH, F.date_format(F.col(ts_col), "yyyy-MM"))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A written table, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later uses start from files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rewrite_months(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    ts_col: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[str]:
    """Merge ``new_rows`` into the monthly table at ``path``; rewrite only touched months.

    ``merge(existing_rows_of_touched_months, new_rows)`` returns the next
    contents of those months.  The next state is staged first (a table cannot
    be overwritten while it is read), then moved in by dynamic partition
    overwrite.  Returns the touched months.
    """
    new_rows = with_month(new_rows, ts_col)
    # One row per month: bounded by the calendar, not by data volume.
    months = sorted(r[0] for r in new_rows.select(MONTH).distinct().collect() if r[0] is not None)
    if not months:
        return []
    if not path_exists(spark, path):
        merged = merge(new_rows.limit(0), new_rows)
        merged.sortWithinPartitions(ts_col).write.mode("overwrite").partitionBy(MONTH).parquet(path)
        return months
    existing = spark.read.parquet(path).where(F.col(MONTH).isin(months))
    merged = merge(existing.select(*new_rows.columns), new_rows)
    stage = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    merged.sortWithinPartitions(ts_col).write.mode("overwrite").partitionBy(MONTH).parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        MONTH
    ).parquet(path)
    remove_own(spark, stage)
    return months


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A monthly table without its month column; one that never had rows is not stored, and reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])).parquet(path).drop(MONTH)


def _month_digests(table: DataFrame) -> DataFrame:
    """One row per month with a digest of its rows that does not depend on their order."""
    row = F.xxhash64(*sorted(c for c in table.columns if c != MONTH)).cast("decimal(38, 0)")
    return table.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def replace_changed_months(spark: SparkSession, df: DataFrame, path: str, ts_col: str) -> list[str]:
    """Make the monthly table at ``path`` hold ``df`` in the months of ``df``, and return those that were rewritten.

    Months whose rows are the same already keep their files; a new table is moved into place as it was staged.
    """
    stage = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    columns = with_month(df, ts_col).where(F.col(MONTH).isNotNull())
    columns.write.partitionBy(MONTH).parquet(stage)
    staged, new = spark.read.schema(columns.schema).parquet(stage), not path_exists(spark, path)
    changed = staged.select(MONTH).distinct() if new else _month_digests(staged).exceptAll(_month_digests(spark.read.schema(columns.schema).parquet(path)))
    # One row per month: bounded by the calendar, not by data volume.
    months = sorted(r[0] for r in changed.select(MONTH).collect())
    if months and new:
        fs, staged_path = _fs(spark, stage)
        if not fs.rename(staged_path, _fs(spark, path)[1]):
            raise OSError(f"could not move {stage} to {path}")
    elif months:
        staged.where(F.col(MONTH).isin(months)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    remove_own(spark, stage)
    return months


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned table."""
    df.write.mode("append").parquet(path)


def overwrite_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace a table whole, staging first so a table may be rebuilt from itself; a new table is written in place."""
    if not path_exists(spark, path):
        df.write.parquet(path)
        return
    stage = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(path)
    remove_own(spark, stage)


# --- CSV -----------------------------------------------------------------------------

#: CSV options that keep NULL and empty text apart and timestamps exact (UTC, microseconds).
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV (NULL as ``\\N``, empty text quoted)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with a declared schema (no inference)."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(path)


# --- JDBC ----------------------------------------------------------------------------


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 5000,
               properties: dict | None = None) -> None:
    """Write a table through JDBC, task-parallel, ``batch_size`` rows per round trip."""
    w = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table through JDBC, split into ``partitions`` range queries on a numeric column."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        r = (
            r.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def remove_rows_by_month(spark: SparkSession, path: str, ts_col: str, keep) -> list[str]:
    """Rewrite only the months holding rows that fail ``keep`` (a Column), dropping those rows.

    Months left with rows are replaced by dynamic partition overwrite from a
    staged copy.  A month left empty is overwritten through a static
    partition insert of no rows, which clears it, so no stale rows survive.
    Returns the touched months.
    """
    table = spark.read.parquet(path)
    touched = sorted(r[0] for r in table.where(~keep).select(MONTH).distinct().collect())
    if not touched:
        return []
    remaining = table.where(F.col(MONTH).isin(touched) & keep)
    stage = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    remaining.sortWithinPartitions(ts_col).write.mode("overwrite").partitionBy(MONTH).parquet(stage)
    staged = spark.read.parquet(stage) if path_exists(spark, stage) else remaining.limit(0)
    kept_months = {r[0] for r in staged.select(MONTH).distinct().collect()}
    if kept_months:
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    emptied = [m for m in touched if m not in kept_months]
    if emptied:
        name = f"retract_{uuid.uuid4().hex[:12]}"
        cols = [c for c in table.columns if c != MONTH]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{path}'")
        try:
            # An empty frame of the same columns that does not read the table itself.
            schema = T.StructType([f for f in table.schema.fields if f.name != MONTH])
            spark.createDataFrame([], schema).createOrReplaceTempView(f"{name}_empty")
            for m in emptied:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({MONTH}='{m}')")
                spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({MONTH}='{m}') "
                          f"SELECT {', '.join('`' + c + '`' for c in cols)} FROM {name}_empty")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.dropTempView(f"{name}_empty")
    remove_own(spark, stage)
    return touched
