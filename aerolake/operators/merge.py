"""Table writes on Parquet: upsert, insert-if-absent, replace, column changes.

Parquet tables have no MERGE, so an upsert reads only the partitions the batch
touches, merges them with the batch in one full outer join on the key, cuts the
lineage with a reliable checkpoint (in the cluster's shared checkpoint folder)
and rewrites just those partitions with dynamic partition overwrite.  Surrogate
ids are hashes of the natural key, so they are stable across reruns and need no
counter, sequence or global window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.settings import shared_dir


def surrogate_key(*cols: str) -> Column:
    """Deterministic 64-bit id of a natural key."""
    return F.xxhash64(*[F.col(c) for c in cols])


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a table and reads it back, so that plans over it start from a plain scan."""
    write_table(df, path)
    return read_table(df.sparkSession, path)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Drop-and-reload of a table whose new content does not read the table itself."""
    write_table(df, path, "overwrite", partition_by)


def fail_on_repeated_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Passes rows through, raising an error when a key occurs twice in the batch.

    The check is a filter predicate, so the optimizer cannot prune it away.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.concat(F.lit("key repeated in batch: "),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    return (rows.withColumn("_n", n)
            .filter(F.when(F.col("_n") == 1, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
            .drop("_n"))


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder so the source table may be overwritten."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Creates the table empty if it doesn't exist, so that later steps read it with its declared schema."""
    if not table_exists(spark, path):
        write_table(empty_table(spark, schema), path, "overwrite", partition_by)


def in_partitions(rows: DataFrame, partition_by: list[str] | None) -> Column:
    """A condition on the partition columns, as literals, that holds for the partitions of ``rows``.

    Partitions are spans of time, so their list stays short; literals let a scan skip all other folders.
    """
    if not partition_by:
        return F.lit(True)
    condition = F.lit(False)
    for values in rows.select(*partition_by).distinct().collect():
        same = F.lit(True)
        for name, value in zip(partition_by, values):
            same = same & F.col(name).eqNullSafe(F.lit(value))
        condition = condition | same
    return condition


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
           preserve: list[str] | None = None, partition_by: list[str] | None = None,
           touched: DataFrame | None = None, check: Callable[[DataFrame], None] | None = None) -> None:
    """ON CONFLICT DO UPDATE: new keys inserted, existing keys overwritten except ``preserve`` columns.

    Only the partitions the batch touches are read and rewritten.  ``touched`` may name them where that
    is cheaper than asking the batch.  ``check`` sees the batch's rows before anything is written and
    raises to refuse them; without it, a key repeated in the batch raises an error.
    """
    preserve = preserve or []
    if check is None:
        batch = fail_on_repeated_keys(batch, keys)
    ensure_table(spark, path, batch.schema, partition_by)
    existing = read_table(spark, path, batch.schema).select(*batch.columns).filter(
        in_partitions(batch if touched is None else touched, partition_by))
    old = existing.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in batch.columns if c not in keys],
                          F.lit(True).alias("_old"))
    new = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in batch.columns if c not in keys],
                       F.lit(True).alias("_new"))
    merged = old.join(new, keys, "full_outer")
    has_new = F.col("_new").isNotNull()
    has_old = F.col("_old").isNotNull()
    cols = []
    for c in batch.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in preserve:
            cols.append(F.when(has_old, F.col(f"_old_{c}")).otherwise(F.col(f"_new_{c}")).alias(c))
        else:
            cols.append(F.when(has_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
    result = lineage_cut(merged.select(*cols, has_new.alias("_new")))
    if check is not None:
        check(result.filter("_new").drop("_new"))
    if partition_by:
        overwrite_partitions(spark, result.drop("_new"), path, partition_by)
    else:
        write_table(result.drop("_new"), path, "overwrite")


def insert_if_absent(spark: SparkSession, path: str, batch: DataFrame, keys: list[str]) -> None:
    """ON CONFLICT DO NOTHING: appends batch rows whose key is not in the table yet."""
    rows = batch.dropDuplicates(keys)
    if table_exists(spark, path):
        existing = read_table(spark, path, batch.schema).select(*keys)
        rows = rows.join(existing, keys, "left_anti")
    write_table(rows, path, "append")


def add_column_with_default(spark: SparkSession, path: str, name: str, value: Column,
                            comment: str, partition_by: list[str] | None = None) -> bool:
    """Adds ``name`` with ``value`` to every row of a table that lacks it, with a column comment.

    Returns True when the table was rewritten; a table that already has the column
    is left as it is, so existing values are never overwritten.
    """
    current = read_table(spark, path)
    if name in current.columns:
        return False
    rewritten = current.withColumn(name, value).withMetadata(name, {"comment": comment})
    write_table(lineage_cut(rewritten), path, "overwrite", [c for c in partition_by or [] if c in current.columns])
    return True


def drop_columns(spark: SparkSession, path: str, names: list[str], partition_by: list[str] | None = None) -> list[str]:
    """Removes the listed columns a table still has; returns the removed names."""
    current = read_table(spark, path)
    present = [n for n in names if n in current.columns]
    if present:
        rest = current.drop(*present)
        write_table(lineage_cut(rest), path, "overwrite", [c for c in partition_by or [] if c in rest.columns])
    return present


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrites only the partitions present in ``df`` (rerunning the same write is a no-op).

    The mode is an option of this write, so it holds in whatever session ``df`` belongs to.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def with_keys_replaced(existing: DataFrame, rows: DataFrame, touched: DataFrame, keys: list[str], preserve: list[str]) -> DataFrame:
    """``existing`` without the keys in ``touched``, plus ``rows`` with their stored ``preserve`` values.

    Both joins are merge joins: stored keys compress so well that Spark, judging by file size, would
    broadcast millions of them.
    """
    kept = existing.join(touched.select(*keys).hint("merge"), keys, "left_anti")
    if preserve:
        old = existing.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in preserve])
        rows = rows.join(old.hint("merge"), keys, "left").select(
            *[F.coalesce(F.col(f"_old_{c}"), F.col(c)).alias(c) if c in preserve else F.col(c)
              for c in rows.columns])
    return kept.unionByName(rows)


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, touched: DataFrame, keys: list[str],
                 partition_by: list[str], preserve: list[str] | None = None) -> None:
    """Makes the table hold exactly ``rows`` for every key in ``touched``.

    Touched keys absent from ``rows`` are deleted; other keys of the touched
    partitions are kept; ``preserve`` columns keep their stored value for keys that
    already existed.  Only the touched partitions are read and rewritten.
    """
    ensure_table(spark, path, rows.schema, partition_by)
    existing = read_table(spark, path, rows.schema).select(*rows.columns).filter(in_partitions(touched, partition_by))
    result = lineage_cut(with_keys_replaced(existing, rows, touched, keys, preserve or []))
    overwrite_partitions(spark, result, path, partition_by)
