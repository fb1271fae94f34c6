"""Catalog and JDBC table writers for the published review table.

A catalog table's data lives in version folders under a caller-given root on
shared storage. A whole-table replace writes a new version folder and then
points the table at it, so readers see the old or the new content, never a
mix, and a failed write leaves the table as it was. Per-app refreshes of the
partitioned table use dynamic partition overwrite, which rewrites only the
partitions of the apps being replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.sinks.snapshots import app_partition

# Partition column of the partitioned review table, made from app_id. The record
# keeps app_id itself, so empty ids and leading zeros come back exactly.
APP_PARTITION_COLUMN = "app_part"


def quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _split(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"table name must be namespace.table, got {name!r}")
    namespace, table = name.rsplit(".", 1)
    return namespace, table


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """CREATE NAMESPACE IF NOT EXISTS, located under the given root."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} "
              f"LOCATION {_quote_path(root.rstrip('/') + '/' + namespace + '.db')}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _drop_other_definition(df: DataFrame, name: str, partition_by: tuple[str, ...]) -> None:
    """Make way for `df` if table `name` has another format, schema or partitioning.

    A table that owns its files is renamed instead, as dropping it would delete them.
    """
    spark = df.sparkSession
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)}").collect()}
    partitions = tuple(c.name for c in spark.catalog.listColumns(name) if c.isPartition)
    kinds = {f.name: f.dataType.simpleString() for f in spark.table(name).schema}
    if (about.get("Provider", "").lower() == "parquet" and partitions == tuple(partition_by)
            and kinds == {f.name: f.dataType.simpleString() for f in df.schema}):
        return
    if about.get("Type") == "EXTERNAL":
        spark.sql(f"DROP TABLE {quote_identifier(name)}")
    else:
        spark.sql(f"ALTER TABLE {quote_identifier(name)} RENAME TO {quote_identifier(f'{name}_{uuid.uuid4().hex}')}")


def replace_table(df: DataFrame, name: str, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Replace table `name` whole with `df`; creates its namespace if missing.

    A table of another format, schema or partitioning is defined anew.
    Returns the version folder now holding the table.
    """
    spark = df.sparkSession
    namespace, table = _split(name)
    ensure_namespace(spark, namespace, root)
    location = f"{root.rstrip('/')}/{namespace}.db/{table}/v-{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    if table_exists(spark, name):
        _drop_other_definition(df, name, partition_by)
    if table_exists(spark, name):
        # One metadata change: readers see the old version or the new one.
        spark.sql(f"ALTER TABLE {quote_identifier(name)} SET LOCATION {_quote_path(location)}")
        spark.catalog.refreshTable(name)
        return location
    ordered = [c for c in df.columns if c not in partition_by] + list(partition_by)
    schema = StructType([df.schema[c] for c in ordered])
    partitioned = (f" PARTITIONED BY ({', '.join(quote_identifier(c) for c in partition_by)})"
                   if partition_by else "")
    # Partitions are found by listing the table folder rather than registered in
    # the catalog, so moving the table to a new version folder needs no partition
    # bookkeeping; the declared schema keeps partition values as strings.
    key = "spark.sql.hive.manageFilesourcePartitions"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        spark.sql(f"CREATE TABLE {quote_identifier(name)} ({_columns_ddl(schema)}) USING parquet"
                  f"{partitioned} LOCATION {_quote_path(location)}")
    finally:
        spark.conf.set(key, previous)
    return location


def overwrite_table(df: DataFrame, name: str, root: str) -> str:
    """Publish the serving table: namespace created if needed, content replaced whole."""
    return replace_table(df, name, root)


def with_app_partition(reviews: DataFrame) -> DataFrame:
    """Unified rows plus the partition copy of app_id, in table column order."""
    return reviews.select(*schemas.UNIFIED_COLUMNS,
                          app_partition(F.col("app_id")).alias(APP_PARTITION_COLUMN))


def publish_partitioned_reviews(reviews: DataFrame, name: str, root: str) -> str:
    """Write unified reviews as a Parquet table partitioned by store and app."""
    return replace_table(with_app_partition(reviews), name, root,
                         partition_by=("store", APP_PARTITION_COLUMN))


def read_reviews_table(spark: SparkSession, name: str) -> DataFrame:
    """The unified review columns of a published table."""
    return spark.table(name).select(*schemas.UNIFIED_COLUMNS)


def read_app_reviews(spark: SparkSession, name: str, store: str, app_id: str) -> DataFrame:
    """Rows of one app from the partitioned table; reads only that app's partition."""
    t = spark.table(name)
    return (t.where((F.col("store") == store) & (F.col(APP_PARTITION_COLUMN) == app_partition(F.lit(app_id)))
                    & (F.col("app_id") == app_id))
            .select(*schemas.UNIFIED_COLUMNS))


def replace_partitions(rows: DataFrame, name: str, by: tuple[str, ...]) -> None:
    """Replace the partitions (columns `by`) of table `name` that `rows` holds.

    Each partition is staged and swapped in at commit, others are not touched, and
    running it again with the same rows gives the same table.
    """
    spark = rows.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    # insertInto takes the overwrite mode from the session, not from writer options.
    spark.conf.set(key, "dynamic")
    try:
        rows.hint("rebalance", *by).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(name)


def replace_apps(new_rows: DataFrame, name: str) -> None:
    """Replace, per (store, app), the partitions of the apps present in `new_rows`."""
    replace_partitions(with_app_partition(new_rows), name, ("store", APP_PARTITION_COLUMN))


def delete_rows(keys: DataFrame, name: str, root: str) -> bool:
    """Remove every row of table `name` that equals a row of `keys` in its columns.

    NULL equals nothing. Does nothing and returns False when the table does not exist.
    The kept rows are written to a new version folder before the table is switched
    to it, because a table cannot be overwritten while it is being read.
    """
    spark = keys.sparkSession
    if not table_exists(spark, name):
        return False
    kept = spark.table(name).join(keys.distinct(), keys.columns, "left_anti").select(*spark.table(name).columns)
    partitions = tuple(c.name for c in spark.catalog.listColumns(name) if c.isPartition)
    replace_table(kept, name, root, partition_by=partitions)
    return True


def delete_apps(spark: SparkSession, name: str, app_ids: DataFrame, root: str) -> bool:
    """Remove every row whose app_id is in `app_ids` (column app_id), in any store.

    Rows with NULL app_id survive. Returns False when the table does not exist.
    """
    return delete_rows(app_ids.select(F.col("app_id").cast("string").alias("app_id")), name, root)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               num_partitions: int | None = None, batch_size: int | None = None,
               truncate: bool = True) -> None:
    """Overwrite a JDBC table (the serving database of a reporting tool).

    `truncate` keeps the existing table definition and empties it instead of
    dropping it; `num_partitions` caps concurrent connections. The target
    schema (namespace) must exist in the database.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if batch_size:
        writer = writer.option("batchsize", str(batch_size))
    writer.option("truncate", "true" if truncate else "false").save()
