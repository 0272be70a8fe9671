"""Stored tables: versioned catalog tables and partition-replaced state tables.

Plain Parquet overwrites are not atomic and cannot read the path they write.
Two patterns avoid both problems without a table format:

* **Versioned catalog tables** (``publish_tables``): each write goes to a new
  version folder; only after every new version is complete are the tables
  re-pointed with ``ALTER TABLE ... SET LOCATION``. A failed run leaves the
  previous versions published. ``TableVersions`` can remove the versions that its own
  run has replaced.
* **Partition-replaced state** (``replace_partitions``): a table partitioned by a
  bucket or month column whose changed partitions are rebuilt from a
  checkpointed DataFrame and written with dynamic partition overwrite, so only
  touched partitions are rewritten and the write never reads its own output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mrrlens.session import checkpoint_root


def version_folder(base: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def columns_of(schema) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema.fields]


def stored_schema(schema: StructType, partition_col: str | None) -> StructType:
    """The columns as a stored table has them: the one it is partitioned by comes last."""
    return StructType(sorted(schema.fields, key=lambda f: f.name == partition_col))


def create_table(spark: SparkSession, table: str, location: str, schema: StructType,
                 partition_col: str | None) -> None:
    """Declare a table over the files at ``location``.

    Partitions are found from the folders rather than listed in the catalog, so a
    table can be re-pointed in one step.
    """
    if partition_col is None:
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
        return
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        columns = ", ".join(f"`{name}` {kind}" for name, kind in columns_of(schema))
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
                  f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}'")
    finally:
        spark.conf.set(setting, before)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def point_table(spark: SparkSession, table: str, location: str, schema: StructType,
                partition_col: str | None = None) -> None:
    """Create ``table`` at ``location`` or re-point an existing one there.

    A table whose columns or partitioning have changed is declared anew; its files stay,
    as they do not belong to the catalog.
    """
    schema = stored_schema(schema, partition_col)
    if table_exists(spark, table):
        if (columns_of(spark.table(table).schema) == columns_of(schema)
                and partition_columns(spark, table) == ([partition_col] if partition_col else [])):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    create_table(spark, table, location, schema, partition_col)


class TableVersions:
    """Publishes table versions and remembers those it wrote, so that it can remove them once replaced.

    Only folders that this object itself wrote are ever removed: versions of earlier runs and
    anything else under ``root`` stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.written: list[tuple[str, str]] = []

    def publish(self, frames: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
                partition_cols: dict[str, str] | None = None) -> None:
        """Write every frame as a new version, then switch all tables to the new versions.

        Instead of a frame, a function can be given: it gets the new versions of the tables before it.
        ``partition_cols`` names the column that a table is partitioned by, if any; ``by_partition``
        keeps the number of its files low.
        """
        partition_cols = partition_cols or {}
        written, stored = {}, {}
        for table, frame in frames.items():
            df = frame(stored) if callable(frame) else frame
            layer, name = table.split(".")
            written[table] = version_folder(f"{self.root}/{layer}/{name}")
            self.written.append((table, written[table]))
            column = partition_cols.get(table)
            writer = df.write.partitionBy(column) if column else df.write
            # Sorted ids take far less room than with the default codec.
            writer.mode("errorifexists").option("compression", "zstd").parquet(written[table])
            stored[table] = self.spark.read.schema(df.schema).parquet(written[table])
        for table, location in written.items():
            point_table(self.spark, table, location, stored[table].schema, partition_cols.get(table))

    def location(self, table: str) -> str | None:
        """Folder of the version that ``table`` points to now."""
        if not table_exists(self.spark, table):
            return None
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()
        return found.data_type.rstrip("/")

    def remove_replaced(self) -> None:
        """Remove the versions written here that their table no longer points to.

        DataFrames that still read a replaced version fail afterwards. A removal that was cut short
        is completed by the next call.
        """
        current = {table: self.location(table) for table, _ in self.written}
        sc = self.spark.sparkContext
        kept = []
        for table, folder in self.written:
            # A version's own name is unique, whatever scheme the catalog puts before the path.
            if current[table] and current[table].rsplit("/", 1)[-1] == folder.rsplit("/", 1)[-1]:
                kept.append((table, folder))
                continue
            path = sc._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
        self.written = kept


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> None:
    """Write every frame as a new version, then switch all tables to the new versions."""
    TableVersions(spark, root).publish(frames)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder.

    The folder is the shared one named by ``spark.checkpoint.dir``; reliable
    checkpoints survive the loss of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def by_partition(df: DataFrame, partition_cols) -> DataFrame:
    """Bring the rows of a partition together, so that tasks do not each write a file for it.

    Adaptive execution splits large partitions again, so none is left to one task.
    """
    return df.hint("rebalance", *map(F.col, partition_cols))


def replace_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Overwrite exactly the partitions present in ``df`` under ``path``."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (by_partition(df, cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols)
     .parquet(path))
