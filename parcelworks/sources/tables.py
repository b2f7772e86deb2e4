"""Catalog tables: where they live, how they are created, refreshed and appended.

A :class:`Lakehouse` is one deployment of the tables: a pipeline namespace
(bronze, silver, gold), a report namespace (history tables) and a root folder
for table data, landing files and stream checkpoints. The root lies under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach; only when that is unset on a local session is a private folder made.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from parcelworks.model import TableSpec

TABLE_FORMAT = "parquet"

#: File and table streams drop files that are older than the newest by more than
#: their ``maxFileAge``. Copies and restores keep old dates, so no file may expire.
UNLIMITED_FILE_AGE = "36500d"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints (``spark.checkpoint.dir``).

    On a local session with no such setting, a fresh private folder is made
    and registered as the checkpoint dir; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="parcelworks-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable ``checkpoint()`` usable: the context checkpoints under the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/_rdd_checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the reliable checkpoint folder, computed once (cached while written).

    Cuts the lineage: later reads come from the checkpoint, so a job may then
    overwrite the tables ``df`` was computed from, and a lost executor
    recomputes nothing from them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


@dataclass(frozen=True)
class Lakehouse:
    """One deployment of the property tables.

    ``max_files_per_trigger`` bounds how many new files one micro-batch of a
    stream takes; a run still processes everything available, in as many
    micro-batches as needed, so a large backlog never becomes one huge batch.
    """

    spark: SparkSession
    root: str
    schema: str
    jobs_schema: str
    catalog: str = "spark_catalog"
    max_files_per_trigger: int = 1000

    @classmethod
    def create(
        cls, spark: SparkSession, name: str | None = None, root: str | None = None, max_files_per_trigger: int = 1000
    ) -> Lakehouse:
        """A fresh deployment with its own namespaces under ``root`` (default: the shared root)."""
        tag = name or f"pw_{uuid.uuid4().hex[:12]}"
        base = f"{(root or shared_root(spark)).rstrip('/')}/{tag}"
        lake = cls(spark, base, f"{tag}_lake", f"{tag}_jobs", max_files_per_trigger=max_files_per_trigger)
        for ns in (lake.schema, lake.jobs_schema):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.catalog}.{ns} LOCATION '{base}/{ns}'")
        return lake

    def table(self, spec: TableSpec | str, jobs: bool = False) -> str:
        """Fully qualified name of a table in the pipeline (or report) namespace."""
        name = spec if isinstance(spec, str) else spec.name
        return f"{self.catalog}.{self.jobs_schema if jobs else self.schema}.{name}"

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of one streaming output."""
        return f"{self.root}/_checkpoints/{name}"

    def stream_reader(self) -> DataStreamReader:
        """A reader for file and table streams: micro-batches of bounded size, no file too old."""
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return reader.option("maxFilesPerTrigger", self.max_files_per_trigger)

    def folder(self, name: str) -> str:
        """A data folder under the deployment root (landing zones and the like)."""
        return f"{self.root}/{name}"


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``name``: ``<namespace folder>/<table>``."""
    parts = name.split(".")
    table = parts[-1]
    namespace = parts[-2] if len(parts) >= 2 else spark.catalog.currentDatabase()
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, spec: TableSpec | None = None, fmt: str = TABLE_FORMAT
) -> None:
    """Create ``name`` if absent, with the spec's partitioning, comment and quality property.

    Tables are external, at their namespace folder: a new driver with an empty
    catalog re-attaches a table to the data already there (partitions
    included) instead of refusing to create it, so scheduled runs continue
    across restarts.
    """
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}"
    if spec is not None and spec.partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(spec.partition_by) + ")"
    location = table_location(spark, name)
    # A folder written by a streaming file sink is read through the sink's log;
    # declaring the table over it would take its schema from that log and drop
    # the declared partitioning, so such a table is declared empty and then
    # pointed at its folder.
    sink_log = path_exists(spark, f"{location}/_spark_metadata")
    ddl += f" LOCATION '{location}.attach-{uuid.uuid4().hex[:8]}'" if sink_log else f" LOCATION '{location}'"
    if spec is not None and spec.comment:
        ddl += " COMMENT '" + spec.comment.replace("'", "\\'") + "'"
    if spec is not None and spec.quality:
        ddl += f" TBLPROPERTIES ('quality' = '{spec.quality}')"
    spark.sql(ddl)
    if sink_log:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    elif spec is not None and spec.partition_by and path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def refresh_table(df: DataFrame, name: str, spec: TableSpec | None = None) -> None:
    """Replace the rows of ``name`` with ``df``, keeping the table's comment and properties."""
    spark = df.sparkSession
    create_table(spark, name, df.schema, spec)
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name, overwrite=True)


def append_table(df: DataFrame, name: str, fmt: str = TABLE_FORMAT) -> None:
    """Append ``df`` to ``name``, creating the table on first use."""
    spark = df.sparkSession
    create_table(spark, name, df.schema, fmt=fmt)
    df.select(*spark.table(name).columns).write.insertInto(name)


def table_layer_properties(spark: SparkSession, names: list[str]) -> DataFrame:
    """Comment and ``quality`` property of each named table.

    Reads catalog metadata only (one row per table), never table data.
    """
    rows = []
    for name in names:
        meta = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        info = {r["col_name"]: r["data_type"] for r in meta}
        props = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        quality = next((r["value"] for r in props if r["key"] == "quality"), None)
        rows.append((name.split(".")[-1], info.get("Comment"), quality))
    return spark.createDataFrame(rows, "table_name string, comment string, quality string")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
