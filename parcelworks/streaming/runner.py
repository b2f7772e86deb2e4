"""Running a stream into a catalog table, one bounded run at a time.

Each output has its own checkpoint, so a run picks up exactly where the
previous one stopped: a restart neither loses nor repeats rows, and a run with
no new input appends nothing. Runs use the ``availableNow`` trigger: process
everything that has arrived, in as many micro-batches as needed, then stop.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.model import TableSpec
from parcelworks.sources.tables import TABLE_FORMAT, create_table


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Set a session setting for the duration of the block (``None`` leaves it alone)."""
    if value is None:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: Partition column of tables in which every micro-batch has a partition of its own.
BATCH = "batch_id"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """``rows`` as the partition of ``batch_id``, replacing that of an earlier attempt."""
    columns = rows.sparkSession.table(table).columns
    with session_conf(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).select(*columns).write.insertInto(table, overwrite=True)


#: Folders or files up to which a stream's files are listed without a Spark job.
LISTED_BY_DRIVER = 10_000

#: Partitions up to which a task keeps a file open for each, rather than sorting its rows by partition.
OPEN_PARTITIONS = 10

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None, state_store: str | None = ROCKSDB_PROVIDER) -> Iterator[None]:
    """Start streams with ``n`` state partitions and the given state store.

    Both are fixed in a stream's checkpoint at its first run; later runs keep
    them whatever the session says. The default store is RocksDB with
    changelog checkpointing: state lives off-heap on executor disks and each
    micro-batch uploads only its changes, so dedup state that grows for good
    does not grow the heap or the per-batch checkpoint cost. It does not count
    its rows, since that takes a second lookup for each row stored. ``None``
    keeps the session's settings.

    Streams list their files while they run, so wait for them inside the block:
    the driver, which keeps the list of files anyway, then looks into up to
    ``LISTED_BY_DRIVER`` folders or new files itself. A job with a task for each
    would send back far more than the files' names.
    """
    key = "spark.sql.shuffle.partitions"
    with contextlib.ExitStack() as stack:
        stack.enter_context(session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", str(LISTED_BY_DRIVER)))
        stack.enter_context(session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(max(1, spark.sparkContext.defaultParallelism))))
        stack.enter_context(session_conf(spark, key, None if n is None else str(n)))
        if state_store is not None:
            stack.enter_context(session_conf(spark, "spark.sql.streaming.stateStore.providerClass", state_store))
            rocksdb = "spark.sql.streaming.stateStore.rocksdb"
            stack.enter_context(session_conf(spark, f"{rocksdb}.changelogCheckpointing.enabled", "true"))
            stack.enter_context(session_conf(spark, f"{rocksdb}.trackTotalNumberOfRows", "false"))
        yield


def start_to_table(
    stream: DataFrame, name: str, checkpoint: str, spec: TableSpec | None = None, fmt: str = TABLE_FORMAT
) -> StreamingQuery:
    """Start an ``availableNow`` run appending ``stream`` to table ``name`` exactly once."""
    create_table(stream.sparkSession, name, stream.schema, spec, fmt)
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if spec is not None and spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    with session_conf(stream.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS)):
        return writer.toTable(name)


def start_foreach_batch(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> StreamingQuery:
    """Start an ``availableNow`` run handing each micro-batch to ``handler``."""
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handler)
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every run to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed") from err
