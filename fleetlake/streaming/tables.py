"""Append-only tables written per micro-batch.

Each attempt of a batch writes its rows to a folder of its own,
``batch_id=<n>/attempt=<stamp>``, and never touches earlier files.  Readers take,
for every batch, only the newest attempt that Spark committed (``_SUCCESS``), so a
batch replayed after a crash supersedes its earlier attempt instead of adding to
it.  Readers that want one row per key take the row of the latest batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.session import cut_lineage
from fleetlake.streaming.layout import Environment

BATCH = "batch_id"
ATTEMPT = "attempt"
_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "timestamp": T.TimestampType()}


def schema_of(columns: str) -> T.StructType:
    """The schema of ``name type`` pairs with commas between; needs no session."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (c.split() for c in columns.split(","))])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def run_stream(spark: SparkSession, writer: DataStreamWriter, **settings: str) -> None:
    """Process everything that the stream has not processed before, then stop.

    Spark would look up each file of a batch in a task of its own, so the session has
    a setting against that, and the others in ``settings``, until the end.
    """
    settings = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism), **settings}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def one_row(spark: SparkSession, row: Sequence, schema: T.StructType) -> DataFrame:
    """A table of the one ``row``, made in a single task that needs no Python worker."""
    values = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema, strict=True)]
    return spark.range(0, 1, numPartitions=1).select(*values)


def first_number(spark: SparkSession, checkpoint: str, table: str) -> int:
    """The number in ``table`` of the first batch under ``checkpoint``.

    Spark counts batches from 0 again under a new checkpoint.  Such a stream starts
    behind every batch written before, so that it merges with all of them and hides
    none.  Its first number is kept with the checkpoint: a replay after a crash
    gets the numbers of its first attempt.
    """
    fs, p, jvm = _fs(spark, checkpoint)

    def numbers(folder, prefix: str) -> list[int]:
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        return [int(n[len(prefix):]) for n in names if n.startswith(prefix)]

    kept = numbers(p, "first_batch=")
    if kept:
        first = kept[0]
    elif fs.exists(jvm.org.apache.hadoop.fs.Path(p, "offsets")):
        first = 0
    else:
        first = 1 + max(numbers(jvm.org.apache.hadoop.fs.Path(table), f"{BATCH}="), default=-1)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(p, f"first_batch={first}"))
    return first


def numbered_on(spark: SparkSession, checkpoint: str, table: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, with batch numbers that go on after those in ``table``."""
    first = first_number(spark, checkpoint, table)
    return lambda batch, batch_id: write(batch, first + batch_id)


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Give a folder another name in one step; raises if that fails."""
    fs, p, jvm = _fs(spark, path)
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not move {path} to {new}")


def publish_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Adds ``df`` to the table as the folder of batch ``batch_id``, whole or not at all.

    The rows are written aside and renamed into place, so a stream that reads the
    table never meets half a batch.  A batch that is there already, because its
    stream crashed just after writing it, stays as it is.
    """
    fs, p, jvm = _fs(df.sparkSession, path)
    place = jvm.org.apache.hadoop.fs.Path(p, f"{BATCH}={batch_id}")
    if fs.exists(place):
        return
    aside = f"{path}/_aside-{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(aside)
    rename(df.sparkSession, aside, place.toString())


def known_before(spark: SparkSession, path: str, first: int, column: str) -> DataFrame | None:
    """The values of ``column`` in batches before ``first``: what a stream without its old checkpoint can't know."""
    fs, p, jvm = _fs(spark, path)
    folders = [x.getPath() for x in fs.listStatus(p) if x.getPath().getName().startswith(f"{BATCH}=")] if fs.exists(p) else []
    earlier = [x.toString() for x in folders if int(x.getName().split("=")[1]) < first]
    return cut_lineage(spark.read.parquet(*earlier).select(column).distinct()) if earlier else None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of batch ``batch_id``."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")


def committed_attempts(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """Folder of the newest committed attempt of every batch (one listing per batch)."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for b in fs.listStatus(p):
        name = b.getPath().getName()
        if not (b.isDirectory() and name.startswith(f"{BATCH}=")):
            continue
        batch = int(name.split("=", 1)[1])
        if before is not None and batch >= before:
            continue
        attempts = [
            a.getPath()
            for a in fs.listStatus(b.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        ]
        if attempts:
            out[batch] = max(attempts, key=lambda x: x.getName()).toString()
    return out


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of the newest attempt of each batch, with their ``batch_id``;
    only batches before ``before`` if given."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    chosen = committed_attempts(spark, path, before)
    if not chosen:
        return spark.createDataFrame([], full)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType()),
                                                         T.StructField(ATTEMPT, T.StringType())]))
    df = df.option("basePath", path).parquet(*chosen.values())
    return df.drop(ATTEMPT)


def last_batch(spark: SparkSession, path: str) -> int:
    """The greatest batch number in the table, -1 if it has none."""
    fs, p, _ = _fs(spark, path)
    names = [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH}=")), default=-1)


def stream_table(spark: SparkSession, env: Environment, name: str, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's rows as a stream: by name where the environment has its tables in a database, else by path."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if env.database and path == getattr(env, name.split("_")[0]):
        return reader.table(f"{env.database}.{name}")
    return reader.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", BATCH)
