"""Bronze: ingest newly landed JSON-lines files into the raw ping table.

Every non-blank line becomes one row (nothing is filtered; a line that is not one
JSON object gives a row of NULL ping fields), stamped with the micro-batch's
processing time and the file it came from.  Each micro-batch becomes a folder of
the table, whole or not at all, and no file is ever ingested twice, even if the
stream has lost its checkpoint.  The landing schema is tracked in a
small JSON document kept apart from the stream checkpoint and widened whenever
files bring new fields; extra fields reach Bronze only when asked for.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from fleetlake.sources.landing import OBJECT, PING_FIELDS, fields_to_schema, landed_ping, line_info
from fleetlake.streaming.layout import Environment
from fleetlake.streaming.tables import first_number, known_before, publish_batch, run_stream

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)

# Strict JSON: no single-quoted strings; NaN and infinities are numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
LANDING_GLOB = "*.json"


# --- tracked landing schema -------------------------------------------------

def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _documents(spark: SparkSession, schema_dir: str) -> list:
    fs, p, _ = _hadoop(spark, schema_dir)
    if not fs.exists(p):
        return []
    names = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().endswith(".json")]
    return sorted(names, key=lambda x: x.getName())


def load_tracked(spark: SparkSession, schema_dir: str) -> dict:
    """The newest tracked landing schema document, empty when none was saved yet."""
    docs = _documents(spark, schema_dir)
    if not docs:
        return {"fields": {}}
    fs, _, jvm = _hadoop(spark, schema_dir)
    stream = fs.open(docs[-1])
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "\n".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return json.loads(text)


def save_tracked(spark: SparkSession, schema_dir: str, doc: dict) -> None:
    """Save the document as the next numbered version (earlier ones stay)."""
    docs = _documents(spark, schema_dir)
    nxt = int(docs[-1].getName().split(".")[0]) + 1 if docs else 0
    fs, _, jvm = _hadoop(spark, schema_dir)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{schema_dir}/{nxt:010d}.json"), False)
    try:
        out.write(bytearray(json.dumps(doc, indent=1, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


#: Files are read however old they are: copies keep their dates, and devices
#: upload late.  Spark would pass over those a week older than the newest.
ANY_AGE = "36500d"


#: What one micro-batch reads at most, unless told a number of files.  Devices land many small
#: files, so a limit in files would make more batches than the amount of data calls for.
BATCH_BYTES = 256 << 20

#: A landed file up to this size is read as a whole; a larger one is split among tasks.
WHOLE_FILE_BYTES = 16 << 20

#: The columns that Spark gives to files read as bytes.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _landed(spark: SparkSession, kind: str, max_files_per_trigger: int | None) -> DataStreamReader:
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.format(kind).options(
        recursiveFileLookup="true", pathGlobFilter=LANDING_GLOB, maxFileAge=ANY_AGE, **limit,
    )


def landed_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of whole landed files (``value``), each read once.

    They are read as bytes: Spark's text reader copies its settings for every file,
    which takes longer than reading a small one.
    """
    files = _landed(spark, "binaryFile", max_files_per_trigger).schema(FILE_SCHEMA).load(landing_dir)
    return files.select(F.col("content").cast("string").alias("value"), F.col("_metadata.file_path").alias("file_path"))


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of landed files, each read once.

    Files are read as bytes, like ``landed_files``.  One of over ``WHOLE_FILE_BYTES``
    gives a single row with no ``line``; ``large_file_lines`` reads it.
    """
    files = _landed(spark, "binaryFile", max_files_per_trigger).schema(FILE_SCHEMA).load(landing_dir)
    file = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("file_modified_at")]
    # The size is known from the listing, so a file is opened only where it is read.
    size = F.col("_metadata.file_size")
    # A byte order mark stands apart like a blank line.
    line = F.explode(F.split(F.col("content").cast("string"), "^\ufeff|\r\n?|\n")).alias("line")
    small = files.filter(size <= WHOLE_FILE_BYTES).select(line, *file)
    return small.unionByName(files.filter(size > WHOLE_FILE_BYTES).select(F.lit(None).cast("string").alias("line"), *file))


def large_file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of the landed files at ``paths`` (as in ``file_path``), which several tasks may share."""
    names = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(path)) for path in paths]
    return spark.read.text(names).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def process_landed(lines: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give every landed file not processed before to ``write``, then stop.

    Spark would read only a few small files in one task, so it is told that they open fast.
    """
    stream = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    run_stream(lines.sparkSession, stream, **{"spark.sql.files.openCostInBytes": str(256 << 10)})


def field_summary(lines: DataFrame) -> DataFrame:
    """One row per field path in the object lines (``landed``): kinds, stored types, first file."""
    f = lines.select("source_file", "file_modified_at", F.explode("landed.fields").alias("f"))
    return f.groupBy(F.col("f.field").alias("field")).agg(
        F.collect_set("f.kind").alias("kinds"),
        F.collect_set("f.spark_type").alias("types"),
        F.min(F.struct("file_modified_at", "source_file")).alias("first"),
    )


def widen_tracked(spark: SparkSession, schema_path: str, lines: DataFrame) -> None:
    """Add the new fields and kinds of ``lines`` to the tracked schema, and save it if it changed.

    Only the per-field summary (one row per field path) reaches the driver.
    """
    doc = load_tracked(spark, schema_path)
    before = json.dumps(doc, sort_keys=True)
    for row in field_summary(lines).collect():
        known = doc["fields"].setdefault(row.field, {"kinds": [], "types": [], "first_file": None, "first_seen": None})
        known["kinds"] = sorted(set(known["kinds"]) | {k for k in row.kinds if k})
        known["types"] = sorted(set(known["types"]) | {t for t in row.types if t})
        seen = row.first.file_modified_at.replace(tzinfo=dt.timezone.utc).isoformat()
        if known["first_seen"] is None or (seen, row.first.source_file) < (known["first_seen"], known["first_file"]):
            known["first_seen"], known["first_file"] = seen, row.first.source_file
    if json.dumps(doc, sort_keys=True) != before:
        save_tracked(spark, schema_path, doc)


def tracked_schema(doc: dict, exclude: tuple[str, ...] = ()) -> T.StructType:
    """Spark schema of the tracked fields, nested objects as structs."""
    pairs = []
    for path, info in doc["fields"].items():
        if path.split(".")[0] in exclude:
            continue
        types = info["types"] or ["string"]
        for t in types:
            pairs.append((path, t))
    return fields_to_schema(pairs)


def extra_fields(doc: dict, exclude: tuple[str, ...] = ()) -> T.StructType:
    """Tracked top-level fields beyond the four ping fields."""
    full = tracked_schema(doc, exclude)
    return T.StructType([f for f in full.fields if f.name not in PING_FIELDS.names])


# --- the stream -------------------------------------------------------------

def landed_rows(lines: DataFrame) -> DataFrame:
    """Non-blank landing lines with what they hold (``landed``), and the rows of files not read yet."""
    kept = F.col("line").isNull() | ~F.col("line").rlike(r"^\s*$")
    return lines.filter(kept).withColumn("landed", landed_ping(F.col("line")))


def bronze_rows(landed: DataFrame, stamp: Column, carry_extra: bool = False, exclude_fields: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of read landing lines, with ``stamp`` as arrival time.

    With ``carry_extra``, ``fields`` holds all other fields as sent, by name: a field
    may change its type from file to file without making earlier rows unreadable.
    """
    ping = [F.col(f"landed.{c}").alias(c) for c in PING_FIELDS.names]
    cols = [*ping, stamp.alias("ingestion_ts"), F.col("source_file")]
    if carry_extra:
        sent = F.from_json(F.when(F.col("landed.status") == F.lit(OBJECT), F.col("line")), T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS)
        left_out = [*PING_FIELDS.names, *exclude_fields]
        cols.append(F.map_filter(sent, lambda name, _: ~name.isin(left_out)).alias("fields"))
    return landed.select(*cols)


def run_bronze(spark: SparkSession, env: Environment, carry_extra: bool = False,
               exclude_fields: tuple[str, ...] = (), max_files_per_trigger: int | None = None,
               on_written: Callable[[int], None] | None = None) -> dict:
    """Ingest every landed file not ingested before, then stop.

    Returns the tracked schema document.  With ``carry_extra`` the fields beyond
    the ping fields (minus ``exclude_fields``) are stored too.

    A run under a new checkpoint meets all landed files again and leaves out
    those whose lines Bronze holds.  Only such a stream has to look them up: a
    checkpoint that has seen every batch never brings a file twice.
    ``on_written`` is called after a batch's writes and before its progress is
    committed.
    """
    first = first_number(spark, env.checkpoint("bronze"), env.bronze)
    held = known_before(spark, env.bronze, first, "source_file")

    def ingest(lines: DataFrame, batch_id: int) -> None:
        if held is not None:
            lines = lines.join(held, "source_file", "left_anti")
        read = landed_rows(lines).persist()
        large = [row.source_file for row in read.filter(F.col("line").isNull()).select("source_file").collect()]
        landed = read.filter(F.col("line").isNotNull())
        if large:
            rest = large_file_lines(lines.sparkSession, large).withColumnRenamed("file_path", "source_file")
            landed = landed.unionByName(landed_rows(rest))
        try:
            widen_tracked(spark, env.tracked_schema, landed)
            stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
            publish_batch(bronze_rows(landed, stamp, carry_extra, exclude_fields), env.bronze, first + batch_id)
        finally:
            read.unpersist()
        if on_written is not None:
            on_written(first + batch_id)

    lines = landed_lines(spark, env.landing, max_files_per_trigger).withColumnRenamed("file_path", "source_file")
    process_landed(lines, ingest, env.checkpoint("bronze"))
    return load_tracked(spark, env.tracked_schema)


def read_bronze(spark: SparkSession, env: Environment, exclude_fields: tuple[str, ...] = ()) -> DataFrame:
    """The Bronze table, with a column for each tracked field if it carries them.

    A column has the narrowest type that holds all values seen so far; rows
    without the field read NULL in it.
    """
    rows = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(env.bronze)
    if "fields" not in rows.columns:
        return rows

    def typed(field: T.StructField) -> Column:
        sent = F.element_at("fields", F.lit(field.name))
        if not isinstance(field.dataType, T.StringType):
            holder = T.StructType([T.StructField("value", field.dataType)])
            sent = F.from_json(F.concat(F.lit('{"value":'), sent, F.lit("}")), holder, JSON_OPTIONS)["value"]
        return sent.alias(field.name)

    extra = extra_fields(load_tracked(spark, env.tracked_schema), exclude_fields)
    return rows.select(*BRONZE_COLUMNS, *[typed(f) for f in extra.fields])


# --- malformed-line quarantine ----------------------------------------------

QUARANTINE_COLUMNS = ("file_path", "line_no", "reason", "line")


def numbered_lines(files: DataFrame) -> DataFrame:
    """Lines of whole landed files (``value``, ``file_path``) with 1-based numbers.

    The piece after a file's final newline is not a line.
    """
    pieces = files.select("file_path", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
                          F.size(F.split(F.col("value"), "\n", -1)).alias("_n"))
    last_empty = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == F.lit(""))
    return pieces.filter(~last_empty).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )


def malformed_rows(lines: DataFrame) -> DataFrame:
    info = lines.withColumn("_status", line_info(F.col("line")).getField("status"))
    return info.filter(F.col("_status") != F.lit(OBJECT)).select(
        "file_path", "line_no", F.col("_status").alias("reason"), "line"
    )


def run_landing_quarantine(spark: SparkSession, env: Environment, table: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Append the landed lines that are not one JSON object (blank, not_json,
    not_object) with file, line number and text; runs beside Bronze, which
    ingests every other line.  A new checkpoint adds nothing that is there."""
    checkpoint = env.checkpoint("landing_quarantine")
    first = first_number(spark, checkpoint, table)
    held = known_before(spark, table, first, "file_path")

    def append(files: DataFrame, batch_id: int) -> None:
        if held is not None:
            files = files.join(held, "file_path", "left_anti")
        publish_batch(malformed_rows(numbered_lines(files)), table, first + batch_id)

    files = landed_files(spark, env.landing, max_files_per_trigger)
    process_landed(files, append, checkpoint)


def tracked_fields(spark: SparkSession, env: Environment) -> DataFrame:
    """The tracked landing schema as rows: field path, kinds (sorted, comma-joined),
    first file and its landing time.  One row per field, so it stays small."""
    doc = load_tracked(spark, env.tracked_schema)
    rows = [
        (f, ",".join(sorted(info["kinds"])), info["first_file"],
         dt.datetime.fromisoformat(info["first_seen"]) if info["first_seen"] else None)
        for f, info in sorted(doc["fields"].items())
    ]
    return spark.createDataFrame(rows, "field string, kinds string, first_file string, first_seen timestamp")
