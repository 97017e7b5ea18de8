"""Whole-table snapshots for small, fully rewritten tables (Gold, the dimension).

Parquet has no transactional overwrite and Spark will not overwrite a table it
is reading, so each rewrite goes to a new numbered folder; readers take the
highest-numbered folder that Spark marked complete (``_SUCCESS``).  A write that
failed half-way is never read, and a retried write simply adds a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="
_TAG = ".b="


def _parse(name: str) -> tuple[int, int | None] | None:
    """(version, batch tag) of a snapshot folder name, or None for other names."""
    if not name.startswith(_PREFIX):
        return None
    body = name[len(_PREFIX):]
    num, _, tag = body.partition(_TAG)
    if not num.isdigit() or (tag and not tag.isdigit()):
        return None
    return int(num), (int(tag) if tag else None)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _listing(spark: SparkSession, table_path: str, committed_only: bool) -> list[tuple[int, int | None, str]]:
    fs, p, jvm = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        parsed = _parse(st.getPath().getName()) if st.isDirectory() else None
        if parsed is None:
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append((parsed[0], parsed[1], st.getPath().toString()))
    return sorted(out)


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed version numbers of a snapshot table, ascending."""
    return [v for v, _, _ in _listing(spark, table_path, True)]


def read_latest(spark: SparkSession, table_path: str, before_batch: int | None = None) -> DataFrame | None:
    """The newest committed snapshot, or None when the table has none.

    With ``before_batch``, versions written by that batch or later ones are
    skipped, giving the table as it stood before the batch (for replays).
    """
    listing = _listing(spark, table_path, True)
    if before_batch is not None:
        listing = [x for x in listing if x[1] is None or x[1] < before_batch]
    if not listing:
        return None
    return spark.read.parquet(listing[-1][2])


def latest_path(spark: SparkSession, table_path: str) -> str:
    """Where the newest committed snapshot lies."""
    return _listing(spark, table_path, True)[-1][2]


def write_new_version(df: DataFrame, table_path: str, batch_id: int | None = None) -> int:
    """Write ``df`` as the next version, tagged with the writing batch if given;
    returns its number."""
    spark = df.sparkSession
    nums = [v for v, _, _ in _listing(spark, table_path, False)]
    nxt = (max(nums) + 1) if nums else 0
    tag = "" if batch_id is None else f"{_TAG}{batch_id}"
    df.write.mode("errorifexists").parquet(f"{table_path}/{_PREFIX}{nxt}{tag}")
    return nxt
