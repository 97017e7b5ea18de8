"""Exact deduplication of whole texts by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage

#: What two texts must share to be equal: digest, length in bytes, second hash.
SAME_TEXT = ["digest", "n_bytes", "check"]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """One row per document: which of its exact copies stays.

    Each document's digest starts in one of ``runs`` runs.  Round by round,
    ``fan_in`` neighbouring runs merge and keep, per text, the smallest (or
    largest) id and the number of copies, until one run is left; the answer then
    travels back down the same tree.  So a text with a third of all documents
    never meets in one task: no group holds more than ``fan_in`` rows of a text
    after the first round, which combines before its shuffle.  A match needs the
    SHA-256 digest, the byte length and a second hash to agree.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Null texts count as empty; null ids lose to any other id; of repeated rows
    with the winning id and text exactly one is ``kept``.  An empty table gives
    an empty result; other columns of ``docs`` are not looked at.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(text_digest(text)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("check"),
        ).withColumn("row", F.monotonically_increasing_id())
    ).withColumn("run0", F.pmod(F.xxhash64("row"), F.lit(runs)))

    # Null ids come last either way: the flag decides first.
    sign = F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    best = F.min if keep == "smallest" else F.max
    level = rows.groupBy(*SAME_TEXT, "run0").agg(
        best(F.struct(sign.alias("flag"), "id", "row")).alias("best"), F.count("*").alias("size")
    )
    levels = [level]
    while runs > 1:
        runs, k = -(-runs // fan_in), len(levels)
        merged = F.expr(f"run{k - 1} div {fan_in}").alias(f"run{k}")
        level = level.groupBy(*SAME_TEXT, merged).agg(best("best").alias("best"), F.sum("size").alias("size"))
        levels.append(level)

    # Only texts with copies have anything to tell the levels below.
    found = levels.pop().where("size > 1").select(*SAME_TEXT, "best", "size")
    for k, level in reversed(list(enumerate(levels))):
        above = [*SAME_TEXT, f"run{k + 1}"] if k + 1 < len(levels) else SAME_TEXT
        lower = level.select(*SAME_TEXT, f"run{k}", F.expr(f"run{k} div {fan_in}").alias(f"run{k + 1}"))
        found = lower.join(found, above).select(*SAME_TEXT, f"run{k}", "best", "size")
    return rows.join(found, [*SAME_TEXT, "run0"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("size").isNull() | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs``, all its columns, with one row for each distinct text."""
    kept = exact_copies(docs, id_col, text_col, keep).where("kept")
    kept = kept.select(F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    rows = docs.withColumn("_text", text_digest(F.col(text_col)))
    same = rows[id_col].eqNullSafe(kept["_kept_id"]) & (rows["_text"] == kept["_kept_text"])
    # Rows that repeat both id and text still stand twice after the join.
    return rows.join(kept, same, "left_semi").dropDuplicates([id_col, "_text"]).drop("_text")
