"""Near-duplicate texts: SimHash fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.graph import connected_components
from fleetlake.session import cut_lineage

BITS = 64
#: Fingerprints compared with each other in one numpy step.
TILE = 512


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash over ``words``-word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    width = min(words, len(found))
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(joined[a : b - 1], seed) for a, b in zip(starts, ends[width - 1 :])], dtype="<u8")
    ones = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """The id and ``bits``, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col), bits(F.col(text_col)).alias("bits"))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a[i]`` and ``b[i]`` in ``label``, for every i."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(label, high[open_], low[open_])
        while not np.array_equal(label, after := label[label]):
            label[:] = after


def tile_links(bits: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the position of one that it is linked with, or its own.

    ``bits`` are sorted by ``group``, then by number of one bits.  Tiles meet while
    they share a group; a pair of tiles is skipped if their numbers of one bits
    differ by more than ``distance``, since then so do all their fingerprints.
    """
    label, ones = np.arange(len(bits)), np.bitwise_count(bits).astype(np.int64)
    firsts = range(0, len(bits), TILE)
    span = [(int(ones[i : i + TILE].min()), int(ones[i : i + TILE].max())) for i in firsts]
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for x, i in enumerate(firsts):
        last = group[min(i + TILE, len(bits)) - 1]
        for y, j in enumerate(firsts[x:], x):
            if y > x and group[j] != last:
                break
            if span[y][0] - span[x][1] > distance or span[x][0] - span[y][1] > distance:
                continue
            near = np.bitwise_count(bits[i : i + TILE, None] ^ bits[None, j : j + TILE]) <= distance
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            fresh = (a < b) & (label[a] != label[b])
            held.append((a[fresh], b[fresh]))
            size += len(held[-1][0])
            if size > 1_000_000:
                _merge(label, *map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        _merge(label, *map(np.concatenate, zip(*held)))
    return label


def near_links(distinct: DataFrame, distance: int, group_rows: int = 50_000) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all within ``distance`` bits.

    The bits are cut into blocks, one more than ``distance`` at least.  Two near
    fingerprints agree in all but ``distance`` blocks, so comparing those that
    share some such choice of blocks finds every pair.  More fingerprints get
    more blocks, hence longer keys, so that groups stay small; the result is the
    same for any number.  Groups of over ``group_rows`` are cut into slices, and
    every two slices meet in a task of their own.
    """
    total, blocks = distinct.count(), distance + 1
    while total / 2 ** (BITS * (blocks - distance) / blocks) > 4096 and blocks < 2 * distance:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(pieces, blocks - distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = distinct.select("bits", F.explode(keys).alias("key"))

    large = keyed.groupBy("key").count().where(F.col("count") > group_rows)
    slices = F.coalesce(F.ceil(F.col("count") / group_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("slices")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.struct(F.least(i, own), F.greatest(i, own)))
    grouped = (
        keyed.join(large, "key", "left")
        .withColumn("slices", slices)
        .select("bits", F.explode(meets).alias("pair"), "key")
        .select("bits", F.xxhash64("key", "pair").alias("key"))
        .repartition("key")
        .sortWithinPartitions("key", F.bit_count("bits"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task holds its fingerprints at once: sixteen bytes a row.
        rows = [(b.column("bits").to_numpy(), b.column("key").to_numpy()) for b in batches]
        if rows:
            bits, key = map(np.concatenate, zip(*rows))
            label = tile_links(bits.view(np.uint64), key, distance)
            moved = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[label[moved]])], ["a", "b"])

    return grouped.mapInArrow(compare, "a long, b long").where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over such links.  Copies
    share one fingerprint, which is compared once.  Texts without words (null,
    empty, white space) have fingerprint zero and are linked like any other;
    repeated rows come back as often as they stand in ``docs``; a component
    without any id has a null one.  An empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, words).toDF("id", "bits"))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("id").alias("first_id")))
    linked = connected_components(near_links(distinct, distance))
    named = distinct.join(linked, distinct["bits"] == linked["vertex"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest, "component").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """``docs``, all its columns, with the smallest id of each group of near copies.

    Rows that share that id all stay, whatever their text; rows without an id
    stay too.
    """
    found = near_duplicates(docs, id_col, text_col, words, distance)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
