"""Removal of long repeated passages, wherever they stand, from a collection of texts.

Suffixes that share ``length`` bytes lie side by side once sorted.  Sorting all of a
corpus column by column would take as many rounds as its longest text has bytes, so
the work is cut up first, without losing a match: every window of ``length`` bytes has
an anchor, its least hashed piece, and equal windows have equal anchors in equal
places.  Windows with the same anchor form short snippets, aligned at it.  Snippets
that meet nowhere else are done.  Equal snippets are found by their hashes: where an
anchor has no other form, they are repeated as a whole and never sorted.  Different
snippets of one anchor are sorted column by column, or compared by hashes of their
windows where an anchor has very many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage, free_shuffles

#: Length in bytes of an anchor. Shorter ones repeat by chance, longer ones are denser.
ANCHOR = 40
#: Window starts handled at once; their places need 20 bits.
BLOCK = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(32))) * _ODD + (b ^ (b >> np.uint64(29)))
    return (x ^ (x >> np.uint64(32))) * _ODD


def piece_hashes(code: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on, by doubling."""
    value, width = code.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        value = _joined(value[:-step], value[step:])
        width += step
    return value


def anchored_runs(raw: bytes, length: int) -> np.ndarray:
    """Runs of window starts with one anchor: the run, the anchor, and a hash of the snippet.

    A run is one number: the first start, then in 16 bits each how many starts
    follow it and how far behind it the anchor stands.
    """
    rows = []
    for begin in range(0, len(raw) - length + 1, BLOCK):
        code = np.frombuffer(raw, dtype=np.uint8, offset=begin)[: BLOCK + length - 1]
        value = piece_hashes(code, ANCHOR)
        # The place in the low bits makes the leftmost of equal pieces the least.
        place = np.uint64((1 << 20) - 1)
        least, width = (value & ~place) | np.arange(len(value), dtype=np.uint64), 1
        while width < length - ANCHOR + 1:
            step = min(width, length - ANCHOR + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & place).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        anchor = value[at[first]].view(np.int64)
        data = code.tobytes()
        snippet = b"".join(
            hashlib.blake2b(data[a : b + length], digest_size=8, salt=(p - a).to_bytes(2, "little")).digest()
            for a, b, p in zip(first.tolist(), last.tolist(), at[first].tolist())
        )
        run = (first + begin) << 32 | (last - first) << 16 | (at[first] - first)
        rows.append(np.stack([run, anchor, np.frombuffer(snippet, dtype="<i8")]))
    return np.concatenate(rows, axis=1) if rows else np.zeros((3, 0), dtype=np.int64)


def repeated_ends(columns: np.ndarray, length: int) -> np.ndarray:
    """Where a window of ``length`` symbols ends that another row has in the same columns.

    Each round inserts one symbol of every row: a stable sort by it turns the order
    by the symbols up to the column before into the order up to this one (the
    positional Burrows-Wheeler transform), and the common part of neighbours grows
    by one where their symbols agree.  Rows alike in the last symbols are neighbours.
    """
    n, width = columns.shape
    order, common = np.arange(n), np.zeros(n, dtype=np.int32)
    found = np.zeros((n, width), dtype=bool)
    for column in range(width):
        symbol = columns[order, column]
        by = np.argsort(symbol, kind="stable")
        new = symbol[by]
        fresh = np.append(True, new[1:] != new[:-1])
        # A row's new neighbour was further up: the least common part between decides.
        grown, starts = np.zeros(n, dtype=np.int32), np.flatnonzero(fresh)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), n]):
            if b - a > 1:
                grown[a + 1 : b] = np.minimum.reduceat(common[: by[b - 1] + 1], by[a : b - 1] + 1) + 1
        order, common = order[by], grown
        long = common >= length
        found[order[long], column] = True
        found[order[np.flatnonzero(long) - 1], column] = True
    return found


def snippet_rows(batches: Iterator[pa.RecordBatch], length: int, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Starts of repeated windows within snippets, which arrive sorted by anchor."""
    held: list[tuple[int, int, int, bytes]] = []

    def sort_held() -> pa.RecordBatch:
        width = 2 * length - ANCHOR
        # 256 stands for what lies outside a snippet: no byte equals it.
        columns = np.full((len(held), width), 256, dtype=np.uint16)
        for row, (_, _, before, raw) in zip(columns, held):
            row[length - ANCHOR - before :][: len(raw)] = np.frombuffer(raw, dtype=np.uint8)
        found, out = repeated_ends(columns, length), []
        for ends, (anchor, snippet, before, raw) in zip(found, held):
            begin = length - ANCHOR - before
            starts = np.flatnonzero(ends[begin + length - 1 : begin + len(raw)])
            if len(starts):
                out.append((anchor, snippet, starts.tolist()))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out) if out else ((), (), ()), kinds)], ["anchor", "snippet", "starts"]
        )

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "snippet", "before", "raw"))):
            if len(held) >= rows and held[-1][0] != row[0]:
                yield sort_held()
                held.clear()
            held.append(row)
    if held:
        yield sort_held()


def remove_repeats(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", crowd: int = 20_000
) -> DataFrame:
    """Removes every byte that a repeated string of ``length`` bytes covers.

    One row per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (the other bytes, joined).  A string repeats if it
    starts anywhere else in ``docs``, the same text included; overlaps count, all
    is judged on the texts as given, and no match crosses from one text to another.

    An anchor with over ``crowd`` different snippets, as at the edge of a very common
    passage, would fill a task: its windows are compared by 128-bit hashes instead.
    Null and empty texts have no bytes; texts shorter than ``length`` stay whole;
    repeated rows lose all that is long enough; an empty table gives an empty result.
    """
    if not 2 * ANCHOR <= length <= 1 << 15:
        raise ValueError(f"length must be {2 * ANCHOR} to {1 << 15}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    id_type = docs.schema[id_col].dataType.simpleString()
    key = ["id_hash", "text_hash"]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias(key[0]), F.xxhash64(text).alias(key[1]), text.alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*key, "run", "anchor", "snippet"]
        for batch in batches:
            found = [anchored_runs(t.as_py().encode(), length) for t in batch.column("text")]
            if found:
                owner = pa.array(np.repeat(np.arange(len(found)), [x.shape[1] for x in found]))
                runs = map(pa.array, np.concatenate(found, axis=1))
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(owner) for k in key), *runs], names)

    runs = rows.select(*key, "text").mapInArrow(
        anchors, "id_hash long, text_hash long, run long, anchor long, snippet long"
    )
    shared = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("snippet") != F.max("snippet")).alias("varied"))
    hits = cut_lineage(runs.join(shared.where("n > 1").drop("n"), "anchor"))
    free_shuffles(docs.sparkSession)

    # Of each different snippet under a shared anchor, one is fetched from its text.
    varied = hits.where("varied").groupBy("anchor", "snippet").agg(
        F.count("*").alias("copies"), F.min(F.struct(*key, "run")).alias("at")
    )
    sizes = varied.groupBy("anchor").agg((F.count("*") > crowd).alias("crowded"))
    wanted = varied.join(sizes, "anchor").groupBy(*[F.col(f"at.{k}").alias(k) for k in key]).agg(
        F.collect_list(F.struct("anchor", "snippet", "crowded", "at.run")).alias("wanted")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("snippet", pa.int64()), ("crowded", pa.bool_()), ("before", pa.int32()), ("raw", pa.binary())])
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                raw, out = text.as_py().encode(), []
                for w in wanted.as_py():
                    first, more, before = w["run"] >> 32, w["run"] >> 16 & 0xFFFF, w["run"] & 0xFFFF
                    out.append({**w, "before": before, "raw": raw[first : first + more + length]})
                yield pa.RecordBatch.from_pylist(out, schema)

    snippets = cut_lineage(
        rows.join(wanted, key).select("text", "wanted")
        .mapInArrow(cut, "anchor long, snippet long, crowded boolean, before int, raw binary")
    )
    free_shuffles(docs.sparkSession)
    starts = "anchor long, snippet long, starts array<int>"
    sorted_ = snippets.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    sorted_ = sorted_.mapInArrow(lambda batches: snippet_rows(batches, length), starts)
    start = F.explode(F.sequence(F.lit(0), F.length("raw") - length)).alias("start")
    window = F.substring("raw", F.col("start") + 1, F.lit(length))
    windows = snippets.where("crowded").select("anchor", "snippet", "raw", start).select(
        "anchor", "snippet", "start", F.xxhash64(window).alias("one"), F.xxhash64(F.lit(1), window).alias("two")
    )
    common = windows.groupBy("one", "two").count().where("count > 1").drop("count")
    crowded = windows.join(common, ["one", "two"]).groupBy("anchor", "snippet").agg(F.collect_set("start").alias("starts"))

    # A snippet that stands elsewhere as a whole is repeated throughout.
    partly = varied.select("anchor", "snippet", "copies").join(sorted_.unionByName(crowded), ["anchor", "snippet"], "left")
    first, more = F.shiftright("run", 32), F.shiftright("run", 16).bitwiseAND(F.lit(0xFFFF))
    whole = F.array(F.struct(first.alias("from"), (first + more + length).alias("to")))
    parts = F.transform("starts", lambda x: F.struct((first + x).alias("from"), (first + x + length).alias("to")))
    covered = (
        hits.where("varied").join(partly, ["anchor", "snippet"])
        .select(*key, F.when(F.col("copies") > 1, whole).otherwise(parts).alias("spans"))
        .unionByName(hits.where("not varied").select(*key, whole.alias("spans")))
    )
    spans = covered.where(F.size("spans") > 0).groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                raw = text.as_py().encode()
                edge = np.zeros(len(raw) + 1, dtype=np.int64)
                if spans.is_valid:
                    pairs = spans.values
                    np.add.at(edge, pairs.field("from").to_numpy(), 1)
                    np.subtract.at(edge, pairs.field("to").to_numpy(), 1)
                gone = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                out.append((len(raw), len(raw) - len(kept), int(np.sum(gone & ~np.append(False, gone[:-1])[: len(gone)])), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            if out:
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = rows.join(spans, key, "left").select("id", "text", "spans").mapInArrow(
        remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return found.withColumnRenamed("id", id_col)
