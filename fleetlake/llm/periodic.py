"""Stretches of words that repeat over and over, found on a grammar of the texts.

Re-Pair replaces the pairs of words that occur most often by new symbols, then
pairs of symbols, until none occurs twice; what is left is paired off as a
balanced tree.  Every run lies across the middle of some symbol, so it is found
by looking at each symbol once, however often the text contains it, and shifting
what was found to the symbol's other places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Times that a run holds its period, at least.
TIMES = 3
#: Bytes of text whose words are numbered together; a longer text makes a block of its own.
BLOCK_BYTES = 4_000_000
RUNS = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position; equal words have equal hashes."""
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    count = max(0, len(words) - n + 1)
    found = np.zeros(count, np.uint64)
    for i in range(n):
        found = found * np.uint64(0xBF58476D1CE4E5B9) + mixed[i : i + count]
    return found


def stretches(words: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``shortest`` words or more can lie: starts and ends, none across two texts.

    In such a run every third of ``shortest`` words stands once more, one period
    earlier or later, so words that no repeated stretch of that length covers
    are in no run.
    """
    n = (shortest + 2) // TIMES
    grams = gram_hashes(words, n) + text[: max(0, len(text) - n + 1)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    again = pd.Series(grams).duplicated(keep=False).to_numpy() & (text[: len(grams)] == text[n - 1 :])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], again.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2] + n - 1
    long = ends - starts >= shortest
    return starts[long], ends[long]


class Symbols:
    """Places of the grammar's symbols: name, first word, word in the middle, end."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.names = 0

    def add(self, name: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> None:
        self.parts.append((name, start, middle, end))

    def arrays(self) -> list[np.ndarray]:
        return [np.concatenate(x) for x in zip(*self.parts)] if self.parts else [np.zeros(0, np.int64)] * 4


def grammar(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Symbols:
    """Re-Pair over the given stretches.

    A round replaces every pair that is more frequent than both pairs it shares a
    symbol with, hence always the most frequent of all; pairs that don't touch
    needn't wait for each other.
    """
    out = Symbols()
    out.names = int(words.max()) + 1
    sizes = ends - starts + 1  # with a symbol of its own behind each stretch
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    last = np.cumsum(sizes) - 1
    symbol = words[np.minimum(at, len(words) - 1)].astype(np.int64)
    symbol[last] = out.names + np.arange(len(last))
    out.names += len(last)
    end = at + 1
    border = np.zeros(len(symbol), bool)
    border[last] = True
    while len(symbol) > 1:
        place = np.arange(len(symbol) - 1)
        twin = symbol[:-1] == symbol[1:]
        # In a stretch of one symbol every other pair is free to be replaced.
        first = np.maximum.accumulate(np.where(np.concatenate([[True], ~twin[:-1]]), place, 0))
        free = ~(twin & ((place - first) % 2 == 1))
        _, pair = np.unique(symbol[:-1] * out.names + symbol[1:], return_inverse=True)
        count = np.bincount(pair[free], minlength=pair.max() + 1)
        # Equal counts are put in a random order, or long slopes would slow the rounds down.
        order = np.lexsort((np.random.default_rng(0).random(len(count)), count))
        rank = np.empty(len(count), np.int64)
        rank[order] = np.arange(1, len(count) + 1)
        rank[count < 2] = 0
        here = np.where(free, rank[pair], 0)
        around = np.concatenate([[0], here, [0]])
        taken = (here > around[:-2]) & (here > around[2:])
        taken &= np.bincount(pair[taken], minlength=len(count))[pair] > 1
        i = np.flatnonzero(taken)
        if not len(i):
            break
        _, new = np.unique(pair[i], return_inverse=True)
        out.add(out.names + new, at[i], at[i + 1], end[i + 1])
        symbol[i], end[i] = out.names + new, end[i + 1]
        out.names += int(new.max()) + 1
        left = np.ones(len(symbol), bool)
        left[i + 1] = False
        symbol, at, end, border = symbol[left], at[left], end[left], border[left]
    # What is left of each stretch becomes a balanced tree of symbols that occur once.
    last = np.flatnonzero(border)
    begin = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(symbol)) - np.repeat(begin, last - begin + 1)
    stop = np.repeat(last, last - begin + 1)
    width = 1
    while width < (last - begin).max(initial=0):
        i = np.flatnonzero((place % (2 * width) == 0) & (np.arange(len(symbol)) + width < stop))
        out.add(out.names + np.arange(len(i)), at[i], at[i + width], end[np.minimum(i + 2 * width, stop[i]) - 1])
        out.names += len(i)
        width *= 2
    return out


def prefix_matches(words: list[int], count: int) -> np.ndarray:
    """For each of the first ``count`` places, how many words from there equal those from the start (Z-function)."""
    n, z, lo, hi = len(words), [0] * count, 0, 0
    for i in range(1, count):
        k = min(hi - i, z[i - lo]) if i < hi else 0
        if i + k >= hi:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            lo, hi = i, i + k
        z[i] = k
    return np.array(z)


def runs_ahead(before: np.ndarray, after: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Runs over the middle between two stretches with at least half their words after it.

    Gives the words before and after the middle, and the period.
    """
    count = 2 * len(after) // TIMES + 1
    ahead = np.arange(count) + prefix_matches(after.tolist(), count)
    likely = 2 * ahead >= np.maximum(TIMES * np.arange(count), shortest)
    if not likely[1:].any():
        return []
    # The same backwards: how far the words before the middle equal those one period on.
    before = before[-len(after) :][::-1].tolist()
    turned = before + [-1] + after[: count - 1][::-1].tolist() + before
    behind = prefix_matches(turned, len(before) + count)[: len(before) : -1]
    found, known = [], []
    for q in np.flatnonzero(likely[1:] & (behind + ahead[1:] >= np.maximum(TIMES * np.arange(1, count), shortest))) + 1:
        # Words that keep a much smaller period for q more words don't have the smallest period q.
        if any(2 * p <= q <= end - p for p, end in known):
            continue
        known.append((q, ahead[q]))
        found.append((int(behind[q - 1]), int(ahead[q]), int(q)))
    return found


def find_runs(words: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """All runs in numbered words: rows of start, end and period, ordered by start, then period."""
    starts, ends = stretches(words, text, shortest)
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    name, start, middle, end = grammar(words, starts, ends).arrays()
    order = np.argsort(name, kind="stable")
    first = order[np.flatnonzero(np.diff(name[order], prepend=-1))]
    # Over a run's middle a few words stand once more, one period ahead or back.
    n = (shortest // 2 - shortest // TIMES) + 1
    grams = gram_hashes(words, n)
    by_gram = np.argsort(grams, kind="stable")
    equal = grams[by_gram[1:]] == grams[by_gram[:-1]]
    ahead, back = np.full(len(words), len(words)), np.full(len(words), len(words))
    ahead[by_gram[:-1][equal]] = back[by_gram[1:][equal]] = np.diff(by_gram)[equal]
    size = end[first] - start[first]
    m = middle[first]
    near = (ahead[m - 1] <= size // TIMES) | (back[np.maximum(m - n + 1, 0)] <= size // TIMES)
    found = []
    for i in first[(size >= shortest) & near]:
        left, right = words[start[i] : middle[i]], words[middle[i] : end[i]]
        over = [(-b, a, q) for b, a, q in runs_ahead(left, right, shortest)]
        over += [(-a, b, q) for b, a, q in runs_ahead(right[::-1], left[::-1], shortest)]
        if over:
            places = middle[order[np.searchsorted(name, name[i], sorter=order) : np.searchsorted(name, name[i], "right", sorter=order)]]
            found += [np.stack([places + b, places + a, np.full(len(places), q)], axis=1) for b, a, q in set(over)]
    if not found:
        return np.zeros((0, 3), np.int64)
    found = np.unique(np.concatenate(found)[:, [2, 0, 1]], axis=0)
    merged: list[list[int]] = []
    for q, s, e in found.tolist():
        # Two stretches of one period that share a whole period are parts of one run.
        if merged and merged[-1][2] == q and s + q <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], e)
        else:
            merged.append([s, e, q])
    return np.array(sorted(merged, key=lambda r: (r[0], r[2])))


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring texts of up to ``BLOCK_BYTES`` together."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        limit = (size[begin - 1] if begin else 0) + BLOCK_BYTES
        end = max(begin + 1, int(np.searchsorted(size, limit, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


def runs_of_block(texts: pa.Array, shortest: int) -> pa.Array:
    split = [t.split() if t else [] for t in texts.to_pylist()]  # bytes split at ASCII white space only
    sizes = np.array([len(s) for s in split])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    words = np.empty(bounds[-1], object)
    words[:] = [w for s in split for w in s]
    text = np.repeat(np.arange(len(split)), sizes)
    runs = find_runs(pd.factorize(words)[0], text, shortest) if len(words) >= shortest else np.zeros((0, 3), np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    of = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    changed = set(of.tolist())
    collapsed = [b" ".join(words[bounds[i] : bounds[i + 1]][kept[bounds[i] : bounds[i + 1]]] if i in changed else s) for i, s in enumerate(split)]
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - bounds[of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"]
    )
    offsets = pa.array(np.searchsorted(of, np.arange(len(split) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.binary())], ["n_words", "runs", "collapsed"]
    )


def most_repeated(runs: Column) -> Column:
    """The run that holds its period most often, by exact comparison; of equals the first.  Null without runs."""

    def better(best: Column, r: Column) -> Column:
        return F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 24) -> DataFrame:
    """Each document's id with ``n_words``, its ``runs`` and the ``collapsed`` text; one row per row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0.  A run is a
    stretch of at least ``shortest`` words that holds its smallest period three
    times or more and can't be extended; runs may overlap.  The collapsed text
    keeps the first period of each run, and its words are joined by one space.
    Null counts as empty: no words, no runs and an empty text.  Other columns are
    not looked at.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *runs_of_block(texts, shortest).flatten()], names=names)
                done += len(texts)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(RUNS)])
    names = schema.names
    return rows.mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))
