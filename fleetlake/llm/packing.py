"""Packing documents into training sequences with a grouping genetic algorithm.

Documents of equal length are interchangeable, so the whole corpus is one
histogram of at most ``capacity`` lengths, and a packing is a list of bin
patterns with multiplicities.  Islands evolve such packings of the *whole*
corpus in parallel; only the histogram and the patterns travel, whatever the
number of documents.
"""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.word_tokens import word_tokens
from fleetlake.session import cut_lineage

CAPACITY = 2048

#: Lengths in one sequence, longest first, and how many sequences look like it.
Pattern = tuple[tuple[int, ...], int]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str, with_ids: bool
) -> DataFrame:
    """Each document's ids and a closing 0, cut only where it exceeds ``capacity``."""
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in batches:
            at, rows = [], []
            for i, ids in enumerate(tokens.encode(batch.column("text"))):
                ids += bytes(4)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    at.append(i)
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), *columns], names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def best_fit(left: np.ndarray, rng: random.Random | None = None) -> list[Pattern]:
    """Packs all of ``left`` (how many documents of each length), which it empties.

    A sequence starts with the longest document; what fits its gap exactly comes
    next, alone or as a pair, or else the longest that fits.  The pattern repeats
    until one of its lengths runs out.  ``rng`` varies the choice of pairs.
    """
    capacity, bins = len(left) - 1, []
    while len(lengths := np.flatnonzero(left)):
        pattern = [int(lengths[-1])]
        left[pattern[0]] -= 1
        room = capacity - pattern[0]
        while room and len(fits := np.flatnonzero(left[: room + 1])):
            if fits[-1] != room:
                other = room - fits
                pairs = fits[(left[other] > (other == fits)) & (other <= fits)]
                if len(pairs):
                    fits = pairs[: 1 + rng.randrange(len(pairs))] if rng else pairs
            pattern.append(int(fits[-1]))
            left[pattern[-1]] -= 1
            room -= pattern[-1]
        used = Counter(pattern)
        more = min(int(left[x]) // n for x, n in used.items())
        for x, n in used.items():
            left[x] -= more * n
        bins.append((tuple(pattern), more + 1))
    return bins


def crossover(one: list[Pattern], other: list[Pattern], counts: np.ndarray, rng: random.Random) -> list[Pattern]:
    """A child that inherits whole sequences.

    Well-filled sequences of ``other`` are injected into ``one``; sequences of
    ``one`` that hold a document already placed are dissolved, and the displaced
    documents are packed by best fit.
    """
    capacity, left, child = len(counts) - 1, counts.copy(), []
    full = sorted(other, key=lambda p: -sum(p[0]))
    injected = [p for p in full[: max(1, len(full) // 2)] if sum(p[0]) >= 0.98 * capacity and rng.random() < 0.5]
    kept = sorted(one, key=lambda p: (-sum(p[0]), rng.random()))
    for pattern, times in [*injected, *kept[: rng.randint(len(kept) // 2, len(kept))]]:
        used = Counter(pattern)
        times = min(times, *(int(left[x]) // n for x, n in used.items()))
        if times:
            child.append((pattern, times))
            for x, n in used.items():
                left[x] -= times * n
    return child + best_fit(left, rng)


def cost(bins: list[Pattern], capacity: int) -> tuple[int, float]:
    """Sequences, then how unevenly they are filled: full and empty beats half and half."""
    return sum(n for _, n in bins), -sum(n * (sum(p) / capacity) ** 2 for p, n in bins)


def plan_sequences(
    spark: SparkSession, counts: np.ndarray, islands: int = 6, epochs: int = 3, generations: int = 6, size: int = 6
) -> list[Pattern]:
    """The best packing that the islands find for ``counts`` documents of each length.

    Each island evolves ``size`` packings for some ``generations``; then its best
    one migrates to the next island, ``epochs`` times in all.  An island rests once
    a packing of its own needs no more sequences than the tokens fill.
    """
    capacity = len(counts) - 1
    least = -(-int(counts @ np.arange(capacity + 1)) // capacity)

    def evolve(group: pd.DataFrame) -> pd.DataFrame:
        island, epoch = int(group["island"].iloc[0]), int(group["epoch"].iloc[0])
        rng = random.Random(islands * epoch + island)
        known = sorted({x for x in group["plan"] if x})
        herd = [[(tuple(p), n) for p, n in json.loads(x)] for x in known]
        while len(herd) < size:
            herd.append(best_fit(counts.copy(), rng if herd or island else None))
        for _ in range(generations):
            herd.sort(key=lambda bins: cost(bins, capacity))
            if cost(herd[0], capacity)[0] <= least:
                break
            herd = herd[: size // 2]
            herd += [crossover(*rng.sample(herd, 2), counts, rng) for _ in range(size - len(herd))]
        herd.sort(key=lambda bins: cost(bins, capacity))
        plans = [json.dumps(bins) for bins in herd]
        return pd.DataFrame({"island": island, "epoch": epoch + 1, "place": range(len(plans)), "plan": plans,
                             "sequences": [cost(bins, capacity)[0] for bins in herd]})

    schema = "island int, epoch int, place int, plan string, sequences long"
    state = spark.range(islands).selectExpr("int(id) island", "0 epoch", "0 place", "string(null) plan", "0L sequences")
    for _ in range(epochs):
        state = state.groupBy("island").applyInPandas(evolve, schema)
        elite = state.where("place = 0").withColumn("island", F.expr(f"int((island + 1) % {islands})"))
        state = state.unionByName(elite)
    best = state.orderBy("sequences", "island").select("plan").first()[0]
    return [(tuple(p), n) for p, n in json.loads(best)]


def seats(bins: list[Pattern]) -> dict[str, np.ndarray]:
    """Where the n-th document of a length goes, as runs of n; at most a few per length and pattern."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in bins:
        offset = 0
        for length, n in Counter(pattern).items():
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    rows.sort()
    return dict(zip(("length", "rank", "each", "sequence", "offset"), np.array(rows, dtype=np.int64).reshape(-1, 5).T))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens.

    One row per piece of a document: the id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit numbers, if
    ``with_ids``), ``sequence_id`` and ``offset``.  A document is its ids and a
    closing 0; only longer ones than ``capacity`` are cut.  Null and empty texts are
    that 0 alone; repeated rows are packed as often as they stand in ``docs``; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer_file, capacity, id_col, text_col, with_ids)
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()))
    found = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(found)] = list(found.values())
    table = seats(plan_sequences(spark, counts))

    # Documents of a length are numbered within shares, so that no task ranks a
    # whole length; the share's first number comes from the counts of the others.
    shares = 1 + int(counts.sum() ** 0.5) // 8
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1
    ranked = pieces.withColumn("within", within).join(firsts, ["length", "share"])

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        big = np.int64(1) << 40
        i = np.searchsorted(table["length"] * big + table["rank"], length * big + rank, side="right") - 1
        turn, place = np.divmod(rank - table["rank"][i], table["each"][i])
        return pd.DataFrame({"sequence_id": table["sequence"][i] + turn, "offset": table["offset"][i] + place * length})

    columns = ["piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return ranked.withColumn("seat", seat("length", F.col("first") + F.col("within"))).select(
        F.col("id").alias(id_col), *columns, "seat.sequence_id", "seat.offset"
    )
