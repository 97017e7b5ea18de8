"""Byte-level BPE with the merges done by recursive DuckDB queries in each task."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text falls into words before merging; merges never cross them.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: A space after a visible character always starts a new word.
CUT = re.compile(r"(?<=\S) ")
#: White space before a space: only then does a space not always start one.
CUT_NEEDED = re.compile(r"\s ")

#: Words merged in one query, words remembered by one Python worker, and the
#: longest word (in bytes) that goes through the query.
BATCH, REMEMBERED, LONGEST = 20_000, 400_000, 400

#: Contracts, in every word and round, the pair of least rank, leftmost first.
#: ``symbols`` holds a row for each byte with the token after it (-1: none).  A key
#: is rank * 2^24 + position, so its minimum names both the pair and its place.
MERGE_WORDS = """
WITH RECURSIVE steps AS (
  SELECT word, pos, token, after, true AS open FROM symbols
  UNION ALL (
    WITH least AS (
      SELECT s.word, min(m.merged::BIGINT * 16777216 + s.pos) AS key
      FROM steps s JOIN merges m ON m.token = s.token AND m.after = s.after
      WHERE s.open
      GROUP BY s.word
    ), pair AS (
      SELECT l.word, l.key % 16777216 AS place, (l.key // 16777216)::INT AS merged, s.after AS following
      FROM least l JOIN steps s ON s.word = l.word AND s.pos = l.key % 16777216 + 1
    )
    SELECT s.word,
      CASE WHEN s.pos > p.place THEN s.pos - 1 ELSE s.pos END,
      CASE WHEN s.pos = p.place THEN p.merged ELSE s.token END,
      CASE WHEN s.pos = p.place THEN p.following WHEN s.pos = p.place - 1 THEN p.merged ELSE s.after END,
      p.word IS NOT NULL
    FROM steps s LEFT JOIN pair p ON p.word = s.word
    WHERE s.open AND (p.word IS NULL OR s.pos <> p.place + 1)
  )
)
SELECT word, token FROM steps WHERE NOT open ORDER BY word, pos
"""


class Encoded(NamedTuple):
    """Token ids as text, joined by commas, and the bytes they decode to."""

    ids: str
    decoded: bytes


def chunks_of(texts: pa.Array) -> pa.ListArray:
    """Each text cut at the spaces that start a word; those spaces are left out."""
    cut = pc.split_pattern(texts, " ")
    odd = {i: CUT.split(t) for i, t in enumerate(texts.to_pylist()) if CUT_NEEDED.search(t)}
    if odd:
        place = np.arange(len(texts))
        place[list(odd)] = len(texts) + np.arange(len(odd))
        cut = pa.concat_arrays([cut, pa.array(odd.values(), cut.type)]).take(pa.array(place))
    return cut


class ByteBpe:
    """The ranks of one ``.tiktoken`` file in a DuckDB database in this process's memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        ranks = self.ranks
        merges = [
            (ranks[t[:i]], ranks[t[i:]], r)
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        columns = dict(zip(("token", "after", "merged"), (pa.array(c, pa.int32()) for c in zip(*merges))))
        self.db.register("given_merges", pa.table(columns))
        self.db.execute("CREATE TABLE merges AS FROM given_merges")
        # What each token stands for and its id as text, by id.
        tokens = {r: t for t, r in ranks.items()}
        self.token_bytes = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        self.token_ids = pa.array(map(str, range(len(self.token_bytes))), pa.string())
        self.words: dict[str, Encoded] = {}
        self.chunk_ids: dict[str, str] = {}
        self.chunk_bytes: dict[str, bytes] = {}
        self.repeated: set[str] = set()

    def merge(self, words: list[str]) -> None:
        """Encodes and decodes new words."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(b) for b in raw])
        ids = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        ends = np.cumsum(lengths)
        after = np.append(ids[1:], -1).astype(np.int32)
        after[ends - 1] = -1
        symbols = {
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), lengths),
            "pos": (np.arange(len(ids)) - np.repeat(ends - lengths, lengths)).astype(np.int32),
            "token": ids,
            "after": after,
        }
        self.db.register("symbols", pa.table(symbols))
        merged = self.db.execute(MERGE_WORDS).fetchnumpy()
        tokens = pa.array(merged["token"], pa.int32())
        starts = pa.array(np.searchsorted(merged["word"], np.arange(len(raw) + 1)), pa.int32())
        ids = pc.binary_join(pa.ListArray.from_arrays(starts, self.token_ids.take(tokens)), ",")
        decoded = pc.binary_join(pa.ListArray.from_arrays(starts, self.token_bytes.take(tokens)), b"")
        self.words.update(zip(words, map(Encoded, ids.to_pylist(), decoded.to_pylist())))

    def merge_long(self, word: str) -> Encoded:
        """The same for one very long word, whose rounds would each copy all of it."""
        raw, ranks = word.encode(), self.ranks
        ends, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        alive = [True] * len(raw)

        def pair(a: int) -> tuple[int, int, int] | None:
            b = ends[a]
            rank = ranks.get(raw[a : ends[b]]) if b < len(raw) else None
            return None if rank is None else (rank, a, ends[b])

        heap = [p for a in range(len(raw)) if (p := pair(a))]
        heapify(heap)
        while heap:
            rank, a, end = heappop(heap)
            if not alive[a] or pair(a) != (rank, a, end):
                continue
            alive[ends[a]], ends[a] = False, end
            if end < len(raw):
                before[end] = a
            for p in (pair(a), pair(before[a]) if a else None):
                if p:
                    heappush(heap, p)
        pieces = [raw[a : ends[a]] for a in range(len(raw)) if alive[a]]
        return Encoded(",".join(str(ranks[p]) for p in pieces), b"".join(pieces))

    def forget(self) -> None:
        """Makes room for new words.  Those met in several blocks stay, unless they alone take half of it."""
        kept = self.repeated if len(self.repeated) <= REMEMBERED // 2 else set()
        self.words = {w: self.words[w] for c in kept if (w := " " + c) in self.words}
        self.chunk_ids = {c: self.chunk_ids[c] for c in kept}
        self.chunk_bytes = {c: self.chunk_bytes[c] for c in kept}
        self.repeated = set()

    def encode(self, texts: list[str]) -> Iterator[Encoded]:
        """The texts in order."""
        return map(Encoded, *(column.to_pylist() for column in self.encode_column(pa.array(texts, pa.string()))))

    def encode_column(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids and decoded bytes of each text; words not seen before are merged together first."""
        if len(self.words) > REMEMBERED or len(self.chunk_ids) > REMEMBERED:
            self.forget()
        cut = chunks_of(texts)
        starts = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        chunks, which = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        # The first chunk of a text has no space before it; the others get theirs back.
        heads = [SPLIT.findall(chunks[i]) for i in which[starts[:-1]].tolist()]
        which[starts[:-1]] = len(chunks) + np.arange(len(heads))
        inner = np.bincount(which, minlength=len(chunks))[: len(chunks)] > 0
        found = {c for c, used in zip(chunks, inner.tolist()) if used}
        new = found.difference(self.chunk_ids)
        self.repeated |= found - new
        # Plain letters after a space are one word.
        split = {c: [" " + c] if c.isascii() and c.isalpha() else SPLIT.findall(" " + c) for c in new}
        words = {w for part in (split.values(), heads) for listed in part for w in listed if w not in self.words}
        for w in [w for w in words if len(w) > LONGEST]:
            words.remove(w)
            self.words[w] = self.merge_long(w)
        fresh = list(words)
        for i in range(0, len(fresh), BATCH):
            self.merge(fresh[i : i + BATCH])
        for c, listed in split.items():
            self.chunk_ids[c], self.chunk_bytes[c] = self.joined(listed)
        first = [self.joined(listed) for listed in heads]
        # A text that starts with a space has an empty first chunk, which gets no comma.
        there = np.ones(len(which), dtype=bool)
        there[starts[:-1]] = [bool(listed) for listed in heads]
        ends = pa.array(np.append(0, np.cumsum(there))[starts], pa.int32())
        place = pa.array(which[there])
        ids = pa.array([*map(self.chunk_ids.get, chunks), *(h.ids for h in first)], pa.string())
        decoded = pa.array([*map(self.chunk_bytes.get, chunks), *(h.decoded for h in first)], pa.binary())
        return (
            pc.binary_join(pa.ListArray.from_arrays(ends, ids.take(place)), ","),
            pc.binary_join(pa.ListArray.from_arrays(ends, decoded.take(place)), b""),
        )

    def joined(self, words: list[str]) -> Encoded:
        """Words next to each other."""
        if len(words) == 1:
            return self.words[words[0]]
        parts = [self.words[w] for w in words]
        return Encoded(",".join([p.ids for p in parts]), b"".join([p.decoded for p in parts]))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker, kept between its tasks."""
    return ByteBpe(path)


def encode_bytes(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 4_000_000
) -> DataFrame:
    """Encodes whole texts and decodes the ids again.

    One row per document: the id, ``n_tokens``, ``ids`` (decimal, joined by
    commas) and ``decoded`` (the bytes that the ids stand for, equal to the text's
    UTF-8).  Texts are encoded in blocks of about ``block_chars`` characters, so
    that the words of a block share their merges; a longer text is a block of its
    own.  Null and empty texts have no tokens; repeated rows come back as often as
    they stand in ``docs``; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_file)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0))
            start = 0
            while start < len(batch):
                base = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, base + block_chars, side="right")))
                part = batch.slice(start, end - start)
                columns = bpe.encode_column(pc.fill_null(part.column("text"), ""))
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "ids", "decoded"])
                start = end

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, ids string, decoded binary"
    )
    commas = F.length("ids") - F.length(F.replace("ids", F.lit(",")))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(commas + 1).cast("long")
    return found.select(F.col("id").alias(id_col), n_tokens.alias("n_tokens"), "ids", "decoded")
