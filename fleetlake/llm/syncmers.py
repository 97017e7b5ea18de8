"""Document fingerprints from closed syncmers."""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length in bytes of an anchor and of the substring that decides, and anchors kept at least.
K, S, ANCHORS = 24, 8, 64
#: Every anchor whose hash (its upper half) is below this is kept, one in 64: long texts keep
#: more anchors, so a passage that two of them share is seen whatever surrounds it.
ALWAYS = 1 << 26
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def syncmers(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the closed syncmers of ``raw``.

    A K-byte substring is one if the least of its S-byte substrings stands at its
    start or end.  That depends on nothing around it, so a passage has the same
    anchors wherever it stands.  A shorter text is a single anchor.
    """
    if len(raw) < K:
        whole = hashlib.blake2b(raw, digest_size=8).digest()
        return np.frombuffer(whole, dtype="<u8"), np.zeros(1, dtype=np.int64)
    code = np.frombuffer(raw, dtype=np.uint8).astype(np.uint64)
    n = len(code) - S + 1
    inner = np.zeros(n, dtype=np.uint64)
    for i in range(S):
        inner |= code[i : i + n] << np.uint64(8 * i)
    value = _mixed(inner)
    least, width = value, 1
    while width < K - S + 1:
        step = min(width, K - S + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    last = value[K - S :]
    at = np.flatnonzero((value[: len(least)] == least) | (last == least))
    return _mixed(inner[at] ^ _mixed(inner[at + S] ^ _mixed(inner[at + K - S]))), at


def fingerprint(text: str) -> bytes:
    """The anchors of least hash with their places, each twice four bytes, by hash.

    These are all anchors below ``ALWAYS``, and at least ``ANCHORS`` where there are as many.
    """
    value, at = syncmers(text.encode())
    value = value >> np.uint64(32)
    if len(value) > 4 * ANCHORS:
        # Sort only the least hashes, unless repeats leave too few different ones.
        near = value <= max(np.partition(value, 4 * ANCHORS - 1)[4 * ANCHORS - 1], np.uint64(ALWAYS))
        if len(np.unique(value[near])) >= ANCHORS:
            value, at = value[near], at[near]
    value, first = np.unique(value, return_index=True)
    kept = max(ANCHORS, int(np.searchsorted(value, ALWAYS)))
    pairs = np.stack([value[:kept], at[first[:kept]].astype(np.uint64)], axis=1)
    return pairs.astype("<u4").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of text that two documents have in common and in the same order, 0 to 1.

    Of the hashes so small that both fingerprints would hold them, those in both
    count, as far as their places rise in both.
    """
    if one == other:
        return 1.0
    a, b = (dict(np.frombuffer(x, dtype="<u4").reshape(-1, 2).tolist()) for x in (one, other))
    # A fingerprint with fewer than ANCHORS holds all anchors of its text.
    bound = min((max(ALWAYS - 1, *x) for x in (a, b) if len(x) >= ANCHORS), default=1 << 32)
    union = [h for h in a.keys() | b.keys() if h <= bound]
    shared = sorted((a[h], b[h]) for h in union if h in a and h in b)
    rising: list[int] = []
    for _, place in shared:
        i = bisect_left(rising, place)
        rising[i : i + 1] = [place]
    return 2 * len(rising) / (len(union) + len(rising)) if rising else 0.0


def syncmer_fingerprint(text: Column) -> Column:
    """The fingerprint of each text as base64; null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([base64.b64encode(fingerprint(t or "")).decode() for t in texts], dtype=object)

    return of(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Estimated share of text in common, from two columns of fingerprints."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(base64.b64decode(x), base64.b64decode(y)) for x, y in zip(a, b)], dtype=float)

    return of(one, other)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and its ``fingerprint``.

    Equal texts have equal fingerprints.  Null counts as empty; texts too short for
    an anchor are one as a whole; repeated rows come back as often as they stand in
    ``docs``; an empty table gives an empty result.
    """
    return docs.select(F.col(id_col), syncmer_fingerprint(F.col(text_col)).alias("fingerprint"))
