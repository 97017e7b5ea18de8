"""Language identification that fuses text, declared language and address."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage

UNKNOWN = "und"
#: Buckets for hashed letter trigrams, and how many trigrams a long text counts for:
#: neighbouring ones depend on each other, so more of them prove little more.
BUCKETS, MOST_TRIGRAMS = 1 << 15, 200


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() and not 0xD800 <= c < 0xE000 for c in range(1 << 16)])


def trigrams(text: str | None) -> np.ndarray:
    """Hashed trigrams of the letters; whatever lies between words is one blank."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype="<u4")
    letter = _letters()[np.minimum(code, 0xFFFF)] | (code > 0xFFFF)
    code = np.where(letter, code, 32)
    code = code[letter | np.append(letter[1:], False)].astype(np.uint64)
    mixed = code[:-2] * 0x9E3779B1 + code[1:-1] * 0x85EBCA77 + code[2:] * 0xC2B2AE3D
    return ((mixed ^ (mixed >> np.uint64(15))) % BUCKETS).astype(np.int64)


def fit_trigrams(samples: Iterable[tuple[str, str | None]]) -> tuple[list[str], np.ndarray]:
    """Languages, and log-likelihoods by trigram; the last column is any other text."""
    counts: dict[str, np.ndarray] = {}
    for language, text in samples:
        found = counts.setdefault(language, np.full(BUCKETS, 0.1))
        found += np.bincount(trigrams(text), minlength=BUCKETS)
    languages = sorted(counts)
    columns = [np.log(counts[x] / counts[x].sum()) for x in languages]
    return [*languages, UNKNOWN], np.stack([*columns, np.full(BUCKETS, -np.log(BUCKETS))], axis=1)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, declared: Column, per_language: int) -> list[tuple[str, str]]:
    """Up to ``per_language`` texts of each declared language, chosen by a hash of the id."""
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    thin = docs.select(declared.alias("language"), F.col(id_col).alias("id")).dropna()
    chosen = thin.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    texts = docs.select(declared.alias("language"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(chosen.drop("n").distinct(), ["language", "id"], "left_semi").orderBy("language", "id")
    return [(r["language"], r["text"]) for r in rows.select("language", "text").toLocalIterator()]


def markup_language(html: Column) -> Column:
    """The primary language that a page declares in its ``html`` tag, or null."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.when(found != "", F.lower(found))


def address_host(url: Column) -> Column:
    """The host of an address in lower case; a bare name is its own host."""
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))


def identify_language(
    docs: DataFrame,
    declared: Column,
    address: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_language: int = 300,
    strength: float = 20.0,
) -> DataFrame:
    """One row per document: ``language``, ``confidence`` and ``accepted``.

    Bayes' rule joins four pieces of evidence: letter trigrams of the whole text,
    under models fitted to at most ``per_language`` texts of each declared
    language; the declared language, as reliable as it proves to be over all
    documents; and a prior for the host, smoothed with ``strength`` documents
    towards that of its address suffix, which in turn leans on the whole corpus.
    The counts behind them come from grouped aggregations over all documents.

    ``und`` stands for text in none of the known languages and for text without
    three letters; only such documents are not ``accepted``.  The known languages
    are those that some row declares.  Where no row declares any, texts can't be
    judged: all with three letters are ``und`` with confidence 0, and accepted.
    Null, blank and ``und`` as declared language and null addresses say nothing.  Repeated rows come back as often as they
    stand in ``docs``; an empty table gives an empty result.  ``text_hash`` tells
    apart rows that share an id.
    """
    declared = F.lower(F.trim(declared))
    declared = F.when(~declared.isin("", UNKNOWN), declared)
    languages, table = fit_trigrams(labelled_sample(docs, id_col, text_col, declared, per_language))
    n = len(languages)
    judged = n > 1

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[float] | None:
            found = trigrams(text)
            if not len(found):
                return None
            return (table[found].sum(axis=0) * (min(len(found), MOST_TRIGRAMS) / len(found))).tolist()

        return pd.Series([of(t) for t in texts])

    host = address_host(address)
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.coalesce(declared, F.lit("")).alias("declared"),
            F.coalesce(host, F.lit("")).alias("host"),
            evidence(F.col(text_col)).alias("text"),
        )
    ).withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))

    guess = F.array_position("text", F.array_max("text"))
    votes = [F.sum(F.when(guess == i + 1, 1.0).otherwise(0.0)).alias(f"n{i}") for i in range(n)]
    seen = [F.col(f"n{i}") for i in range(n)]
    hosts = rows.groupBy("host", "suffix").agg(*votes)
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]
    total = [x or 0.0 for x in hosts.agg(*sums).first()]
    whole = [(x + 1) / (sum(total) + n) for x in total]

    def smoothed(towards: list[Column]) -> list[Column]:
        size = sum(seen, F.lit(strength))
        return [(x + strength * p) / size for x, p in zip(seen, towards)]

    suffixes = hosts.groupBy("suffix").agg(*sums)
    suffixes = suffixes.select("suffix", F.array(*smoothed([F.lit(p) for p in whole])).alias("wide"))
    priors = hosts.join(suffixes, "suffix").select("host", F.array(*smoothed([F.col("wide")[i] for i in range(n)])).alias("prior"))
    # How often each language is declared so: one row per declared value.
    reliable = rows.groupBy("declared").agg(*votes).select(
        "declared",
        F.array(*[F.when(F.col("declared") == "", 1.0).otherwise((x + 1) / (t + n)) for x, t in zip(seen, total)]).alias("said"),
    )
    scores = F.transform(F.arrays_zip("text", "prior", "said"), lambda x: x["text"] + F.log(x["prior"]) + F.log(x["said"]))
    best = F.array_max("score")
    share = 1 / F.aggregate("score", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    names = F.array(*[F.lit(x) for x in languages])
    language = F.coalesce(F.get(names, F.array_position("score", best).cast("int") - 1), F.lit(UNKNOWN))
    return (
        rows.join(priors, "host")
        .join(reliable, "declared")
        .withColumn("score", scores)
        .select(
            F.col("id").alias(id_col),
            language.alias("language"),
            F.coalesce(share, F.lit(0.0)).alias("confidence") if judged else F.lit(0.0).alias("confidence"),
            (language != UNKNOWN if judged else F.col("text").isNotNull()).alias("accepted"),
            "text_hash",
        )
    )


def keep_known_languages(docs: DataFrame, declared: Column, address: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all its columns, without the documents in no known language.

    Where no row declares a language, only texts without three letters go.
    """
    found = identify_language(docs, declared, address, id_col, text_col).where("not accepted")
    gone = found.select(F.col(id_col).alias("_gone_id"), F.col("text_hash").alias("_gone_text")).distinct()
    same = docs[id_col].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs[text_col]) == gone["_gone_text"])
    return docs.join(gone, same, "left_anti")
