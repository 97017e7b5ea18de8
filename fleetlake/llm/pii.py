"""Personal data in texts: fixed patterns, and labels and contexts learned from what they find."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Labels known from the start to announce a secret; more are learned.
SEED_LABELS = {"token": "secret", "password": "secret", "api_key": "secret"}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An identifier after a label: up to two words closed by a colon, equals or number sign.
LABELLED = re.compile(
    r"""(?<![\w-])((?:[^\W\d][\w-]{0,30}\x20)?[^\W\d][\w-]{0,30})\x20?[:=#]\x20?["']?([A-Za-z0-9+_][\w.@+/-]{4,}\w)"""
)
#: A run of signs that an identifier may have, with a digit in it.
NUMBERED = re.compile(r"(?<![\w.@+/-])[A-Za-z_.@+/-]*+[0-9][\w.@+/-]*+")
#: How many characters around an identifier are searched for the words next to it.
NEAR = 60

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first; each starts as far left of its @ as it may."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def fixed_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by place and kind."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdecimal, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled(text: str, spans: list[Span]) -> list[dict]:
    """What follows a label, with the kind where a fixed pattern knows it.

    Without such a kind or two digits it may be any word: it has no ``instance``, so
    that nothing is learned from it, and counts only if its label is trusted.
    """
    if not any(c in text for c in ":=#"):
        return []
    rows, at = [], 0
    for m in LABELLED.finditer(text):
        start, end = m.span(2)
        # Both go from left to right: what ends before this place is over for good.
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        near = takewhile(lambda s: s[1] < end, (spans[i] for i in range(at, len(spans))))
        kind = next((k for k, _, b in near if start < b), None)
        label = m[1].lower()
        instance = m[2].lower() if kind or sum(map(str.isdigit, m[2])) >= 2 else None
        rows.append({"labels": list({label, label.rpartition(" ")[2]}), "instance": instance, "kind": kind, "start": start, "end": end})
    return rows


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two and three words before a place and the two after it, with ``_`` for the place.

    Signs and numbers that stand alone are no words.
    """
    before, after = text[max(0, start - NEAR) : start].lower().split(), text[end : end + NEAR].lower().split()
    if start > NEAR:
        del before[:1]
    if end + NEAR < len(text):
        del after[-1:]
    before, after = ([w for w in words if any(map(str.isalpha, w))] for words in (before, after))
    found = [" ".join([*before[-n:], "_"]) for n in (2, 3) if len(before) >= n]
    return found + [" ".join(["_", *after[:2]])] if len(after) >= 2 else found


def in_context(text: str, spans: list[Span]) -> list[dict]:
    """Known personal data and other identifiers with two digits, each with the words around it."""
    places = [(start, end, kind) for kind, start, end in spans]
    at, reach = 0, 0
    for m in NUMBERED.finditer(text):
        word = m[0].rstrip(".@+/-")
        end = m.start() + len(word)
        start = end - len(word.lstrip(".@/-"))
        while at < len(spans) and spans[at][1] < end:
            reach = max(reach, spans[at][2])
            at += 1
        if start >= reach and end - start >= 6 and sum(map(str.isdigit, word)) >= 2:
            places.append((start, end, None))
    rows = [{"labels": contexts(text, a, b), "instance": text[a:b].lower(), "kind": kind, "start": a, "end": b} for a, b, kind in places]
    return [row for row in rows if row["labels"]]


def learned_labels(
    mentions: DataFrame, seeds: dict[str, str], least: float = 0.7, support: int = 3
) -> DataFrame:
    """``label`` and ``kind`` of the labels and contexts that reliably announce personal data.

    ``mentions`` (label, instance or null, kind or null) form a graph.  Known instances
    vouch for the labels that announce them, and trusted labels for their other
    instances, in turn.  A label's score is the mean over its distinct instances,
    with one unknown instance added for doubt; one below ``support`` instances needs to be a seed.
    Scores only ever rise; the search ends when they rest, to three digits.
    """
    spark = mentions.sparkSession
    edges = cut_lineage(mentions.where("instance is not null").groupBy("label", "instance").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("label").agg(F.count("*").alias("size"))
    given = spark.createDataFrame(list(seeds.items()) or [("", "")], "label string, kind string")
    trusted = given.withColumn("score", F.lit(1.0))
    known = edges.where("kind is not null").select("instance", "kind").distinct().withColumn("weight", F.lit(1.0))
    before = None
    while True:
        told = edges.select("label", "instance").join(trusted, "label").select("instance", "kind", F.col("score").alias("weight"))
        weights = known.unionByName(told).groupBy("instance", "kind").agg(F.max("weight").alias("weight"))
        scores = edges.select("label", "instance").join(weights, "instance").groupBy("label", "kind").agg(F.sum("weight").alias("sum"))
        learned = scores.join(sizes, "label").where(F.col("size") >= support).select(
            "label", "kind", (F.col("sum") / (F.col("size") + 1)).alias("score")
        )
        trusted = cut_lineage(learned.where(F.col("score") >= least).unionByName(given.withColumn("score", F.lit(1.0))))
        state = trusted.agg(F.count("*"), F.bit_xor(F.xxhash64("label", "kind", F.round("score", 3)))).first()
        if state == before:
            break
        before = state
    return trusted.groupBy("label").agg(F.max_by("kind", "score").alias("kind"))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seeds: dict[str, str] = SEED_LABELS
) -> DataFrame:
    """One row per document: ``base`` and ``learned``, arrays of (kind, start, end).

    ``base`` holds what the fixed patterns find in the whole text.  Those finds
    seed a search for labels such as ``passport no:`` that announce personal data
    again and again, and for words around it that do, as in ``my number is``.  What
    follows a label so learned, and identifiers with two digits among such words,
    are in ``learned`` unless a base span covers part of them.  Places count code points, ends excluded.
    Null and empty texts have no spans; repeated rows come back as often as they
    stand in ``docs``; an empty table gives an empty result.  ``text_hash`` tells
    apart rows that share an id.
    """
    span = "struct<kind:string,start:long,end:long>"
    mention = "struct<labels:array<string>,instance:string,kind:string,start:long,end:long>"

    @F.pandas_udf(f"base array<{span}>, mentions array<{mention}>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = fixed_spans(text or "")
            rows.append(([dict(zip(("kind", "start", "end"), s)) for s in base], labelled(text or "", base) + in_context(text or "", base)))
        return pd.DataFrame(rows, columns=["base", "mentions"])

    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), spans(F.col(text_col)).alias("s"))
    found = cut_lineage(found.select("id", "text_hash", "s.*").withColumn("row", F.monotonically_increasing_id()))
    mentions = found.select("row", F.explode("mentions").alias("m"))
    mentions = mentions.select("row", F.explode("m.labels").alias("label"), "m.instance", "m.kind", "m.start", "m.end")
    labels = learned_labels(mentions, seeds)
    more = (
        mentions.where("kind is null").drop("kind").join(labels, "label")
        .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("more"))
    )
    learned = F.transform(F.coalesce("more", F.array()), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return found.join(more, "row", "left").select(
        F.col("id").alias(id_col), "text_hash", "base", learned.cast(f"array<{span}>").alias("learned")
    )


def in_order(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind as listed, joined by commas."""
    listed = F.array(*[F.lit(k) for k in KINDS])

    def key(s: Column) -> Column:
        place = F.array_position(listed, s["kind"])
        return F.struct(s["start"], F.when(place == 0, len(KINDS) + 1).otherwise(place), s["kind"].alias("kind"), s["end"].alias("end"))

    def spelled(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"], s["end"])

    return F.array_join(F.transform(F.array_sort(F.transform(spans, key)), spelled), ",")


def masked(text: str, spans: list[dict]) -> str:
    """``text`` with each span, or run of overlapping ones, replaced by its kind."""
    parts, end = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= end:
            parts += [text[end : s["start"]], f"[{s['kind'].upper()}]"]
        end = max(end, s["end"])
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all its columns and rows, with personal data in the text replaced by its kind."""
    found = find_personal_data(docs, id_col, text_col).select(
        F.col(id_col).alias("_found_id"), F.col("text_hash").alias("_found_text"), F.concat("base", "learned").alias("_spans")
    )
    found = found.where(F.size("_spans") > 0).dropDuplicates(["_found_id", "_found_text"])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else masked(t, s) for t, s in zip(texts, spans)])

    same = docs[id_col].eqNullSafe(found["_found_id"]) & (F.xxhash64(docs[text_col]) == found["_found_text"])
    return docs.join(found, same, "left").select(
        *[mask(docs[c], "_spans").alias(c) if c == text_col else docs[c] for c in docs.columns]
    )
