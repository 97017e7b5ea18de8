"""Licence statements in texts, found by ordered signature rules in plain Spark SQL functions."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases whose every place counts, by the label that they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Label, keyword that stands in every match, and how the licence is named.
#: All in lower case; white space in texts counts as one blank, and for keywords so does a hyphen.
LICENSES = [
    ("mit", "licen", r"\bmit(?: |/x11 |-)licen[cs]e"),
    ("mit-0", "mit ", r"\bmit[- ](?:0|zero|no attribution)(?: licen[cs]e)?"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("0bsd", "bsd", r"(?:zero[- ]clause bsd|0bsd|bsd zero clause)(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:(?:simplified|freebsd|2-clause|two-clause) bsd|bsd[- ]2[- ]clause)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised|3-clause|three-clause) bsd|bsd[- ]3[- ]clause)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:(?:original|4-clause|four-clause) bsd|bsd[- ]4[- ]clause)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[cs]e"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e,? ?(?:version |v)?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: licen[cs]e)?,? ?(?:version |v|-)?2(?:\.0)?\b"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public licen[cs]e,? ?(?:\(gpl\),? ?)?(?:version |v)1(?:\.0)?\b"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e,? ?(?:\(gpl\),? ?)?(?:version |v)2(?:\.0)?\b"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e,? ?(?:\(gpl\),? ?)?(?:version |v)3(?:\.0)?\b"),
    ("gpl-2.0", "gpl", r"\b(?:gnu )?gpl ?(?:version |v|-)?2(?:\.0)?\b"),
    ("gpl-3.0", "gpl", r"\b(?:gnu )?gpl ?(?:version |v|-)?3(?:\.0)?\b"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", r"\b(?:gnu )?gpl\b"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("lgpl", "lgpl", r"\b(?:gnu )?lgpl\b"),
    ("agpl", "agpl", r"\b(?:gnu )?agpl\b"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[cs]e,? ?(?:version |v)2\.1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[cs]e,? ?(?:version |v)3(?:\.0)?\b"),
    ("lgpl-2.1", "lgpl", r"lgpl ?(?:version |v|-)?2\.1"),
    ("lgpl-3.0", "lgpl", r"lgpl ?(?:version |v|-)?3(?:\.0)?\b"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?:,? ?(?:version |v)3(?:\.0)?\b)?"),
    ("agpl-3.0", "agpl", r"agpl ?(?:version |v|-)?3(?:\.0)?\b"),
    ("fdl-1.3", "free documentation", r"(?:gnu )?free documentation licen[cs]e(?:,? ?(?:version |v)1\.3)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e,? ?(?:version |v)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e,? ?(?:version |v)?2\.0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e,? ?(?:-|version |v)?1\.0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e,? ?(?:-|version |v)?2\.0"),
    ("cddl-1.0", "common development", r"common development and distribution licen[cs]e(?:,? ?(?:version |v)?1\.0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e,? ?(?:version |v)?1\.2"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e,? ?(?:version |v)?2(?:\.0)?\b"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?:,? ?(?:-|version |v)? ?1\.0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense\b"),
    ("wtfpl", "wtfpl", r"\bwtfpl\b"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e(?:,? ?(?:version |v)?1\.1)?"),
    ("python-2.0", "python", r"python(?: software foundation)? licen[cs]e"),
    ("php-3.01", "php", r"php licen[cs]e(?:,? ?(?:version |v)?3\.01)?"),
    ("odbl-1.0", "open database", r"open database licen[cs]e(?: \(odbl\))?(?:,? ?(?:version |v)?1\.0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[cs]e"),
    ("public-domain", "public domain", r"\bpublic domain\b"),
    ("cc0-1.0", "cc0", r"\b(?:creative commons )?cc0(?: 1\.0)?(?: universal)?\b"),
    ("proprietary", "all rights reserved", r"\ball rights reserved\b"),
]
_GRANT = r"(?:all rights reserved\W{1,10})?permission is hereby granted, free of charge"
_BSD = r"(?:all rights reserved\W{1,10})?redistribution and use in source and binary forms"
#: Typical sentences of licences: label, keyword, pattern and priority.  The distances
#: keep a match inside one licence; a surer or longer match hides those inside it.
SENTENCES = [
    ("mit", "permission is hereby granted", _GRANT + r"(?!,? to any person (?:or organi[sz]ation|obtaining a copy of the (?:font|unicode)))", 2),
    ("mit-0", "permission is hereby granted", _GRANT + r".{0,500}?furnished to do so\. ", 2),
    ("x11", "permission is hereby granted", _GRANT + r".{0,1300}?except as contained in this notice, the name", 2),
    ("bsl-1.0", "permission is hereby granted", _GRANT + r",? to any person or organi[sz]ation obtaining a copy", 2),
    ("ofl-1.1", "permission is hereby granted", _GRANT + r",? to any person obtaining a copy of the font", 2),
    ("isc", "permission to use", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided", 2),
    ("0bsd", "permission to use", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted\.", 2),
    ("bsd", "redistribution and use", _BSD, 2),
    ("bsd-2-clause", "redistribution and use", _BSD + r".{0,700}?provided with the distribution\.\W{1,20}this software is provided", 2),
    ("bsd-3-clause", "redistribution and use", _BSD + r".{0,900}?neither the names? of", 2),
    ("bsd-4-clause", "redistribution and use", _BSD + r".{0,700}?all advertising materials mentioning.{0,400}?neither the names? of", 3),
    ("apache-2.0", "you may not use this file", r"you may not use this file except in compliance with the licen[cs]e", 2),
    ("apache-2.0", "each contributor hereby grants", r"subject to the terms and conditions of this licen[cs]e, each contributor hereby grants to you a perpetual", 2),
    ("gpl", "take away your freedom", r"designed to take away your freedom to share and change", 2),
    ("zlib", "in no event will the authors", r"in no event will the authors be held liable for any damages arising from the use of this software", 2),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain", 4),
]
#: Creative Commons terms by their short form; each has the versions below.
CC_TERMS = {
    "by": "attribution",
    "by-sa": r"attribution[- ]share ?alike",
    "by-nc": r"attribution[- ]non-?commercial",
    "by-nd": r"attribution[- ]no ?deriv(?:ative|ativework)s?",
    "by-nc-sa": r"attribution[- ]non-?commercial[- ]share ?alike",
    "by-nc-nd": r"attribution[- ]non-?commercial[- ]no ?deriv(?:ative|ativework)s?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: One of these words, or this pattern, stands in every text that a rule matches, however its lines are broken.
HINTS = ("licen", "spdx", "bsd", "apache", "gpl", "wtfpl", "domain", "cc0", "commons", "reserved", "hereby", "redistribution", "freedom", "liable")
SPACED_HINTS = r"cc[-\s]+by|mit[-\s]+(?:0|zero|no\s)"

#: How a name may stand in a text, surest first, with the weight it gives the label.
FORMS = [
    (4, 1.0, r"spdx-license-identifier: ?{id}\b"),
    (3, 0.95, r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the |a )?(?:terms of the )?{name}"),
    (1, 0.6, "{name}"),
]


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float


def signature_rules() -> list[Rule]:
    """Every licence in every form, Creative Commons with all its versions, and the typical sentences."""
    names = list(LICENSES)
    for version in CC_VERSIONS:
        for short, terms in CC_TERMS.items():
            spelled, number = short.replace("-", "[- ]"), version.replace(".", r"\.")
            names.append((f"cc-{short}-{version}", "cc by", rf"\bcc[- ]{spelled}[- ]{number}"))
            names.append((f"cc-{short}-{version}", "creative commons", rf"creative commons {terms}(?: {number}\b| version {number}\b)"))
    return [
        Rule(label, "spdx" if "{id}" in form else keyword, form.format(name=name, id=label.replace(".", r"\.")), priority, weight)
        for priority, weight, form in FORMS
        for label, keyword, name in names
    ] + [Rule(label, keyword, pattern, priority, 0.9) for label, keyword, pattern, priority in SENTENCES]


def statements(texts: DataFrame) -> DataFrame:
    """Licence statements in ``texts``: one row per ``id`` and ``text_hash`` that has any.

    ``plain`` is the text in lower case with single blanks, and ``found`` holds start,
    end, label, priority and weight of each statement, in order.  A rule's pattern
    only runs where its keyword stands.  A match inside that of a surer rule, or
    inside a longer one of the same priority, is dropped: matches are sorted by
    start, longer ones first, so whatever may hold one comes before it, and one
    sweep suffices however many a text has.
    """
    known = signature_rules()
    rules = F.array(*[F.struct(F.lit(i).alias("rule"), *[F.lit(v).alias(k) for k, v in r._asdict().items()]) for i, r in enumerate(known)])
    loose = F.array(F.translate("plain", "-", " "))
    likely = F.flatten(F.transform(loose, lambda t: F.filter(rules, lambda r: F.contains(t, r["keyword"]))))
    # Each match starts where the parts of the text before it end.
    pattern = F.col("rule.pattern")
    found = F.regexp_extract_all("plain", pattern, F.lit(0))
    lengths = F.arrays_zip(
        F.transform(F.split("plain", pattern, -1), F.length).alias("before"), F.transform(found, F.length).alias("length")
    )
    text = ["id", "text_hash"]
    matches = (
        texts.select(*text, "plain", F.explode(likely).alias("rule"))
        .select(*text, "rule.rule", "rule.label", "rule.priority", "rule.weight", F.posexplode(lengths).alias("n", "part"))
        .where("part.length is not null")
        .repartition(*text)
        .dropDuplicates([*text, "rule", "n"])
    )
    so_far = Window.partitionBy(*text, "rule").orderBy("n")
    spans = matches.withColumn("end", F.sum(F.col("part.before") + F.col("part.length")).over(so_far))
    spans = spans.withColumn("start", F.col("end") - F.col("part.length"))
    # Grows with the end and, at equal ends, with an earlier start.
    extent = F.shiftleft("end", 32) - F.col("start")
    earlier = Window.partitionBy(*text).orderBy("start", F.desc("end"), F.desc("priority")).rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({r.priority for r in known})
    spans = spans.select("*", *[F.max(F.when(F.col("priority") == p, extent)).over(earlier).alias(f"reach{p}") for p in levels])
    inside = [
        F.when(F.col("priority") == p, F.col(f"reach{p}") > extent).when(F.col("priority") < p, F.col(f"reach{p}") >= extent)
        for p in levels
    ]
    outermost = spans.where(~reduce(Column.__or__, [F.coalesce(x, F.lit(False)) for x in inside]))
    span = F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "label", "priority", "weight")
    return outermost.groupBy(*text).agg(F.array_sort(F.collect_list(span)).alias("found"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence statements.

    Columns: the id; ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the
    number and the first and last place of the ``PHRASES``, in words from 0 (null
    without any); ``base_labels``; ``labels``, those and the labels of all
    ``statements`` found by the signature rules, sorted and joined by commas;
    ``score``, how sure the surest of them is; and ``statements``, whose start and
    end count characters of the text in lower case with single blanks.

    Null and empty texts have no words and no labels; repeated rows come back as
    often as they stand in ``docs``; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    # Nearly all texts name no licence: what follows is computed for the others.
    named = reduce(Column.__or__, [F.contains("low", F.lit(k)) for k in HINTS]) | F.rlike("low", F.lit(SPACED_HINTS))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lowered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lower(F.col(text_col)).alias("low"))
    rows = lowered.select(
        "id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(named, F.translate(F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" ")), upper, lower)).alias("words"),
    )
    plain = F.regexp_replace(F.translate("text", upper, lower), r"\s+", " ")
    found = statements(lowered.where(named).select("id", F.xxhash64("text").alias("text_hash"), plain.alias("plain")))
    found = found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "found")

    def count(part: Column) -> Column:
        """Words in a stretch of ``words``, each of which has a blank on either side."""
        return F.expr("0L") + F.floor((F.length(part) - F.length(F.replace(part, F.lit(" ")))) / 2)

    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        spaced = f" {phrase.replace(' ', '  ')} "
        n = F.floor((F.length("words") - F.length(F.replace("words", F.lit(spaced)))) / len(spaced))
        there = F.contains("words", F.lit(spaced))
        places.append(F.coalesce(n, F.lit(0)))
        firsts.append(F.when(there, count(F.substring_index("words", spaced, 1))))
        after = count(F.substring_index("words", spaced, -1))
        lasts.append(F.when(there, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    rows = rows.select(
        "id",
        "text_hash",
        "n_words",
        reduce(Column.__add__, places).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base"),
    )
    rows = rows.join(found, rows["id"].eqNullSafe(found["_id"]) & (rows["text_hash"] == found["_hash"]), "left")
    found = F.coalesce("found", F.array())
    all_labels = F.array_sort(F.array_union("base", F.transform(found, lambda s: s["label"])))
    weights = F.array_union(F.transform(found, lambda s: s["weight"]), F.transform("base", lambda _: F.lit(0.6)))
    return rows.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(all_labels, ",").alias("labels"),
        F.coalesce(F.array_max(weights), F.lit(0.0)).alias("score"),
        found.alias("statements"),
    )
