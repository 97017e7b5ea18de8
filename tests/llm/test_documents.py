"""Operators on small tables made up here, against brute-force versions and exact round trips."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import (
    byte_bpe, exact_dedup, html_text, language, licenses, packing, pii, repeats, simhash, syncmers, word_tokens,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, id string, bits int"
WORDS = "the river runs past an old mill where two brothers once ground corn for every farm in that valley".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ","]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty, blank, very long, repeated and nearly equal texts."""
    long = prose(1, 30_000)
    near = prose(2, 900)
    return [None, "", "", "  \n ", "a", "é" * 300, "é" * 300, long, near, near + " end", near, "x" * 3000, prose(3, 50), "😀 ok\x00", "A B c"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "host.example", "k", "x", 1) for i, t in enumerate(odd_texts())]
    rows += [rows[8], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(docs, keep):
    groups = defaultdict(list)
    for i, text in rows_of(docs):
        groups[text].append(i)
    found = exact_dedup.exact_copies(docs, keep=keep, runs=10, fan_in=3).collect()
    assert len(found) == docs.count()
    by_text = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = defaultdict(int)
    for r in found:
        ids = by_text[r["text_sha256"]]
        known = [i for i in ids if i is not None]
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == ((min if keep == "smallest" else max)(known) if known else None)
        kept[r["text_sha256"]] += r["kept"]
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert set(kept.values()) == {1}
    left = exact_dedup.drop_exact_copies(docs, keep=keep)
    assert left.columns == docs.columns and left.count() == len(groups)


def naive_fingerprint(text: str) -> int:
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], distance: int) -> list[int]:
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_near_duplicates(docs):
    rows = rows_of(docs)
    marks = [naive_fingerprint(t) for _, t in rows]
    label = components(marks, 4)
    smallest = {x: min((i for (i, _), y in zip(rows, label) if y == x and i is not None), default=None) for x in label}
    expected = sorted((str(i), f"{m:016x}", str(smallest[x])) for (i, _), m, x in zip(rows, marks, label))
    found = simhash.near_duplicates(docs).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in found) == expected


@pytest.mark.parametrize("group_rows", [3, 50_000])
def test_near_links_find_every_chain(spark, group_rows):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        x = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            x ^= 1 << bit
        values.append(x)
    values = sorted(set(values))
    signed = {v - (1 << 64) if v >> 63 else v: i for i, v in enumerate(values)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 4, group_rows).collect()
    label = list(range(len(values)))
    for r in links:
        a, b = label[signed[r["a"]]], label[signed[r["b"]]]
        label = [min(a, b) if x in (a, b) else x for x in label]
    assert label == components(values, 4)


def test_packing_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    found = packing.pack_documents(docs, path, capacity=256).collect()
    texts, pieces = defaultdict(list), defaultdict(list)
    for i, text in rows_of(docs):
        texts[i].append(b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(text, add_special_tokens=False).ids, 0]))
    for r in found:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["piece"], bytes(r["ids"])))
    for i, expected in texts.items():
        assert sorted(pieces[i]) == sorted((k, t[s : s + 1024]) for t in expected for k, s in enumerate(range(0, len(t), 1024)))
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(r["length"] for r in found) / 256 + 1


def test_word_tokens_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    signs = [*"aaeeiostnrlABCz019_''.,-<|>!#*$&;  \n\t\r\x00\x1cçñœŒİıſŉÿ×÷ªµ²中ΣσΏ😀́ ", "'s", "'RE", "<|endoftext|>"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000))]
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for block_bytes in (1, 1000, 16_000_000):
        found = word_tokens.word_tokens(path).encode(pa.array(texts), block_bytes)
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == expected


def test_crossover_keeps_every_document():
    import numpy as np

    rng = random.Random(3)
    counts = np.bincount([rng.randint(1, 100) for _ in range(5000)], minlength=101)
    one, other = packing.best_fit(counts.copy(), rng), packing.best_fit(counts.copy(), rng)
    child = packing.crossover(one, other, counts, rng)
    assert all(sum(p) <= 100 for p, _ in child)
    assert np.array_equal(np.bincount([x for p, n in child for x in p * n], minlength=101), counts)


def test_byte_bpe_equals_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.byte_bpe(path)
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "1", "'s", "日", "!", " ", "\t", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(500)] + ["a" * 5000, "!?" * 900]
    for text, found in zip(texts, bpe.encode(texts)):
        assert found.ids == ",".join(map(str, exact.encode_ordinary(text)))
    expected = sorted((len(exact.encode_ordinary(t)), t.encode()) for _, t in rows_of(docs))
    assert sorted((r["n_tokens"], bytes(r["decoded"])) for r in byte_bpe.encode_bytes(docs, path).collect()) == expected


def test_byte_bpe_merges_common_words_once(monkeypatch):
    """Words met in several blocks are still known after room was made for others."""
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 40)
    bpe = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    merged = []
    merge = bpe.merge
    monkeypatch.setattr(bpe, "merge", lambda words: (merged.extend(words), merge(words)))
    for block in range(12):
        text = "a " + " ".join(WORDS[:8] + [f"rare{chr(97 + block)}{chr(97 + i)}" for i in range(10)])
        assert [found.decoded for found in bpe.encode([text])] == [text.encode()]
    assert merged.count(" " + WORDS[1]) == 1 and len(bpe.words) <= 60


@pytest.mark.parametrize("crowd", [1, 20_000])
def test_repeats_removed_exactly(spark, docs, crowd):
    common = prose(7, 60)
    extra = [(100 + i, prose(20 + i, 30) + common[: 150 + 20 * i] + prose(40 + i, 30), *[None] * 5) for i in range(12)]
    docs = docs.where("length(text) < 9000 or text is null").unionByName(spark.createDataFrame(extra, SCHEMA))
    rows = [(i, t.encode()) for i, t in rows_of(docs)]
    starts = defaultdict(list)
    for k, (_, raw) in enumerate(rows):
        for p in range(len(raw) - 199):
            starts[raw[p : p + 200]].append((k, p))
    gone = [bytearray(len(raw)) for _, raw in rows]
    for places in starts.values():
        for k, p in places if len(places) > 1 else ():
            gone[k][p : p + 200] = b"\1" * 200
    expected = [(str(i), len(raw), sum(g), len(re.findall(b"\1+", g)), bytes(c for c, x in zip(raw, g) if not x)) for (i, raw), g in zip(rows, gone)]
    found = repeats.remove_repeats(docs, crowd=crowd).collect()
    assert sorted((str(r[0]), r[1], r[2], r[3], bytes(r[4])) for r in found) == sorted(expected)


def test_syncmer_fingerprints(docs):
    found = {(r["doc_id"], r["fingerprint"]) for r in syncmers.fingerprint_documents(docs).collect()}
    assert len({f for i, f in found if i in (5, 6)}) == 1
    text, other = prose(1, 2000), prose(9, 2000).upper()
    half = text[: len(text) // 2] + other[: len(text) // 2]
    one = syncmers.fingerprint(text)
    assert syncmers.likeness(one, one) == 1 and syncmers.likeness(one, syncmers.fingerprint(other)) < 0.1
    assert 0.2 < syncmers.likeness(one, syncmers.fingerprint(half)) < 0.8
    value, at = syncmers.syncmers(text.encode())
    shifted, moved = syncmers.syncmers(b"before " + text.encode())
    assert set(zip(value.tolist(), (at + 7).tolist())) <= set(zip(shifted.tolist(), moved.tolist()))


def test_language_on_held_out_texts(spark):
    # Made-up text of two artificial languages; one row is in neither.
    parts = {"aa": "ka lo mi tu pe sa".split(), "bb": "schr einz ungk heit zwor".split()}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(30)), x, f"{x}.example", *[None] * 3)
            for i in range(60) for x in parts]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    rows += [(900, rows[0][1], "bb", None, *[None] * 3), (901, "привет мир " * 20, None, "aa.example", *[None] * 3),
             (902, None, "aa", None, *[None] * 3), (903, "42", None, None, *[None] * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in language.identify_language(docs, docs["lang"], docs["source"], per_language=20).collect()}
    assert all(found[n]["language"] == rows[n][2] and found[n]["accepted"] for n in range(120))
    assert found[900]["language"] == "aa"
    assert [found[n]["accepted"] for n in (901, 902, 903)] == [False] * 3
    assert language.keep_known_languages(docs, docs["lang"], docs["source"]).count() == len(rows) - 3


@pytest.mark.parametrize("lang", [None, " ", "und"])
def test_texts_stay_where_no_language_is_declared(spark, lang):
    rows = [(i, prose(i, 40), lang, "a.example", *[None] * 3) for i in range(5)] + [(5, "42", lang, None, *[None] * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in language.identify_language(docs, docs["lang"], docs["source"]).collect()}
    assert [tuple(found[i])[1:4] for i in range(6)] == [("und", 0.0, True)] * 5 + [("und", 0.0, False)]
    assert sorted(r["doc_id"] for r in language.keep_known_languages(docs, docs["lang"], docs["source"]).collect()) == [*range(5)]


def test_declared_language_and_host(spark):
    pages = spark.createDataFrame([('<!doctype html><HTML class=x lang="de-AT">', "https://u@Www.example.DE:80/a")], "html string, url string")
    row = pages.select(language.markup_language(pages["html"]), language.address_host(pages["url"])).first()
    assert tuple(row) == ("de", "www.example.de")


def test_personal_data(spark):
    # All identifiers here are made up for the test.
    learned = [f"note {i}\nmember no: m{i}x77q, mail: u{i}@a.example" for i in range(4)]
    known = [f"member no: u{i}@a.example" for i in range(30)]
    text = "a@b.co%d@e.f 1.2.3.4.5 999.1.1.1 or 4111 1111 1111 1111 +1 (555) 010-9999 token = \"ab12cd34ef\""
    rows = [(i, t, *[None] * 5) for i, t in enumerate([text, None, "", *learned, *known])]
    found = {r["doc_id"]: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    spans = [(s["kind"], text[s["start"] : s["end"]]) for s in found[0]["base"]]
    assert spans == [("email", "a@b.co"), ("email", "%d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [s["kind"] for s in found[0]["learned"]] == ["secret"]
    assert found[1]["base"] == found[2]["base"] == []
    assert all([s["kind"] for s in found[i]["learned"]] == ["email"] for i in range(3, 7))
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert masked[0].endswith('[CARD] [PHONE] token = "[SECRET]"') and masked[1] is None and masked[2] == ""


def test_personal_data_in_learned_contexts(spark):
    # All identifiers here are made up for the test.
    texts = ["password = correcthorse", "Hello, my member number is M1X77Q.", "K2Y88R is how members reach me", "the room number was B1X77Q", "colour: turquoise"]
    texts += [f"Hello, my member number is u{i}@a.example." for i in range(12)] + [f"u{i}@b.example is how members reach me" for i in range(12)]
    docs = spark.createDataFrame([(i, t, *[None] * 5) for i, t in enumerate(texts)], SCHEMA)
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(5)] == [
        "password = [SECRET]", "Hello, my member number is [EMAIL].", "[EMAIL] is how members reach me", texts[3], texts[4],
    ]


def test_licenses(spark):
    texts = ["MIT License. The mit, LICENSE!", "Licensed under the Apache License, Version 2.0.", None, "", "SPDX-License-Identifier: GPL-3.0",
             "nothing", "GNU General  Public\nLicense, version 3", "é mit license"]
    rows = [(i, t, *[None] * 5) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[0][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [5, 2, 0, 3, "mit"]
    assert found[1]["labels"] == "apache,apache-2.0" and len(found[1]["statements"]) == 1
    assert [found[i]["labels"] for i in (2, 3, 4, 5, 6, 7)] == ["", "", "gpl-3.0", "", "gpl,gpl-3.0", "mit"]
    assert found[7]["first_word"] == 1 and found[2]["n_words"] == 0 and found[2]["first_word"] is None
    assert len(licenses.signature_rules()) > 200


def test_licences_without_their_title(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files, to deal in the "
             "Software without restriction, and to permit persons to whom the Software is furnished to do so")
    forms = ("Copyright 2001 A. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
             "provided that: 1. Source keeps this notice. 2. Binaries show it in the materials provided with the distribution.")
    end = " THIS SOFTWARE IS PROVIDED AS IS"
    labels = {
        grant + ", subject to the following conditions:": "mit", grant + "." + end: "mit-0", forms + end: "bsd-2-clause",
        forms + " 3. Neither the name of A" + end: "bsd-3-clause",
        forms + " 3. All advertising materials mentioning features must say so. 4. Neither the name of A" + end: "bsd-4-clause",
        "Redistribution and use in source and binary forms": "bsd", "It is under the GPL.": "gpl", "LGPL": "lgpl", "GPLv3": "gpl-3.0",
        "This is free and unencumbered software released into the public domain.": "unlicense", "All rights reserved.": "proprietary",
    }
    docs = spark.createDataFrame(list(enumerate(labels)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(labels))] == list(labels.values())


def spellings(parsed) -> list[str]:
    """Every text that a parsed pattern of literals, sets, branches and optional parts matches."""
    found = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            more = [chr(c) for _, c in value]
        elif name == "BRANCH":
            more = [x for part in value[1] for x in spellings(part)]
        elif name == "SUBPATTERN":
            more = spellings(value[3])
        elif name == "MAX_REPEAT":
            assert value[:2] == (0, 1)
            more = ["", *spellings(value[2])]
        else:
            assert name == "AT"
            more = [""]
        found = [a + b for a in found for b in more]
    return found


def test_every_licence_name_is_found_in_all_spellings(spark):
    rules = licenses.signature_rules()
    names = {x for r in rules if r.priority in (1, 4) and r.weight != 0.9 for x in spellings(re._parser.parse(r.pattern))}
    names |= {f"released under the {x}" for x in sorted(names)[::20]}
    texts = sorted(names | {x.replace(" ", "\n").upper() for x in names})
    compiled = [(r, re.compile(r.pattern)) for r in rules]

    def expected(text: str) -> str:
        plain = " ".join(text.lower().split())
        spans = [(*m.span(), r.priority, r.label) for r, pattern in compiled for m in pattern.finditer(plain)]
        return ",".join(sorted({
            s[3] for s in spans
            if not any(t[0] <= s[0] and t[1] >= s[1] and (t[2], t[1] - t[0]) > (s[2], s[1] - s[0]) for t in spans)
        }))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = licenses.scan_licenses(docs).select("doc_id", F.array_join(F.array_sort(F.array_distinct("statements.label")), ",")).collect()
    assert {texts[i]: labels for i, labels in found} == {x: expected(x) for x in texts}


def test_main_text():
    # Held-out layouts, made up for the test.
    long = "Rain fell on the hills all night and by morning the stream had covered the path to the school. " * 3
    menu = "<ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li></ul>"
    page = (f"<html><head><title>T</title><script>if (a<b) x('<p>no</p>')</script></head><body><header>{menu}</header>"
            f"<div class='ad big'>Cheap &amp; good</div><article><h1>Rain &amp;\n hills</h1><p>{long}<br>More</p><p>Ok.</p>"
            f"<div id=comments><p>{long}</p></div></article><footer>End</footer>")
    assert html_text.main_text(page).split("\n\n") == ["Rain & hills", " ".join(f"{long} More".split()), "Ok."]
    assert html_text.main_text(f"<div>{menu}</div><p>{long}</p><p>{long}</p>").count("Rain fell") == 6
    article = f"<article class='post comments-open'><header class='entry-header'><h1>Rain</h1></header><p>{long}</p></article>"
    other = f"<div class='comment-list'><article><p>{long}</p></article></div>"
    wrapped = [
        f"<form id='aspnetForm' method=post><div>{menu}</div>{article}</form>", f"<body class='right-sidebar form'>{article}</body>",
        f"<div class='search'>{article}{other}</div>", f"<form><main>{article}</main></form>", f"<div class=has-sidebar>{article}</div>{other}",
        f"<main><div class=sidebar>{article}</div></main>", f"<article><div class=header><h1>Rain</h1></div><p>{long}</p></article>{other}",
    ]
    assert [html_text.main_text(x) for x in wrapped] == [f"Rain\n\n{long.strip()}"] * len(wrapped)
    post = f"<div><p>{long}</p><p>{long}</p></div>"
    assert html_text.main_text(post + other).count("Rain fell") == html_text.main_text(f"<form>{post}</form>").count("Rain fell") == 6
    bare = f"<div class=with-sidebar><h1>Rain on the hills</h1><p>{long}</p></div><div id=comments><p>{long}</p><p>{long}</p></div>"
    assert html_text.main_text(bare) == f"Rain on the hills\n\n{long.strip()}"
    assert [html_text.main_text(x) for x in (None, "", "<", "<!-- open", "</p></div>")][:2] == ["", ""]


def test_empty_tables(spark, empty):
    tokens = os.environ["TOKENIZER_DIR"]
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        exact_dedup.exact_copies(empty), simhash.near_duplicates(empty), syncmers.fingerprint_documents(empty),
        packing.pack_documents(empty, os.path.join(tokens, "word_bpe_49k.json")), pii.find_personal_data(empty),
        byte_bpe.encode_bytes(empty, os.path.join(tokens, "byte_bpe_multi_50k.tiktoken")), licenses.scan_licenses(empty),
        language.identify_language(empty, empty["lang"], empty["source"]), repeats.remove_repeats(empty), html_text.extract_pages(pages),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_a_passage_shared_by_two_long_texts_is_seen():
    rng = random.Random(5)
    def word() -> str:
        return "".join(rng.choices("abcdefghij", k=6))

    long, other, shared = (" ".join(word() for _ in range(n)) for n in (60_000, 60_000, 3_000))
    share = syncmers.likeness(syncmers.fingerprint(long + shared), syncmers.fingerprint(shared + other))
    assert 0.02 < share < 0.08
    assert syncmers.likeness(syncmers.fingerprint(long), syncmers.fingerprint(other)) == 0


def test_twice_the_licence_statements_take_twice_the_time(spark):
    def seconds(times: int) -> float:
        text = "Under the MIT License or GPLv3, or the Apache License, Version 2.0. " * times
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        row = licenses.scan_licenses(docs).first()
        taken = time.perf_counter() - start
        assert len(row["statements"]) == 3 * times and row["labels"] == "apache,apache-2.0,gpl-3.0,mit"
        last = row["statements"][-1]
        assert text.lower()[last["start"] : last["end"]] == "apache license, version 2.0"
        return taken

    seconds(10)
    few, many = seconds(2_000), seconds(8_000)
    assert many < 8 * few
