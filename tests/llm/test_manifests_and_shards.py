"""The manifest, periodic runs and shards on small odd tables, against brute-force versions."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import merkle, periodic, sharding

SCHEMA = "doc_id long, text string, source string, place int, digest string, row string"
FIELDS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.fixture(scope="module")
def docs(spark):
    """Groups of one row to several bands of a tree, null and repeated values, names that the operators use themselves."""
    sizes = {None: 4, "": 1, "é": 3, "z": 243, "a": 900, "b": 28}
    rows = [(i, None if i % 9 == 0 else f"text\n{i % 50}", s, 1, "d", "r") for s, n in sizes.items() for i in range(n)]
    rows = [(j if r[0] else None, *r[1:]) for j, r in enumerate(rows)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(5).cache()


def test_manifest_and_proofs(docs):
    def leaf(r):
        return digest(*["-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in FIELDS])

    rows = defaultdict(list)
    for r in docs.collect():
        rows[r["source"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    order = sorted(rows, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([x for *_, x in sorted(rows[s])]) for s in order}
    top = tree_of([trees[s][-1][0] for s in order])
    expected = defaultdict(int)
    for j, s in enumerate(order):
        for i, (_, _, x) in enumerate(sorted(rows[s])):
            beside = []
            for levels, k in ((trees[s], i), (top, j)):
                for level in levels[:-1]:
                    beside += level[k // 3 * 3 : k] + level[k + 1 : k // 3 * 3 + 3]
                    k //= 3
            expected[x, trees[s][-1][0], top[-1][0], digest(*beside)] += 1
    proof = F.col("proof")
    found = merkle.dataset_manifest(docs, FIELDS, keep=["text"]).cache()
    got = defaultdict(int)
    for r in found.select("leaf", "subroot", "root", merkle.proof_digest(proof)).collect():
        got[tuple(r)] += 1
    assert got == expected
    assert found.where(merkle.fold(F.col("leaf"), proof) != F.col("root")).count() == 0
    assert found.where(merkle.fold(merkle.leaf_digest(F.col("text")), proof) == F.col("root")).count() == 0


def runs_of(words: list, shortest: int = 24) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def odd_words(seed: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}é" for _ in range(rng.choice([0, 23, 24, 80, 300]))]
    for _ in range(rng.randrange(4) if words else 0):
        a, p = rng.randrange(len(words)), rng.randint(1, len(words) // 5 + 1)
        words[a : a + p] = (words[a : a + p] * 9)[: rng.randint(p, 6 * p + 9)]
    return words


def test_periodic_runs(spark):
    texts = [odd_words(i) for i in range(150)] + [list("ab" * 20_000), [str(i) for i in range(1000)] * 8]
    rows = [(i, "\t ".join(w) + "\n") for i, w in enumerate(texts)] + [(900, None), (901, ""), (902, " \n"), (None, "no\xa0break " * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).repartition(3)
    found = {r["doc_id"]: r for r in periodic.find_periodic_runs(docs).withColumn("best", periodic.most_repeated(F.col("runs"))).collect()}
    assert len(found) == len(rows)
    for i, words in enumerate(texts[:150]):
        expected = runs_of(words)
        assert [tuple(r) for r in found[i]["runs"]] == expected and found[i]["n_words"] == len(words)
        dropped = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (found[i]["best"] and tuple(found[i]["best"])) == best
    assert [tuple(found[i]["runs"][0]) for i in (150, 151, None)] == [(0, 40_000, 2), (0, 8000, 1000), (0, 24, 1)]
    assert all((found[i]["n_words"], found[i]["runs"], found[i]["collapsed"]) == (0, [], "") for i in (900, 901, 902))


@pytest.mark.parametrize("finest", [1000, 5])
def test_shards(spark, monkeypatch, finest):
    monkeypatch.setattr(sharding, "FINEST", finest)
    rng = random.Random(1)
    texts = [None, ""] + ["é" * rng.choice([1, 10, 100, 1000]) + str(rng.randrange(900)) for _ in range(3000)] + ["x" * 5000] * 300
    rows = [(i, t, None, 1, "d", "r") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, None, None, None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), 7).collect()
    expected = sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == expected
    shards, where, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in found:
        shards[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[r["text_crc32"], r["size"]].add(r["shard"])
    assert set(shards) == set(range(7)) and all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The many copies of one text fill a shard by themselves, the others are nearly equal.
    *rest, largest = sorted(shards.values())
    assert largest == 300 * 5016 and rest[-1] - rest[0] < 2 * rest[-1] / finest + 200


def test_bins_in_order_of_room():
    rng, rooms, plain = random.Random(2), sharding.Rooms(longest=4), []
    for i in range(500):
        rooms.add(size := rng.randrange(100), i)
        plain.append((size, i))
        if i % 3:
            least = rng.randrange(120)
            expected = min((b for b in plain if b[0] >= least), default=None)
            assert rooms.take_tightest(least) == expected
            plain = [b for b in plain if b != expected]
    assert rooms.take_roomiest() == max(plain)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (merkle.dataset_manifest(empty, FIELDS), periodic.find_periodic_runs(empty), sharding.shard_documents(empty, 5)):
        assert found.count() == 0
