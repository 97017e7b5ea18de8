"""Landing files made up for the test: old dates, changing types, odd lines."""

import json
import os
import time

import pytest

from fleetlake.streaming import bronze
from fleetlake.streaming.bronze import read_bronze, run_bronze, run_landing_quarantine
from fleetlake.streaming.layout import Environment


def land(env: Environment, name: str, lines: list, days_old: int = 0) -> None:
    os.makedirs(env.landing, exist_ok=True)
    path = os.path.join(env.landing, name)
    with open(path, "w") as file:
        file.writelines((x if isinstance(x, str) else json.dumps(x)) + "\n" for x in lines)
    os.utime(path, (time.time() - 86400 * days_old,) * 2)


def test_fields_of_old_files_and_changing_types(spark, scratch_dir):
    env = Environment(scratch_dir)
    land(env, "a.json", [{"truck_id": "A", "speed": 60, "big": 2**53 + 1}, "[" * 50_000, "", "null"])
    run_bronze(spark, env, carry_extra=True)
    first = read_bronze(spark, env)
    assert dict(first.dtypes)["speed"] == "bigint"
    land(env, "b.json", [{"truck_id": "B", "speed": 60.5, "unit": {"fw": "x \"1\"", "charge": 7}, "note": "left out"}], days_old=400)
    land(env, "c.json", ['{"truck_id": "C", "speed": NaN, "unit": {"fw": null}}'], days_old=8)
    doc = run_bronze(spark, env, carry_extra=True, exclude_fields=("note",))
    assert {"speed", "unit.fw", "unit.charge"} <= set(doc["fields"])
    found = read_bronze(spark, env, exclude_fields=("note",))
    assert found.columns[6:] == ["big", "speed", "unit"]
    rows = {r["truck_id"]: r for r in found.where("truck_id is not null").collect()}
    assert found.count() == 5 and set(rows) == {"A", "B", "C"}
    assert (rows["A"]["speed"], rows["A"]["big"], rows["A"]["unit"]) == (60.0, 2**53 + 1, None)
    assert (rows["B"]["speed"], rows["B"]["unit"].asDict()) == (60.5, {"fw": 'x "1"', "charge": 7})
    assert rows["C"]["speed"] != rows["C"]["speed"] and rows["C"]["unit"]["fw"] is None
    assert run_bronze(spark, env, carry_extra=True) == doc and read_bronze(spark, env).count() == 5


class NewCheckpoints(Environment):
    def checkpoint(self, stage: str) -> str:
        return super().checkpoint(stage) + "-new"


def test_lost_checkpoint_and_crash_lose_and_repeat_nothing(spark, scratch_dir):
    env, again = Environment(scratch_dir), NewCheckpoints(scratch_dir)
    table = scratch_dir + "/malformed"
    same = [{"truck_id": "A"}, {"truck_id": "A"}, "no json"]

    def held():
        rows = read_bronze(spark, env).groupBy("source_file").count().collect()
        bad = spark.read.option("recursiveFileLookup", "true").parquet(table).groupBy("file_path").count().collect()
        return {os.path.basename(r[0]): r[1] for r in rows}, {os.path.basename(r[0]): r[1] for r in bad}

    land(env, "a.json", same)
    run_bronze(spark, env)
    run_landing_quarantine(spark, env, table)
    first = {r[0] for r in read_bronze(spark, env).select("ingestion_ts").distinct().collect()}
    land(env, "b.json", same)

    def crash(_: int) -> None:
        raise RuntimeError("made up for the test: a crash after the write")

    with pytest.raises(Exception, match="crash after the write"):
        run_bronze(spark, again, on_written=crash)
    for name in ("c.json", "d.json", None):
        run_bronze(spark, again)
        run_landing_quarantine(spark, again, table)
        if name:
            land(env, name, same)
    files = ["a.json", "b.json", "c.json", "d.json"]
    assert held() == (dict.fromkeys(files, 3), dict.fromkeys(files, 1))
    times = read_bronze(spark, env).where("source_file like '%a.json'").select("ingestion_ts").distinct().collect()
    assert {r[0] for r in times} == first


def test_only_one_json_object_and_json_strings_count(spark, scratch_dir):
    env = Environment(scratch_dir)
    lines = {
        '{"truck_id": "A", "latitude": "1.5", "longitude": NaN, "event_ts": "t"}': ("A", 1.5, "nan", "t"),
        '{"truck_id": "A"} xx': (None,) * 4,
        '{"truck_id": "A"}{"truck_id": "B"}': (None,) * 4,
        '{"truck_id": 7, "latitude": Infinity, "longitude": "east", "event_ts": {"t": 1}}': (None,) * 4,
        '{"truck_id": "\\u0041\\ud800", "latitude": true, "longitude": 1e2, "event_ts": ""}': ("A?", None, 100.0, ""),
    }
    for i, line in enumerate(lines):
        land(env, f"{i}.json", [line, " "])
    run_bronze(spark, env)
    found = {int(os.path.basename(r[5])[0]): tuple("nan" if x != x else x for x in r[:4]) for r in read_bronze(spark, env).collect()}
    assert found == dict(enumerate(lines.values()))


def test_many_small_files_make_one_batch(spark, scratch_dir):
    env = Environment(scratch_dir)
    table = scratch_dir + "/malformed"
    for i in range(1001):
        land(env, f"{i}.json", [{"truck_id": str(i)}, "no json"])
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    run_bronze(spark, env)
    run_landing_quarantine(spark, env, table)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    for path, rows in ((env.bronze, 2002), (table, 1001)):
        assert [n for n in os.listdir(path) if n.startswith("batch_id=")] == ["batch_id=0"]
        assert spark.read.parquet(path).count() == rows


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 100])
def test_small_and_large_files_give_the_same_lines(spark, scratch_dir, monkeypatch, whole_file_bytes):
    monkeypatch.setattr(bronze, "WHOLE_FILE_BYTES", whole_file_bytes)
    env = Environment(scratch_dir)
    pings = [f'{{"truck_id": "T{i}", "latitude": {i}}}' for i in range(20)]
    land(env, "one.json", pings[:1])
    # Names and line ends made up for the test.
    land(env, "a b%20[1]+é.json", ["\ufeff" + "\r\n".join(pings[1:10]) + "\r" + "\n\n".join(pings[10:])])
    run_bronze(spark, env)
    rows = read_bronze(spark, env).collect()
    assert sorted((r.truck_id, r.latitude) for r in rows) == sorted((f"T{i}", float(i)) for i in range(20))
    assert len({r.source_file for r in rows}) == 2
    run_bronze(spark, env)
    assert read_bronze(spark, env).count() == 20


def test_bytes_that_are_no_text_stop_no_batch(spark, scratch_dir):
    env = Environment(scratch_dir)
    land(env, "a.json", ['{"truck_id": "A"}'])
    # A broken line made up for the test.
    with open(os.path.join(env.landing, "b.json"), "wb") as file:
        file.write(b'{"truck_id": "B\xff"}\n{"truck_id": "C"}\n')
    run_bronze(spark, env)
    assert sorted(r.truck_id for r in read_bronze(spark, env).collect()) == ["A", "B\ufffd", "C"]
