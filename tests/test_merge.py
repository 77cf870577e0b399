"""The persistent per-name count table merged batch by batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linewise.plans.merge import CountTable

SCHEMA = "line_id bigint, source_file string, line_no bigint, loaded_at timestamp_ntz, value string"

# Invented department lines in three arrival batches; the last one repeats the first.
BATCHES = [
    ["1,Ada,x,Accounts", "2,Bo,x,Accounts", "3,Ada,x,HR", "a,b"],
    ["4,Ada,x,Accounts", "5,Cy,x,Accounts,9-02-2024", "", "6, Ada,x,Accounts"],
]


def batch_frame(spark, k: int, values: list[str]):
    when = dt.datetime(2024, 1, 1 + k)
    rows = [(100 * k + i, f"f{k}.txt", i + 1, when, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_inserts_adds_and_skips_repeats(spark, out_dir):
    table = CountTable(spark, f"{out_dir}/counts")
    assert table.read().collect() == []
    assert table.merge(batch_frame(spark, 0, BATCHES[0]), "b0")
    assert table.merge(batch_frame(spark, 1, BATCHES[1]), "b1")
    assert not table.merge(batch_frame(spark, 0, BATCHES[0]), "b0")
    got = {r.name: (r.n, r.last_loaded_at.day) for r in table.read().collect()}
    assert got == {"Ada": (2, 2), "Bo": (1, 1), "Cy": (1, 2), " Ada": (1, 2)}
    assert table.current_version() == 1
    assert sorted(r.value for r in table.quarantine().collect()) == ["", "a,b"]


def test_merge_ignores_a_version_no_ledger_entry_names(spark, out_dir):
    table = CountTable(spark, f"{out_dir}/counts")
    table.merge(batch_frame(spark, 0, BATCHES[0]), "b0")
    # a half-done merge: a new version folder written, but the batch never recorded
    stray = spark.createDataFrame([("Zed", 99, None)], "name string, n bigint, last_loaded_at timestamp_ntz")
    stray.write.parquet(f"{out_dir}/counts/versions/v=1/attempt=00000000000000000000-stray")
    assert {r.name: r.n for r in table.read().collect()} == {"Ada": 1, "Bo": 1}
    table.merge(batch_frame(spark, 1, BATCHES[1]), "b1")
    assert {r.name: r.n for r in table.read().collect()} == {"Ada": 2, "Bo": 1, "Cy": 1, " Ada": 1}


def test_merges_at_the_same_time_lose_no_batch(spark, out_dir):
    from concurrent.futures import ThreadPoolExecutor

    def merge(k: int) -> bool:
        return CountTable(spark, f"{out_dir}/counts").merge(batch_frame(spark, k, BATCHES[k]), f"b{k}")

    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(merge, (0, 1))) == [True, True]
    table = CountTable(spark, f"{out_dir}/counts")
    assert {r.name: r.n for r in table.read().collect()} == {"Ada": 2, "Bo": 1, "Cy": 1, " Ada": 1}
    assert table.current_version() == 1


def test_a_merge_that_finds_its_version_taken_starts_again(spark, out_dir, monkeypatch):
    first, second = (CountTable(spark, f"{out_dir}/counts") for _ in range(2))
    claim = first._claim

    def late(*args):
        monkeypatch.setattr(first, "_claim", claim)
        assert second.merge(batch_frame(spark, 1, BATCHES[1]), "b1")
        return claim(*args)

    monkeypatch.setattr(first, "_claim", late)
    assert first.merge(batch_frame(spark, 0, BATCHES[0]), "b0")
    assert {r.name: r.n for r in first.read().collect()} == {"Ada": 2, "Bo": 1, "Cy": 1, " Ada": 1}


def test_a_backlog_is_merged_in_one_version_and_each_batch_once(spark, out_dir):
    table = CountTable(spark, f"{out_dir}/counts")
    batch = F.date_format("loaded_at", "'b'd")
    first, second = (batch_frame(spark, k, BATCHES[k]) for k in (0, 1))
    third = batch_frame(spark, 2, ["7,Bo,x,HR"])  # nothing to count, but merged all the same
    assert table.merge(first, "b1")
    assert table.merge_backlog(first.union(second).union(third), batch)
    assert table.current_version() == 1
    for again in ("b1", "b2", "b3"):
        assert not table.merge(second, again)
    assert not table.merge_backlog(first.union(third), batch)
    got = {r.name: (r.n, r.last_loaded_at.day) for r in table.read().collect()}
    assert got == {"Ada": (2, 2), "Bo": (1, 1), "Cy": (1, 2), " Ada": (1, 2)}
    assert sorted(r.value for r in table.quarantine().collect()) == ["", "a,b"]
    assert table.merge(batch_frame(spark, 3, BATCHES[0]), "b4")
    assert {r.name: r.n for r in table.read().collect()} == {"Ada": 3, "Bo": 2, "Cy": 1, " Ada": 1}


def test_a_backlog_that_finds_its_version_taken_leaves_out_what_was_merged(spark, out_dir, monkeypatch):
    first, second = (CountTable(spark, f"{out_dir}/counts") for _ in range(2))
    claim = first._claim

    def late(*args):
        monkeypatch.setattr(first, "_claim", claim)
        assert second.merge(batch_frame(spark, 1, BATCHES[1]), "b2")
        return claim(*args)

    monkeypatch.setattr(first, "_claim", late)
    both = batch_frame(spark, 0, BATCHES[0]).union(batch_frame(spark, 1, BATCHES[1]))
    assert first.merge_backlog(both, F.date_format("loaded_at", "'b'd"))
    assert {r.name: r.n for r in first.read().collect()} == {"Ada": 2, "Bo": 1, "Cy": 1, " Ada": 1}
