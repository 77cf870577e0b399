"""Streaming jobs: files land in waves, the job restarts after each wave.

The final results must equal the batch jobs over all rows, with no loss and
no double counting however often the job is restarted.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linewise.plans import dept, readings, tokens
from linewise.sources.tables import SCHEMAS
from linewise.streaming import jobs as streams
from linewise.sources.attempts import committed_attempts
from linewise.streaming.results import AdditiveTable

# Invented department lines, odd ones included, in three arrival waves.
DEPT_WAVES = [
    ["1,Ada,x,Accounts,1-01-2024", "2,Bo,x,HR", "", "3,Ada,x, Accounts"],
    ["4,Ada,x,Accounts", "4,Ada,x,Accounts", ",,,", "5,Cy,x,HR\t", "6,,x,Accounts"],
    ["7,Di,x,accounts", "8,Bo,x,HR,2-01-2024", "a,b,c,"],
]
TEXT_WAVES = [["a b", "", "   "], ["a  b c", " x", "a\tb"], ["Zeka. zeka", "a b"]]
READING_WAVES = [[("s1", 1.0), ("s2", None)], [("s1", 3.0), ("s1", 3.0)], [("s3", 10.0), ("s2", None)]]


def line_rows(waves):
    rows, line_id = [], 0
    for r, values in enumerate(waves):
        for i, v in enumerate(values):
            rows.append((line_id, f"file{r}.txt", i + 1, dt.datetime(2024, 1, 1 + r), v))
            line_id += 1
    return rows


def run_waves(spark, root, table, row_waves, start, **kwargs):
    landing, state = f"{root}/landing", f"{root}/state"
    for rows in row_waves:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(landing)
        streams.run_to_end(start(spark, landing, state, **kwargs))
    streams.run_to_end(start(spark, landing, state, **kwargs))
    return state


def split_line_waves(waves):
    rows = line_rows(waves)
    out, at = [], 0
    for values in waves:
        out.append(rows[at : at + len(values)])
        at += len(values)
    return out, rows


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_name_and_branch_count_streams(spark, out_dir):
    per_wave, all_rows = split_line_waves(DEPT_WAVES)
    batch = spark.createDataFrame(all_rows, SCHEMAS["dept_lines"])
    state = run_waves(spark, f"{out_dir}/names", "dept_lines", per_wave, streams.start_name_counts)
    got = streams.name_counts_result(spark, state)
    assert bag(got, ["name", "n", "line"]) == bag(dept.name_counts_job(batch, "drop"), ["name", "n", "line"])
    quarantined = Counter(r.value for r in streams.quarantine_result(spark, state).collect())
    assert quarantined == Counter(["", ",,,", "a,b,c,"])
    state = run_waves(spark, f"{out_dir}/branches", "dept_lines", per_wave, streams.start_branch_counts)
    got = streams.branch_counts_result(spark, state)
    cols = ["label", "name", "n", "line"]
    assert bag(got, cols) == bag(dept.label_counts_job(batch, "drop"), cols)


def test_token_streams(spark, out_dir):
    per_wave, all_rows = split_line_waves(TEXT_WAVES)
    batch = spark.createDataFrame(all_rows, SCHEMAS["text_lines"])
    state = run_waves(spark, f"{out_dir}/total", "text_lines", per_wave, streams.start_token_count)
    (row,) = streams.token_count_result(spark, state).collect()
    (want,) = tokens.total_token_count_job(batch).collect()
    assert (row.n_tokens, row.line) == (want.n_tokens, want.line) == (14, "14")
    stored = spark.read.parquet(committed_attempts(spark, f"{state}/sums/range=0")["upto=2"]).collect()
    assert [r.n_tokens for r in stored] == [14]
    state = run_waves(spark, f"{out_dir}/freq", "text_lines", per_wave, streams.start_token_frequencies)
    got = bag(streams.token_frequencies_result(spark, state), ["token", "n"])
    assert got == bag(tokens.token_frequencies_job(batch), ["token", "n"])


def test_reading_streams(spark, out_dir):
    per_wave = []
    for r, values in enumerate(READING_WAVES):
        t = dt.datetime(2024, 1, 1 + r)
        per_wave.append([(i, s, t, t, v) for i, (s, v) in enumerate(values)])
    batch = spark.createDataFrame([row for rows in per_wave for row in rows], SCHEMAS["readings"])
    state = run_waves(spark, f"{out_dir}/mean", "readings", per_wave, streams.start_mean)
    (row,) = streams.mean_result(spark, state).collect()
    (want,) = readings.mean_report_job(batch).collect()
    assert row.mean == pytest.approx(want.mean) and row.line == "Average: 4.25"
    state = run_waves(spark, f"{out_dir}/series", "readings", per_wave, streams.start_series_means)
    got = {r.series: (r.n, r.mean) for r in streams.series_means_result(spark, state).collect()}
    assert got["s1"] == (3, pytest.approx(7 / 3)) and got["s3"] == (1, 10.0)
    assert got["s2"][0] == 0 and math.isnan(got["s2"][1])


def test_line_export_and_file_ingest_streams(spark, out_dir):
    per_wave, all_rows = split_line_waves(TEXT_WAVES)
    target = f"{out_dir}/export"

    def start(spark_, landing, state):
        return streams.start_line_export(spark_, landing, state, target)

    run_waves(spark, f"{out_dir}/exp", "text_lines", per_wave, start)
    got = Counter(r.line for r in streams.line_export_result(spark, target).collect())
    assert got == Counter(v for values in TEXT_WAVES for v in values)

    landing, state = f"{out_dir}/files", f"{out_dir}/ingest"
    for r, values in enumerate(DEPT_WAVES):
        lines = spark.createDataFrame([(v,) for v in values], "value string").coalesce(1)
        lines.write.mode("append").text(f"{landing}-staging-{r}")
        staged = spark.read.text(f"{landing}-staging-{r}").inputFiles()
        jvm = spark.sparkContext._jvm
        for path in staged:
            src = jvm.org.apache.hadoop.fs.Path(path)
            fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
            fs.rename(src, jvm.org.apache.hadoop.fs.Path(f"{landing}/wave{r}.txt"))
        streams.run_to_end(streams.start_file_ingest(spark, landing, state))
    streams.run_to_end(streams.start_file_ingest(spark, landing, state))
    got = {(r.source_file, r.line_no): r.value for r in streams.file_ingest_result(spark, state).collect()}
    want = {(f"wave{r}.txt", i + 1): v for r, values in enumerate(DEPT_WAVES) for i, v in enumerate(values)}
    assert got == want


def test_files_of_a_batch_are_looked_up_together(spark, out_dir):
    lines = spark.createDataFrame([(f"line {i}",) for i in range(40)], "value string")
    lines.repartitionByRange(40, "value").write.text(f"{out_dir}/files")
    before = spark.conf.get(streams.LISTING_TASKS)
    with streams.grouped_listing(spark, 4):
        query = streams.start_file_ingest(spark, f"{out_dir}/files", f"{out_dir}/state")
        streams.run_to_end(query)
    assert spark.conf.get(streams.LISTING_TASKS) == before
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    n_tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert n_tasks and max(n_tasks) < 40
    got = Counter(r.value for r in streams.file_ingest_result(spark, f"{out_dir}/state").collect())
    assert got == Counter(f"line {i}" for i in range(40))


def test_replayed_batch_counts_once(spark, out_dir):
    table = AdditiveTable(f"{out_dir}/t", ["k"], ["n"], "k string, n bigint")
    part = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n bigint")
    table.write_batch(part, 0)
    table.write_batch(part, 0)
    table.write_batch(part.where(F.col("k") == "a"), 1)
    got = {r.k: r.n for r in table.read(spark).collect()}
    assert got == {"a": 4, "b": 1}


def test_uncommitted_attempt_is_ignored(spark, out_dir):
    import os

    table = AdditiveTable(f"{out_dir}/t", [], ["n"], "n bigint")
    table.write_batch(spark.createDataFrame([(5,)], "n bigint"), 0)
    # an attempt that died before its commit: data files but no _SUCCESS marker
    dead = f"{out_dir}/t/range=0/batch_id=1/attempt=99999999999999999999-dead"
    spark.createDataFrame([(1000,)], "n bigint").write.parquet(dead)
    local = dead[len("file:"):] if dead.startswith("file:") else dead
    os.remove(os.path.join(local, "_SUCCESS"))
    table.write_batch(spark.createDataFrame([(7,)], "n bigint"), 1)
    assert table.read(spark).collect()[0].n == 12
    assert table.read(spark, before=1).collect()[0].n == 5


def test_compaction_keeps_the_sums(spark, out_dir):
    table = AdditiveTable(f"{out_dir}/t", ["k"], ["n"], "k string, n bigint", compact_every=3)
    for batch in range(4):
        table.write_batch(spark.createDataFrame([("a", 1), (f"b{batch % 2}", 2)], "k string, n bigint"), batch)
        if batch == 1:
            assert table.compact(spark) == 1
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 4, "b0": 4, "b1": 4}
    units = committed_attempts(spark, f"{out_dir}/t/range=0")
    assert sorted(unit for unit in units if unit.startswith("upto=")) == ["upto=1", "upto=2"]
    assert table.compact(spark) == 3
    assert table.compact(spark) == 3
    table.write_batch(spark.createDataFrame([("a", 10)], "k string, n bigint"), 4)
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 14, "b0": 4, "b1": 4}


@pytest.mark.parametrize("keys", [["k"], []])
def test_listing_stays_flat_over_many_batches(spark, out_dir, monkeypatch, keys):
    schema = "k string, n bigint" if keys else "n bigint"
    table = AdditiveTable(f"{out_dir}/t", keys, ["n"], schema, compact_every=2)
    part = spark.createDataFrame([("a", 1)], "k string, n bigint").coalesce(1)
    listed = []

    def count_listed(session, parent):
        units = committed_attempts(session, parent)
        listed.append(len(units))
        return units

    monkeypatch.setattr("linewise.streaming.results.committed_attempts", count_listed)
    for batch in range(12):
        table.write_batch(part, batch)
        listed.clear()
        assert [r.n for r in table.read(spark).collect()] == [batch + 1]
        assert sum(listed) <= 2 * 2 * (2 + 2)
    assert table.last_batch(spark) == 11


def test_token_history_publishes_each_arrival_once(spark, out_dir):
    per_wave, _ = split_line_waves(TEXT_WAVES)
    landing, state = f"{out_dir}/landing", f"{out_dir}/state"
    empty = [(99, "late.txt", 1, dt.datetime(2024, 2, 1), "   ")]
    # The first two arrivals land before the first run; each later run finds one more.
    for number, wave in enumerate([*per_wave, empty]):
        spark.createDataFrame(wave, SCHEMAS["text_lines"]).repartition(2).write.parquet(f"{landing}/{number}")
        if number:
            streams.run_to_end(streams.start_token_history(spark, landing, state))
    streams.run_to_end(streams.start_token_history(spark, landing, state))
    got = bag(streams.token_history_result(spark, state), ["loaded_at", "n_tokens", "line"])
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 1)]
    assert got == Counter((day, n, str(n)) for day, n in zip(days, (3, 10, 14, 14)))


def test_crash_after_writing_a_batch_does_not_double_count(spark, out_dir, monkeypatch):
    per_wave, all_rows = split_line_waves(DEPT_WAVES)
    batch = spark.createDataFrame(all_rows, SCHEMAS["dept_lines"])
    original = AdditiveTable.write_batch
    crashed = []

    def crash_once(self, partial, batch_id):
        original(self, partial, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up crash after the batch was stored, before it was committed")

    monkeypatch.setattr(AdditiveTable, "write_batch", crash_once)
    landing, state = f"{out_dir}/landing", f"{out_dir}/state"
    for k, rows in enumerate(per_wave):
        spark.createDataFrame(rows, SCHEMAS["dept_lines"]).coalesce(1).write.mode("append").parquet(landing)
        try:
            streams.run_to_end(streams.start_name_counts(spark, landing, state))
        except Exception:
            assert k == 1
            streams.run_to_end(streams.start_name_counts(spark, landing, state))
    assert crashed == [1]
    got = bag(streams.name_counts_result(spark, state), ["name", "n", "line"])
    assert got == bag(dept.name_counts_job(batch, "drop"), ["name", "n", "line"])
    quarantined = Counter(r.value for r in streams.quarantine_result(spark, state).collect())
    assert quarantined == Counter(["", ",,,", "a,b,c,"])


def test_command_line_runs_a_stream(spark, out_dir, capsys):
    from linewise.__main__ import main

    per_wave, _ = split_line_waves(TEXT_WAVES)
    landing = f"{out_dir}/landing"
    for rows in per_wave:
        spark.createDataFrame(rows, SCHEMAS["text_lines"]).coalesce(1).write.mode("append").parquet(landing)
    assert main(["stream", "token_count", landing, f"{out_dir}/state"]) == 0
    assert "14" in capsys.readouterr().out


def test_arrivals_are_logged_and_lines_passed_on(spark, out_dir):
    per_wave, all_rows = split_line_waves([["a b", "", "ä\r"], [""], ["x" * 40_000, "a b"]])
    # The last arrival brings a second file, in a wave of its own.
    late = [(90 + i, "late.txt", i + 1, all_rows[-1][3], v) for i, v in enumerate(["", "y"])]
    state = run_waves(spark, out_dir, "text_lines", [*per_wave, late], streams.start_arrival_log)
    log = {tuple(r) for r in streams.arrival_log_result(spark, state).collect()}
    assert log == {
        (dt.datetime(2024, 1, 1), 1, 3, 1, 3),
        (dt.datetime(2024, 1, 2), 1, 1, 1, 0),
        (dt.datetime(2024, 1, 3), 2, 4, 1, 40_000),
    }
    assert Counter(map(tuple, streams.arrival_lines_result(spark, state).collect())) == Counter(all_rows + late)
