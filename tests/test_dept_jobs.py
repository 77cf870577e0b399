"""Department jobs on small invented record lines, including odd ones."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linewise.plans import dept
from linewise.sources.text_files import read_lines

# Invented record lines: repeats, extra fields, padded and cased departments,
# a tab, an empty name, a padded name, a quoted name with a comma.
EDGE_LINES = [
    "1,Ada,x,Accounts",
    "1,Ada,x,Accounts",
    "2,Ada,x,Accounts,extra",
    "3,Bo,x, Accounts",
    "4,Cy,x,HR\t",
    "5,Ada,x,HR",
    "6,Di,x,accounts",
    "7,,x,Accounts",
    "8, Ada,x,Accounts,,",
    '9,"Ed,Jr",x,Accounts',
    "10,Flo,x,Finance",
]
SHORT_LINES = ["1,Ada,x", "1,Ada,x,", "", ",,,"]


def lines_frame(spark, values):
    rows = [(i, f"f{i % 2}.txt", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, value string")
    return df.withColumn("loaded_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def lines_of(df):
    return Counter(r.line for r in df.select("line").collect())


def test_name_counts_edge_lines(spark):
    got = lines_of(dept.name_counts_job(lines_frame(spark, EDGE_LINES), "fail"))
    assert got == Counter(["Ada: 3", " Ada: 1", ": 1"])


def test_pair_counts_edge_lines(spark):
    got = lines_of(dept.pair_counts_job(lines_frame(spark, EDGE_LINES), "fail"))
    assert got == Counter(["Accounts,Ada: 3", "Accounts, Ada: 1", "Accounts,: 1"])


def test_branch_counts_edge_lines(spark):
    got = lines_of(dept.label_counts_job(lines_frame(spark, EDGE_LINES), "fail"))
    assert got == Counter(
        [
            "Accounts, Ada: 3",
            "Accounts,  Ada: 1",
            "Accounts, : 1",
            "Accounts, Bo: 1",
            "HR, Ada: 1",
            "HR, Cy: 1",
        ]
    )


@pytest.mark.parametrize("short", SHORT_LINES)
@pytest.mark.parametrize("job", [dept.name_counts_job, dept.pair_counts_job, dept.label_counts_job])
def test_strict_jobs_fail_on_short_lines(spark, job, short):
    df = job(lines_frame(spark, EDGE_LINES + [short]), "fail")
    with pytest.raises(Exception, match="fewer than 4 fields"):
        df.collect()


def test_strict_job_fails_even_when_counts_are_pruned(spark):
    df = dept.name_counts_job(lines_frame(spark, EDGE_LINES + ["a,b"]), "fail").select(F.lit(1))
    with pytest.raises(Exception, match="fewer than 4 fields"):
        df.collect()


def test_lenient_counts_skip_short_lines(spark):
    df = lines_frame(spark, EDGE_LINES + SHORT_LINES)
    assert lines_of(dept.name_counts_job(df, "drop")) == Counter(["Ada: 3", " Ada: 1", ": 1"])
    short = dept.short_lines(df).collect()
    assert sorted(r.value for r in short) == sorted(SHORT_LINES)


def test_saved_output_is_reproduced(spark, out_dir):
    # An input built from the eight saved result lines, plus other departments.
    saved = {"Itoe": 31, "Rebekah": 31, "Kumiko": 31, "Gaston": 31, "Ayumi": 30,
             "Edouard": 31, "Marco": 31, "Kyle": 62}
    values = [f"{i},{name},x,Accounts" for name, n in saved.items() for i in range(n)]
    values += ["1,Hana,x,HR"] * 3 + ["1,Kyle,x,HR"] * 2 + ["1,Omar,x,Finance"] * 4
    assert len(values) == 287
    stored = dept.publish(dept.name_counts_job(lines_frame(spark, values), "fail"), out_dir, "line", "shards")
    expected = Counter(f"{k}: {v}" for k, v in saved.items())
    assert Counter(r.line for r in stored.collect()) == expected
    assert Counter(r.value for r in read_lines(spark, f"{out_dir}/text").collect()) == expected
    branches = lines_of(dept.label_counts_job(lines_frame(spark, values), "fail"))
    assert branches == Counter([f"Accounts, {k}: {v}" for k, v in saved.items()] + ["HR, Hana: 3", "HR, Kyle: 2"])


def test_records_and_field_rows(spark):
    df = lines_frame(spark, ["a,b,c,d,e,f", "", ",,,", "a,b,", " x ,y"])
    recs = {r.line_id: r for r in dept.records_job(df).collect()}
    assert (recs[0].field_0, recs[0].department, recs[0].field_4, recs[0].n_fields) == ("a", "d", "e", 6)
    assert (recs[1].field_0, recs[1].name, recs[1].n_fields) == ("", None, 1)
    assert (recs[2].field_0, recs[2].n_fields) == (None, 0)
    assert (recs[3].field_2, recs[3].n_fields) == (None, 2)
    assert recs[4].field_0 == " x "
    rows = dept.field_rows_job(df).collect()
    per_line = Counter(r.line_id for r in rows)
    assert per_line == Counter({0: 6, 1: 1, 3: 2, 4: 2})
    joined = {}
    for r in sorted(rows, key=lambda r: (r.line_id, r.position)):
        joined.setdefault(r.line_id, []).append(r.field)
    assert ",".join(joined[3]) == "a,b"


def test_daily_counts_and_label_counts(spark):
    df = lines_frame(spark, ["1,A,x,HR,1-01-2024", "1,A,x, HR ,1-01-2024", "1,A,x,HR", "1,A,x,HR,1-01-2024\r"])
    got = {(r.label, r.day): r.n for r in dept.daily_counts_job(df).collect()}
    assert got == {("HR", "1-01-2024"): 2, ("HR", None): 1, ("HR", "1-01-2024\r"): 1}
    labels = dept.label_counts_job(df, "drop", labels=None).collect()
    assert [(r.label, r.name, r.n) for r in labels] == [("HR", "A", 4)]


def test_name_line_lists_sorted_and_chunked(spark):
    from linewise.operators.aggregates import group_by_key

    ids = [5, 3, 2_000_000, 1, 1_048_576, 7]
    df = spark.createDataFrame([("k", i) for i in ids], "k string, id bigint").repartition(3)
    got = group_by_key(df, ["k"], "id", name="ids", page=F.shiftright("id", 20)).orderBy("page").collect()
    assert [r.ids for r in got] == [[1, 3, 5, 7], [1_048_576, 2_000_000]]


def test_line_ids_per_name_whole_and_in_pages(spark):
    df = lines_frame(spark, ["1,A,x, HR", "2,A,x,HR,", "a,b", "3,B,x,HR", "4,A,x,hr"])
    pages = {(r.label, r.name, r.chunk): (r.line_ids, r.n) for r in dept.name_line_chunks_job(df, 1).collect()}
    assert pages == {("HR", "A", 0): ([0, 1], 2), ("HR", "B", 1): ([3], 1), ("hr", "A", 2): ([4], 1)}
    whole = {(r.label, r.name): (r.line_ids, r.n) for r in dept.name_line_lists_job(df).collect()}
    assert whole == {("HR", "A"): ([0, 1], 2), ("HR", "B"): ([3], 1), ("hr", "A"): ([4], 1)}


def test_filters_keep_lines_unchanged(spark):
    df = lines_frame(spark, ["1,A,x,Accounts,", "2,A,x, Accounts", "3,A,x,HR\t", "a,Accounts", "4,A,x,accounts"])
    assert [tuple(r) for r in dept.accounts_lines_job(df).collect()] == [(0, "1,A,x,Accounts,")]
    kept = sorted(tuple(r) for r in dept.trimmed_lines_job(df).collect())
    assert kept == [(0, "Accounts", "1,A,x,Accounts,"), (1, "Accounts", "2,A,x, Accounts"), (2, "HR", "3,A,x,HR\t")]


def test_a_line_counts_under_every_check_it_meets(spark):
    df = lines_frame(spark, ["", '"a,b\r', "1,A,x, HR", "1,A,x,HR\u00a0", "1,A,x,HR\t,", "1,A,x,HR"])
    found = Counter()
    for r in dept.line_checks_job(df).collect():
        found[r.check_name] += r.n
    assert found == {"empty": 1, "short": 2, "quoted": 1, "carriage_return": 1, "padded": 2}


def test_attendance_counts_repeated_deliveries_once(spark):
    lines = ["7,Ada,x, HR,5-01-2024", "7,Ada,x,HR, 05-01-2024\r", "7,Ada,x,HR,6-01-2024", "8,Bo,x,HR,31-01-2024",
             "7,Ada,x,HR,1-02-2024", "7,Ada,x,HR,30-02-2024", "7,Ada,x,HR", "", "7,Ada,x,hr,1-2-2024"]
    report, unreadable = dept.attendance_job(lines_frame(spark, lines + lines))
    got = {(r.label, str(r.month)): (r.n_employees, r.n_attendances) for r in report.collect()}
    assert got == {("HR", "2024-01-01"): (2, 3), ("HR", "2024-02-01"): (1, 1)}
    assert Counter(r.value for r in unreadable.collect()) == Counter(dict.fromkeys(lines[5:], 2))


@pytest.mark.parametrize("values", [[], ["1,A,x,Finance"], ["a,b", ""]])
def test_lenient_counts_may_have_no_rows(spark, out_dir, values):
    base = _table_folder(spark, f"{out_dir}/in", values)
    for i, query in enumerate(
        (dept.dept_name_counts_lenient, dept.dept_branch_counts_lenient, dept.dept_pair_counts_lenient)
    ):
        assert query(spark, base, f"{out_dir}/{i}").collect() == []
        short = dept.read_quarantine(spark, f"{out_dir}/{i}").collect()
        assert sorted(r.value for r in short) == sorted(v for v in values if v.count(",") < 3)
    assert dept.dept_quarantine(spark, base).columns == list(dept.QUARANTINE_COLUMNS)


def test_pair_counts_set_short_lines_aside(spark, out_dir):
    base = _table_folder(spark, f"{out_dir}/in", ["1,A,x,Accounts", "2,A,x,Accounts", "3,B,x, Accounts", "a,b"])
    (row,) = dept.dept_pair_counts_lenient(spark, base, f"{out_dir}/run").collect()
    assert (row.department, row.name, row.n, row.line) == ("Accounts", "A", 2, "Accounts,A: 2")


def test_file_line_counts(spark):
    df = lines_frame(spark, ["", "a,b", "1,A,x,Accounts", "   ", "1,B,x,Accounts,,"])
    got = {r.source_file: r for r in dept.file_line_counts_job(df).collect()}
    f0, f1 = got["f0.txt"], got["f1.txt"]
    assert (f0.n_lines, f0.n_empty, f0.n_short, f0.n_accounts) == (3, 1, 1, 2)
    assert (f1.n_lines, f1.n_empty, f1.n_short, f1.n_accounts) == (2, 0, 2, 0)


def test_lenient_counts_and_quarantine_in_one_pass(spark, out_dir):
    df = lines_frame(spark, EDGE_LINES + SHORT_LINES)
    counts = dept.counts_with_quarantine(
        df, {"name": dept.field_at("value", 1, checked=True)},
        dept.field_at("value", 3, checked=True) == "Accounts", out_dir,
    )
    assert Counter((r.name, r.n) for r in counts.collect()) == Counter([("Ada", 3), (" Ada", 1), ("", 1)])
    quarantined = dept.read_quarantine(spark, out_dir).collect()
    assert sorted(r.value for r in quarantined) == sorted(SHORT_LINES)
    assert sorted(r.line_id for r in quarantined) == list(range(len(EDGE_LINES), len(EDGE_LINES) + 4))


def _table_folder(spark, folder, values):
    for table in ("dept_lines", "dept_checked_lines"):
        lines_frame(spark, values).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_strict_query_commits_nothing(spark, out_dir):
    import os

    base = _table_folder(spark, f"{out_dir}/in", EDGE_LINES + ["a,b"])
    target = f"{out_dir}/out"
    with pytest.raises(Exception, match="fewer than 4 fields"):
        dept.dept_name_counts(spark, base, target)
    local = target[len("file:"):] if target.startswith("file:") else target
    committed = [f for _, _, files in os.walk(local) for f in files if f.endswith(".parquet") or f == "_SUCCESS"]
    assert committed == []
    assert not os.path.exists(os.path.join(local, "text"))


def test_command_line_runs_a_job(spark, out_dir, capsys):
    from linewise.__main__ import main

    base = _table_folder(spark, f"{out_dir}/in", EDGE_LINES)
    assert main(["run", "dept_label_counts", base, "--show", "5"]) == 0
    assert "Accounts" in capsys.readouterr().out


def test_observed_lines_pass_through_and_report(spark, out_dir):
    import json
    import os
    import time

    base = _table_folder(spark, f"{out_dir}/in", EDGE_LINES + ["", "x" * 40])
    observed = dept.dept_lines_observed(spark, base, f"{out_dir}/run")
    rows = observed.collect()
    assert sorted(r.value for r in rows) == sorted(EDGE_LINES + ["", "x" * 40])
    metrics = f"{out_dir}/run/metrics.json"
    local = metrics[len("file:"):] if metrics.startswith("file:") else metrics
    for _ in range(100):
        if os.path.exists(local) and os.path.getsize(local) > 0:
            break
        time.sleep(0.1)
    with open(local) as fh:
        assert json.loads(fh.read()) == {"empty_lines": 1, "max_length": 40, "rows": len(EDGE_LINES) + 2}


def test_late_files_report(spark):
    import datetime as dt

    rows = [
        (1, "a.txt", 1, dt.datetime(2024, 1, 3, 9), "1,A,x,HR,1-01-2024"),
        (2, "a.txt", 2, dt.datetime(2024, 1, 3, 9), "2,B,x,HR,2-01-2024"),
        (3, "a.txt", 3, dt.datetime(2024, 1, 3, 9), "3,C,x,HR,2-01-2024\r"),
        (4, "b.txt", 1, dt.datetime(2024, 2, 1, 9), "4,D,x,HR,31-02-2024"),
        (5, "b.txt", 2, dt.datetime(2024, 2, 1, 9), "5,E,x,HR"),
        (6, "b.txt", 3, dt.datetime(2024, 2, 1, 9), "6,F,x,HR,1-1-2024"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, loaded_at timestamp_ntz, value string")
    got = {r.source_file: r for r in dept.late_files_job(df).collect()}
    a, b = got["a.txt"], got["b.txt"]
    assert (a.n_lines, a.n_dated, str(a.first_day), str(a.last_day), a.days_late) == (3, 2, "2024-01-01", "2024-01-02", 1)
    assert (b.n_lines, b.n_dated, b.last_day, b.days_late) == (3, 0, None, None)


def test_project_fields_short_record_policies(spark):
    from linewise.operators.records import project_fields

    df = spark.createDataFrame([("1,Ada,x,HR",), ("1,Bo",), ("",)], "value string")
    positions = {"name": 1, "department": 3}
    nulls = project_fields(df, positions, policy="null").collect()
    assert [(r.name, r.department) for r in nulls] == [("Ada", "HR"), ("Bo", None), (None, None)]
    dropped = project_fields(df, positions, policy="drop").collect()
    assert [(r.name, r.department) for r in dropped] == [("Ada", "HR")]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        project_fields(df, positions, policy="fail").collect()


def test_strict_queries_succeed_on_lines_long_enough(spark, out_dir):
    base = _table_folder(spark, f"{out_dir}/in", EDGE_LINES)
    cases = {
        dept.dept_name_counts: ["Ada: 3", " Ada: 1", ": 1"],
        dept.dept_pair_counts: ["Accounts,Ada: 3", "Accounts, Ada: 1", "Accounts,: 1"],
        dept.dept_branch_counts: ["Accounts, Ada: 3", "Accounts,  Ada: 1", "Accounts, : 1", "Accounts, Bo: 1",
                                  "HR, Ada: 1", "HR, Cy: 1"],
    }
    for i, (query, lines) in enumerate(cases.items()):
        target = f"{out_dir}/out{i}"
        got = query(spark, base, target)
        assert Counter(r.line for r in got.collect()) == Counter(lines)
        assert Counter(r.value for r in read_lines(spark, f"{target}/text").collect()) == Counter(lines)
