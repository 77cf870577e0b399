"""Reading text folders with line numbers and writing text outputs."""

from __future__ import annotations

import os
from collections import Counter
from contextlib import contextmanager

from pyspark.sql import functions as F

from linewise.sources.inline import inline_table, integer_range
from linewise.sources.text_files import number_lines, read_lines, read_numbered_lines
from linewise.sources.text_sink import write_text_shards, write_text_single


@contextmanager
def small_splits(spark, max_bytes: int):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, str(max_bytes))
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_files(folder: str, files: dict[str, bytes]) -> None:
    os.makedirs(local(folder), exist_ok=True)
    for name, data in files.items():
        with open(os.path.join(local(folder), name), "wb") as fh:
            fh.write(data)


def test_numbered_lines_across_many_splits(spark, out_dir):
    big = [f"line {i} " + "x" * (i % 37) for i in range(700)]
    files = {
        "big.txt": ("\n".join(big) + "\n").encode(),
        "crlf.txt": b"a\r\nb\r\n\r\n c \r\r\n",
        "small.txt": b"only\n",
        "empty.txt": b"",
        "tail.txt": b"no final feed",
    }
    folder = f"{out_dir}/in"
    write_files(folder, files)
    with small_splits(spark, 256):
        got = read_numbered_lines(spark, folder).collect()
    by_file: dict[str, dict[int, str]] = {}
    for r in got:
        assert r.line_no not in by_file.setdefault(r.source_file, {})
        by_file[r.source_file][r.line_no] = r.value
    assert [by_file["big.txt"][i + 1] for i in range(700)] == big
    assert by_file["crlf.txt"] == {1: "a", 2: "b", 3: "", 4: " c \r"}
    assert by_file["small.txt"] == {1: "only"}
    assert by_file["tail.txt"] == {1: "no final feed"}
    assert "empty.txt" not in by_file


def test_read_lines_keeps_or_strips_carriage_returns(spark, out_dir):
    folder = f"{out_dir}/in"
    write_files(folder, {"a.txt": b"x\r\ny\rz\n"})
    assert [r.value for r in read_lines(spark, folder).collect()] == ["x\r", "y\rz"]
    assert [r.value for r in read_lines(spark, folder, strip_cr=True).collect()] == ["x", "y\rz"]


def test_single_and_sharded_sinks_round_trip(spark, out_dir):
    # Invented lines: repeats, empty, spaces, tab, carriage return, non-Latin text.
    values = ["a", "a", "", "  ", "tab\there", "cr\r", "日本語", "é"]
    df = inline_table(spark, values).repartition(3)
    write_text_single(df, "value", f"{out_dir}/single")
    parts = [f for f in os.listdir(local(f"{out_dir}/single")) if f.endswith(".txt")]
    assert len(parts) == 1
    assert Counter(r.value for r in read_lines(spark, f"{out_dir}/single").collect()) == Counter(values)
    write_text_shards(df, "value", f"{out_dir}/shards")
    shards = [f for f in os.listdir(local(f"{out_dir}/shards")) if f.endswith(".txt")]
    assert len(shards) >= 1
    assert Counter(r.value for r in read_lines(spark, f"{out_dir}/shards").collect()) == Counter(values)


def test_inline_sources(spark):
    assert [r.value for r in integer_range(spark, 1, 10).collect()] == list(range(1, 10))
    df = inline_table(spark, [15.0, 5.0, 5.0], "double")
    assert sorted(r.value for r in df.collect()) == [5.0, 5.0, 15.0]


def test_sinks_refuse_or_skip_null_lines(spark, out_dir):
    import pytest

    df = spark.createDataFrame([("a",), (None,)], "value string")
    with pytest.raises(Exception, match="null line"):
        write_text_shards(df, "value", f"{out_dir}/refused")
    write_text_single(df, "value", f"{out_dir}/skipped", nulls="skip")
    assert [r.value for r in read_lines(spark, f"{out_dir}/skipped").collect()] == ["a"]


def test_name_shards(spark, out_dir):
    from linewise.sources.text_sink import name_shards

    df = inline_table(spark, [str(i) for i in range(20)]).repartition(3)
    write_text_shards(df, "value", f"{out_dir}/many")
    names = name_shards(spark, f"{out_dir}/many", "output")
    assert names == [f"output-{i:05d}-of-00003.txt" for i in range(3)]
    listed = os.listdir(local(f"{out_dir}/many"))
    assert set(names) <= set(listed) and not [f for f in listed if f.startswith("part-")]
    assert sorted(r.value for r in read_lines(spark, f"{out_dir}/many").collect()) == sorted(str(i) for i in range(20))
    write_text_single(df, "value", f"{out_dir}/one")
    assert name_shards(spark, f"{out_dir}/one", "both", ".txt") == ["both.txt"]


def test_record_counts_from_text_files(spark, out_dir):
    import pytest

    from linewise.plans.files import record_branch_counts, record_name_counts

    # Invented record files, one with a short line.
    write_files(f"{out_dir}/ok", {"a.txt": b"1,Ada,x,Accounts\r\n2,Bo,x, HR\n", "b.txt": b"3,Ada,x,Accounts\n"})
    write_files(f"{out_dir}/bad", {"a.txt": b"1,Ada,x,Accounts\n1,Ada\n"})
    names = record_name_counts(spark, f"{out_dir}/ok", "Accounts", f"{out_dir}/r1", policy="fail")
    assert sorted(r.line for r in names.collect()) == ["Ada: 2"]
    branches = record_branch_counts(spark, f"{out_dir}/ok", ("Accounts", "HR"), f"{out_dir}/r2")
    assert sorted(r.line for r in branches.collect()) == ["Accounts, Ada: 2", "HR, Bo: 1"]
    with pytest.raises(Exception, match="fewer than 4 fields"):
        record_name_counts(spark, f"{out_dir}/bad", "Accounts", f"{out_dir}/r3", policy="fail")
    lenient = record_name_counts(spark, f"{out_dir}/bad", "Accounts", f"{out_dir}/r4")
    assert [r.line for r in lenient.collect()] == ["Ada: 1"]


def test_exports_of_inline_collections(spark, out_dir):
    from pyspark.sql import functions as F

    from linewise.operators.records import explode_map_entries
    from linewise.plans.exports import export_lines, int_list_lines_job, int_value_lines_job

    # a map of lists, exploded into entries and rendered as key: [v1, ...]
    maps = spark.createDataFrame([({"row1": [1, 2, 3, 4, 5], "row2": [1, 2, 3, 4, 5]},)], "m map<string,array<int>>")
    entries = explode_map_entries(maps, "m").withColumn("entry_id", F.monotonically_increasing_id())
    lines = export_lines(int_list_lines_job(entries), "line", f"{out_dir}/maps", single=True)
    assert sorted(r.line for r in lines.collect()) == ["row1: [1, 2, 3, 4, 5]", "row2: [1, 2, 3, 4, 5]"]
    # the integers 1 to 9 rendered in decimal
    ints = integer_range(spark, 1, 10).withColumn("value_id", F.col("value").cast("bigint"))
    rendered = export_lines(int_value_lines_job(ints), "line", f"{out_dir}/ints", single=True)
    assert sorted(r.line for r in rendered.collect()) == [str(i) for i in range(1, 10)]
    # made-up sentences and subject,score strings pass through unchanged
    sentences = ["One line.", "Two lines, here.", "", "Last  one"]
    scores = ["maths,52", "art,70", "maths,48", "music,n/a", "art,70"]
    for name, values in (("sentences", sentences), ("scores", scores)):
        back = export_lines(inline_table(spark, values), "value", f"{out_dir}/{name}")
        assert Counter(r.line for r in back.collect()) == Counter(values)


def test_per_key_sum_of_nothing_has_no_rows(spark):
    from linewise.operators.aggregates import count_per_key, sum_per_key

    empty = spark.createDataFrame([], "k string, v int")
    assert count_per_key(empty, ["k"]).collect() == []
    assert sum_per_key(empty, ["k"], "v").collect() == []


def test_ingest_text_files_stores_numbered_lines(spark, out_dir):
    from linewise.plans.files import ingest_text_files

    # invented note files: CRLF endings, an empty line and a line of spaces
    write_files(f"{out_dir}/notes", {"n1.txt": b"Pabe zeka.\r\n\r\n   \n", "n2.txt": b"one\n"})
    table = ingest_text_files(spark, f"{out_dir}/notes", f"{out_dir}/ingested")
    got = {(r.source_file, r.line_no): r.value for r in table.collect()}
    assert got == {("n1.txt", 1): "Pabe zeka.", ("n1.txt", 2): "", ("n1.txt", 3): "   ", ("n2.txt", 1): "one"}
    assert table.columns == ["source_file", "line_no", "value"]


def test_numbering_without_broadcast_gives_the_same_lines(spark, out_dir):
    write_files(f"{out_dir}/in", {"a.txt": ("\n".join(f"l{i}" for i in range(300)) + "\n").encode()})
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    with small_splits(spark, 200):
        broadcast = read_numbered_lines(spark, f"{out_dir}/in").collect()
        for k in keys:
            spark.conf.set(k, "-1")  # no automatic broadcast: the split table is shuffled
        try:
            joined = read_numbered_lines(spark, f"{out_dir}/in").collect()
        finally:
            for k, v in old.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
    assert sorted(map(tuple, joined)) == sorted(map(tuple, broadcast))
    assert sorted(r.line_no for r in joined) == list(range(1, 301))


def test_numbering_survives_a_change_of_cores(spark, out_dir):
    # Spark derives the splits of small files from this setting's default, the number of cores.
    write_files(f"{out_dir}/in", {"a.txt": ("\n".join(f"l{i}" for i in range(20_000)) + "\n").encode()})
    key = "spark.sql.leafNodeDefaultParallelism"
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set(key, "4")
        lines = read_numbered_lines(spark, f"{out_dir}/in")
        spark.conf.set(key, "7")
        got = {r.line_no: r.value for r in lines.collect()}
    finally:
        spark.conf.unset(key)
        spark.conf.set("spark.sql.files.openCostInBytes", open_cost)
    assert got == {i + 1: f"l{i}" for i in range(20_000)}


def test_small_files_are_read_by_few_tasks(spark, out_dir, monkeypatch):
    from linewise.sources import text_files

    write_files(f"{out_dir}/in", {f"f{i}.txt": b"a\nb\n" for i in range(200)})
    parts, stored = [], text_files._stored

    def counted(df, path):
        parts.append(df.rdd.getNumPartitions())
        return stored(df, path)

    monkeypatch.setattr(text_files, "_stored", counted)
    spark.conf.unset("spark.sql.files.openCostInBytes")  # other tests may have set it
    got = read_numbered_lines(spark, f"{out_dir}/in").collect()
    assert parts[0] <= spark.sparkContext.defaultParallelism + 1
    assert sorted((r.source_file, r.line_no, r.value) for r in got) == sorted(
        (f"f{i}.txt", n, v) for i in range(200) for n, v in ((1, "a"), (2, "b"))
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_collections_are_exported_in_shards(spark, out_dir):
    from linewise.plans.exports import export_collections_sharded

    spark.createDataFrame([(1, None, "maths, 5"), (2, None, ""), (3, None, "maths, 5")], "line_id bigint, loaded_at timestamp_ntz, value string").write.parquet(f"{out_dir}/in/score_lines.parquet")
    spark.createDataFrame([(1, 1, "a", [1, None, -2]), (2, 1, "b", []), (3, 1, "c", None)], "entry_id bigint, map_id bigint, entry_key string, values array<int>").write.parquet(f"{out_dir}/in/int_lists.parquet")
    spark.createDataFrame([(1, -5), (2, None), (3, 7)], "value_id bigint, value int").write.parquet(f"{out_dir}/in/int_values.parquet")
    rows = sorted(tuple(r) for r in export_collections_sharded(spark, f"{out_dir}/in", f"{out_dir}/out").collect())
    assert rows == [
        ("int_lists", "a: [1, null, -2]"), ("int_lists", "b: []"), ("int_lists", "c: null"),
        ("int_values", "-5"), ("int_values", "7"),
        ("score_lines", ""), ("score_lines", "maths, 5"), ("score_lines", "maths, 5"),
    ]


def test_numbering_moves_no_lines(spark, out_dir):
    """Many made-up splits, numbered in one and in several parts; only the splits are sent around."""
    lines = [(f"f{f}", 100 * b, (f * 10 + b) * 1000 + i, f"{f}.{b}.{i}") for f in range(6) for b in range(5) for i in range(f + b)]
    tagged = spark.createDataFrame(lines, "_file string, _block bigint, _rid bigint, value string").repartition(4)
    for at_once in (1000, 7):
        found = number_lines(tagged, at_once)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        numbers = {}
        for r in sorted(found.collect(), key=lambda r: (r._file, r._block, r._rid)):
            numbers.setdefault(r._file, []).append(r.line_no)
        assert all(own == list(range(1, len(own) + 1)) for own in numbers.values())
        assert sum(map(len, numbers.values())) == len(lines)


def test_even_shards_split_a_hot_partition(spark, out_dir):
    """A made-up table with nearly all lines in one partition."""
    lines = spark.range(0, 40_000, 1, 1).selectExpr(
        "concat(sha2(cast(id as string), 512), sha2(cast(-id as string), 512)) as line"
    )
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_text_shards(lines, "line", f"{out_dir}/even", even=True)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    sizes = [r.n for r in spark.read.text(f"{out_dir}/even").groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 40_000 and len(sizes) > 2 and max(sizes) < 20_000
