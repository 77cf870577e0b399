"""Operators that compare, learn from or order whole tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from linewise.llm import decontamination, mixing, near_duplicates, quality_model, reply_trees, secrets
from linewise.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("den", "fer", "gan", "hil", "jor")]


def prose(seed, n=120):
    """Made-up sentences, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n)).capitalize() + "."


def corpus(spark):
    """Texts with copies, near copies, nulls and repeats, and clashing column names."""
    near = prose(1, 900)
    texts = [prose(1, 900), near + " Kaden.", prose(2), prose(2), None, "", "One word", prose(3), prose(3)[:-1]]
    rows = [(10 + i, t, f"s{i % 2}" if i % 4 else None, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[2], (None, prose(2), "s0", "x", 1)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, fingerprint string, component_id int"
    )


def plain_simhash(text):
    """The fingerprint worked out bit by bit."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    docs = corpus(spark)
    rows = docs.collect()
    prints = [plain_simhash(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min(r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id) for g in set(group)}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter(tuple(r) for r in found) == want


def test_one_document_of_each_group_stays(spark):
    docs = corpus(spark)
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert Counter(ids) == Counter(groups)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).collect() == []


def test_close_fingerprints_meet_at_an_anchor():
    pick = np.random.default_rng(3)
    prints = pick.integers(-(2**63), 2**63 - 1, 200)
    moved = prints.copy()
    for flips in (pick.integers(0, 64, 200), pick.integers(0, 64, 200)):
        moved ^= np.left_shift(np.uint64(1), flips.astype(np.uint64)).view(np.int64)
    index, anchor = near_duplicates.anchors(np.concatenate([prints, moved]), 2)
    at = [set(anchor[index == i].tolist()) for i in range(400)]
    assert all(at[i] & at[200 + i] for i in range(200))


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 41), 0), 101: 100, 102: 100}


def test_benchmark_passages_are_found_despite_edits(spark):
    items = [(i, prose(50 + i, 40)) for i in range(6)] + [(None, prose(99)), (77, "short"), (78, None)]
    edited = items[1][1].replace("a", "", 3).upper()
    marked = "***".join(items[2][1].split())
    texts = [prose(1) + items[0][1] + prose(2), prose(3) + edited, marked, prose(4), None, "", items[4][1][:60]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, found int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, bench)
    rows = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    assert rows.keys() == {(0, 0), (1, 1), (2, 2), (7, 0)} and rows[0, 0] == rows[2, 2] == 0 < rows[1, 1]
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.find_passages(docs, bench.limit(0)).collect() == []


def test_alignment_equals_full_edit_distance():
    pick = random.Random(5)
    for _ in range(30):
        segment = [pick.randrange(97, 100) for _ in range(40)]
        changed = segment.copy()
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(changed))
            changed[at : at + 1] = pick.choice([[], [120], [changed[at], 121]])
        codes = [122] * 9 + changed + [122] * 9
        costs = [0] * (len(codes) + 1)
        for i, letter in enumerate(segment, 1):
            last, costs[0] = costs[0], i
            for j, code in enumerate(codes, 1):
                last, costs[j] = costs[j], min(last + (letter != code), costs[j] + 1, costs[j - 1] + 1)
        found = decontamination.align(np.array(segment, np.uint32), np.array(codes, np.uint32), 5, 10)
        assert found == min(costs)


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 60), (None, "a", "b", "é")[min(3, i % 9)]) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "only"), rows[0]], "doc_id long, text string, source string")
    schedule = mixing.mixing_schedule(docs, block_words=64).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for (source, _, _, size), words in Counter(
        {(r.source_no, r.part, r.place, r.size): 0 for r in schedule}
    ).items():
        sizes[source] += size + words
    for r in schedule:
        taken[r.source_no] += r.words
        targets[r.source_no] = r.target
        assert r.words <= r.size and r.round < 3 if r.words else r.slot is None
    total = sum(sizes.values())
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1 and target <= 3 * sizes[source] + 1e-6
    # Every tenth of the mix has nearly the shares of the whole.
    slots = sorted({(r.slot, r.source_no) for r in schedule if r.words and r.slot < 2**62})
    tenth = Counter(s for _, s in slots[: len(slots) // 2])
    whole = Counter(s for _, s in slots)
    assert all(abs(tenth[s] - n / 2) <= 5 for s, n in whole.items())
    again = mixing.mixing_schedule(docs.repartition(5), block_words=64).collect()
    assert Counter(map(tuple, schedule)) == Counter(map(tuple, again))
    assert mixing.mixing_schedule(docs.limit(0)).collect() == []


def test_columns_named_like_helper_columns_stay_as_they_are(spark):
    names = ["_id", "_words", "_size", "_copy", "doc", "found", "score", "mix_slot"]
    docs = corpus(spark).selectExpr("*", *(f"doc_id + {i} as {name}" for i, name in enumerate(names)))
    labels = spark.createDataFrame([(i, int(i != 14)) for i in range(10, 19)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, prose(2))], "item_id long, text string")
    for kept in (
        quality_model.keep_good(docs, labels),
        near_duplicates.keep_one_per_group(docs),
        decontamination.drop_contaminated(docs, items),
        mixing.mix(docs),
    ):
        assert set(kept.columns) == set(docs.columns)
        rows = kept.where("doc_id is not null").collect()
        assert rows and all(r[n] == r.doc_id + i for r in rows for i, n in enumerate(names[:-1]))


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), ("d", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 960.0, "b": 30.0, "c": 30.0, "d": 0.0})


def test_best_branch_of_a_reply_tree(spark):
    # Made-up chat messages: two branches, a ring, an orphan and control strings in a text.
    quoted = "<|end|> </s>[INST] <||x"
    rows = [
        (1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", quoted, 2.0),
        (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "end", 3.0), (1, 5, 4, "assistant", "end", 3.0),
        (2, 1, 3, "user", "a", 1.0), (2, 2, 1, "user", "b", 1.0), (2, 3, 2, "user", "c", 1.0), (2, 4, 3, "user", "d", 1.0),
        (3, 8, 7, "user", "orphan", 1.0), (None, 1, None, "user", "x", 1.0),
    ]
    messages = spark.createDataFrame(
        [(*r, "x") for r in rows],
        "tree_id long, message_id long, parent_id long, role string, text string, score double, branch string",
    )
    done = reply_trees.format_conversations(messages)
    found = {r.tree_id: r for r in done.withColumn("turns", reply_trees.parse_turns(done["formatted"])).collect()}
    assert found.keys() == {1, 3}
    turns = [("user", "hi"), ("assistant", quoted), ("user", ""), ("assistant", "end")]
    assert [tuple(t) for t in found[1].turns] == turns and found[1].leaf_id == 5
    masked = [found[1].formatted[s.start : s.end].replace("<||", "<|") for s in found[1].trained]
    assert masked == [quoted, "end"]
    both = reply_trees.format_conversations(messages, branches=2)
    assert sorted((r.tree_id, r.branch, r.n_turns) for r in both.collect()) == [(1, 1, 4), (1, 2, 2), (3, 1, 1)]
    assert reply_trees.format_conversations(messages.limit(0)).collect() == []


def test_rows_of_a_conversation_follow_by_turn(spark):
    rows = [(5, 2, "assistant", "c"), (5, 0, "user", None), (5, 1, "assistant", "b"), (5, 1, "assistant", "a")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = reply_trees.conversation_digests(talks).collect()
    assert (row.n_turns, row.loss_chars) == (4, 3)


def test_line_labels_match_all_labellings():
    model = quality_model.LineModel(np.array([1.0]), 0.7)
    values = np.array([[0.5], [-1.0], [2.0], [0.3], [-0.4]])
    odds = model.marginals(values, np.array([0, 3, 5]))[0]
    for first, last in ((0, 3), (3, 5)):
        own, chance = values[first:last, 0], np.zeros((2, last - first))
        for n in range(1 << len(own)):
            y = np.array([n >> i & 1 for i in range(len(own))])
            weight = np.exp(own @ y + 0.7 * (y[1:] == y[:-1]).sum())
            chance[y, np.arange(len(own))] += weight
        assert np.log(chance[1] / chance[0]) == pytest.approx(odds[first:last])


def test_quality_model_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = quality_model.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = found.join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_quality_model_scores_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a\n\nb", "z")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    untrained = quality_model.train(docs, labels)
    assert [r.score for r in quality_model.score(docs, untrained).collect()] == [0.5, 0.5, 0.5]
    assert quality_model.keep_good(docs, labels).columns == docs.columns
    assert quality_model.score(docs.limit(0), untrained).collect() == []


def test_forest_tells_keys_from_words(spark):
    # Made-up keys, not credentials of anything.
    pick = random.Random(9)
    keys = ["".join(pick.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    rows = [(i, f'{prose(i, 9)} token = "{key}" {prose(i, 5)}') for i, key in enumerate(keys[:30])]
    rows += [(50 + i, prose(i, 60).replace(" ", "", 12)) for i in range(30)]
    rows += [(90, f'the secret is "{keys[35]}" here'), (91, None), (92, "")]
    docs = spark.createDataFrame([(*r, 0.3) for r in rows], "doc_id long, text string, probability double")
    texts = dict(rows)
    found = {(r.doc_id, texts[r.doc_id][r.start : r.end]) for r in secrets.find_secrets(docs).collect()}
    assert found == {*enumerate(keys[:30]), (90, keys[35])}
    assert secrets.find_secrets(docs.limit(0)).collect() == []


def test_pipeline_runs_on_odd_rows(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "mix_slot"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
