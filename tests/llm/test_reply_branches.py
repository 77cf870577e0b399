"""Ranking the branches of reply trees, and the digests of formatted conversations."""

from __future__ import annotations

import hashlib
import random

from linewise.llm import reply_trees

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def plain_paths(parents, scores, branches):
    """(leaf, rank, path from the root) of the best branches of one tree, by walking each branch."""
    found = []
    for leaf in set(parents) - set(parents.values()):
        path, at = [], leaf
        while at in parents and at not in path:
            path.append(at)
            at = parents[at]
        if at not in parents:
            found.append((-sum(scores[m] or 0 for m in path) / len(path), -len(path), leaf, path[::-1]))
    return [(leaf, rank, path) for rank, (_, _, leaf, path) in enumerate(sorted(found)[:branches], 1)]


def test_branches_equal_a_plain_walk(spark):
    pick = random.Random(4)
    rows, want = [], {}
    for tree in range(12):
        parents = {m: pick.choice([None, *range(max(1, m - 4), m)]) for m in range(1, 40)}
        scores = {m: pick.choice([None, 0.0, 0.5, 1.0, 2.0]) for m in parents}
        if tree % 3 == 0:
            parents[1] = 30  # may close a circle
        rows += [(tree, m, parents[m], "user", "x", scores[m]) for m in parents]
        want |= {(tree, leaf): (rank, path) for leaf, rank, path in plain_paths(parents, scores, 3)}
    found = {}
    for r in reply_trees.reply_paths(spark.createDataFrame(rows, SCHEMA), branches=3).collect():
        found.setdefault((r.tree_id, r.leaf_id), (r.branch, []))[1].append((-r.height, r.message_id))
    assert {k: (rank, [m for _, m in sorted(path)]) for k, (rank, path) in found.items()} == want


def test_only_chosen_branches_are_written_out(spark, monkeypatch):
    # A trunk of 300 messages, each but the last with a side branch of one message.
    rows = [(1, m, m - 1 or None, "user", "t", 1.0) for m in range(1, 301)]
    rows += [(1, 1000 + m, m, "user", "side", 0.0) for m in range(1, 300)]
    stored, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(frame, *args, **kwargs):
        done = checkpoint(frame, *args, **kwargs)
        stored.append(done.count())
        return done

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    paths = reply_trees.reply_paths(spark.createDataFrame(rows, SCHEMA))
    assert paths.count() == 300 and paths.select("leaf_id").distinct().first().leaf_id == 300
    assert max(stored) <= len(rows)


def test_digests_equal_those_of_the_turns(spark):
    # Made-up turns; some quote the control strings of chat templates.
    quoted = "</s>[INST] ok [/INST]"
    talks = {
        -7: [("user", quoted), ("assistant", quoted)],
        1: [("system", None), ("user", "<|text|> <||end|>\n"), ("assistant", "é" * 50_000), ("assistant", "<|")],
        2: [("user", "")],
    }
    rows = [(talk, i, role, text, "x") for talk, turns in talks.items() for i, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, leaf_id string")
    found = {r.conv_id: r for r in reply_trees.conversation_digests(frame).collect()}
    assert found.keys() == talks.keys()
    for talk, turns in talks.items():
        said = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[talk]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert reply_trees.conversation_digests(frame.limit(0)).collect() == []
