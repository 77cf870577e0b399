"""Texts in which good and bad passages take turns."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from linewise.llm import quality_model


def text(seed, good):
    """Made-up lines: sentences, or words and symbols repeated without sense."""
    pick = random.Random(seed)
    words = ["river", "stone", "Anna", "walks", "under", "tall", "trees", "because", "evening", "comes"]
    lines = []
    for _ in range(pick.randrange(1, 25)):
        line = [pick.choice(words) for _ in range(pick.randrange(5, 25))]
        lines.append(" ".join(line) + "." if good else f"{line[0]} {line[0]} ## {line[1]}| $$ " * (len(line) // 4))
    return "\n".join(lines)


def test_passages_are_told_apart():
    labels = [i % 3 > 0 for i in range(300)]
    model = quality_model.fit_lines([text(i, good) for i, good in enumerate(labels)], [int(x) for x in labels])
    right, scores, shares = [], [], []
    for i in range(100):
        mixed, marks = quality_model.splice(text(1000 + i, True), text(2000 + i, False), i)
        features, chars, first = quality_model.line_features([mixed])
        right += ((model.marginals(features, first)[0] > 0) == np.array(marks, bool)).tolist()
        scores.append(model.scores([mixed])[0])
        shares.append((chars * marks).sum() / chars.sum())
    assert np.mean(right) > 0.95
    assert np.corrcoef(scores, shares)[0, 1] > 0.95


def test_splicing_keeps_every_line_and_its_label():
    good, bad = [f"g{i}" for i in range(9)], [f"b{i}" for i in range(3)]
    for shift in range(8):
        mixed, labels = quality_model.splice("\n".join(good), "\n".join(bad), shift)
        lines = mixed.split("\n")
        assert [x for x in lines if x[0] == "g"] == good and [x for x in lines if x[0] == "b"] == bad
        assert labels == [int(x[0] == "g") for x in lines]


def test_training_measures_texts_in_blocks(monkeypatch):
    texts = [f"{word} " * 4000 for word in ("good", "poor") * 25]
    monkeypatch.setattr(quality_model, "BLOCK_BYTES", 1 << 16)
    tracemalloc.start()
    model = quality_model.fit_lines(texts, [1, 0] * 25, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * sum(map(len, texts))
    monkeypatch.setattr(quality_model, "BLOCK_BYTES", 1 << 30)
    whole = quality_model.fit_lines(texts, [1, 0] * 25, steps=2)
    assert model.pull == whole.pull and (model.weights == whole.weights).all()
