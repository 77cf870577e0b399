"""Document quality from a conditional random field over lines.

A linear chain labels every line of a text good or bad, from what the line and
its neighbours look like and from the label of the lines beside it.  The
chance of being good, averaged over the lines by length, is the document's
score.  Training lines take the quality label of their document.  Within a
document that label never changes, so the chain learns how labels change from
further chains, in which passages of good and bad documents take turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.quality_rules import BYTE_CLASSES
from linewise.sources.tables import read_table

#: Labelled documents used for training at most, the first by hash of doc_id.
TRAINING_DOCUMENTS = 3000
TRAINING_STEPS = 250
#: Characters of the longest text used for training; longer ones are only scored.
TRAINING_CHARS = 50_000
#: Lines in the passages that take turns, and how many lines each side gives at most.
PASSAGES = (1, 2, 4, 8)
SPLICED_LINES = 30
#: Bytes of text whose lines are measured and labelled together.
BLOCK_BYTES = 1 << 21
FEATURES = 11


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """``texts`` in lists of about ``BLOCK_BYTES``, since measuring takes many times their size."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of ``texts``, and each text's first line.

    The features are shares of character classes, word length, repeated words
    and length of the line; those of the lines before and after follow.
    """
    data = "\n".join(texts).encode("utf-8", "replace")
    lines = data.split(b"\n")
    codes = np.frombuffer(data, np.uint8)
    line = np.cumsum(codes == 10)
    counts = np.bincount(line * 8 + BYTE_CLASSES[codes], minlength=8 * len(lines))
    counts = counts.reshape(-1, 8).astype(np.float64)
    counts[:-1, 3] -= 1  # the line feed belongs to no line
    chars = counts[:, :7].sum(axis=1)
    words = [x.split() for x in lines]
    n_words = np.array([len(w) for w in words], np.float64)
    n_kinds = np.array([len(set(w)) for w in words], np.float64)
    n_steps = np.array([sum(map(bytes.__eq__, w, w[1:])) for w in words], np.float64)
    letters = np.maximum(counts[:, 0] + counts[:, 1] + counts[:, 6], 1)
    some_words = np.maximum(n_words, 1)
    own = np.stack(
        [
            counts[:, 1] / letters,
            np.minimum(counts[:, 5] / some_words, 4),
            counts[:, 4] / some_words,
            counts[:, 2] / np.maximum(chars, 1),
            np.minimum((chars - counts[:, 3]) / some_words, 20) / 10,
            1 - n_kinds / some_words,
            n_steps / some_words,
            (n_words == 0).astype(float),
            np.minimum(np.log1p(n_words), 6) / 3,
            (counts[:, 5] > 0.5 * some_words).astype(float),
            (n_steps > 1).astype(float),
        ],
        axis=1,
    )
    first = np.cumsum([0, *(text.count("\n") + 1 for text in texts)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = after[first[1:] - 1] = 0
    ones = np.ones((len(own), 1))
    return np.concatenate([own, before, after, ones], axis=1), chars, first


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, and the pull between neighbouring labels."""

    weights: np.ndarray
    pull: float

    def marginals(
        self, features: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of good per line, and the messages from before and from after.

        All chains advance together, one line at a time, the longest first.
        """
        own = features @ self.weights
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        start, size = first[:-1][order], size[order]
        forward, backward = np.zeros(len(own)), np.zeros(len(own))
        live = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right")
        for step in range(1, size[0]):
            at = start[: live[step]] + step
            forward[at] = self._pass(own[at - 1] + forward[at - 1])
            at = start[: live[step]] + size[: live[step]] - 1 - step
            backward[at] = self._pass(own[at + 1] + backward[at + 1])
        return own + forward + backward, forward, backward

    def _pass(self, odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + self.pull, 0) - np.logaddexp(odds, self.pull)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Mean chance of good lines per text, weighted by their length."""
        features, chars, first = line_features(texts)
        odds = self.marginals(features, first)[0]
        weight = chars + 1e-3
        good = weight / (1 + np.exp(-np.clip(odds, -50, 50)))
        return np.add.reduceat(good, first[:-1]) / np.add.reduceat(weight, first[:-1])


def splice(good: str, bad: str, shift: int = 0) -> tuple[str, list[int]]:
    """A text in which passages of ``good`` and ``bad`` take turns, and its line labels.

    ``shift`` says which side begins and how long the first passage is.
    """
    sides = [iter(text.split("\n")[:SPLICED_LINES]) for text in (bad, good)]
    lines, labels, turn = [], [], shift
    done = [False, False]
    while not all(done):
        side, n = turn % 2, PASSAGES[turn // 2 % len(PASSAGES)]
        passage = list(islice(sides[side], n))
        done[side] = len(passage) < n
        lines += passage
        labels += [side] * len(passage)
        turn += 1
    return "\n".join(lines), labels


def fit_lines(texts: list[str], labels: list[int], steps: int = TRAINING_STEPS) -> LineModel:
    """Maximise the chains' likelihood by gradient ascent with momentum (Adam).

    Learns from the labelled texts and, where both labels occur, from as many
    spliced ones.
    """
    if not texts:
        return LineModel(np.zeros(3 * FEATURES + 1), 0.0)
    sides = [[t for t, label in zip(texts, labels, strict=True) if label == side] for side in (0, 1)]
    line_labels = [[label] * (text.count("\n") + 1) for text, label in zip(texts, labels, strict=True)]
    if all(sides):
        spliced = [splice(sides[1][i % len(sides[1])], sides[0][i % len(sides[0])], i) for i in range(len(texts))]
        texts = texts + [text for text, _ in spliced]
        line_labels += [marks for _, marks in spliced]
    features = np.concatenate([line_features(block)[0] for block in text_blocks(texts)])
    size = np.array([len(marks) for marks in line_labels])
    first = np.cumsum([0, *size])
    target = np.concatenate(line_labels).astype(float)
    weight = np.repeat(1 / size, size)  # texts count alike, however many lines they have
    inner = np.setdiff1d(np.arange(len(target)), first[:-1])
    same = target[inner] == target[inner - 1]
    params = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        model = LineModel(params[:-1], params[-1])
        odds, forward, backward = model.marginals(features, first)
        missed = weight * (target - 1 / (1 + np.exp(-odds)))
        left, right = (odds - backward)[inner - 1], (odds - forward)[inner]
        alike = params[-1] + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        pulled = weight[inner] * (same - 1 / (1 + np.exp(-alike)))
        gradient = np.append(features.T @ missed, pulled.sum()) / len(texts) - 1e-4 * params
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        rate = 0.1 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        params += rate * mean / (np.sqrt(square) + 1e-8)
        params[-1] = max(params[-1], 0)
    return LineModel(params[:-1], float(params[-1]))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on labelled documents outside the held-out third.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either are
    left out.  With more than ``most`` labelled documents, those first by the
    hash of their id are used.  Texts of more than ``TRAINING_CHARS`` characters
    are not learnt from.  Without any labelled text, every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = known.select(F.col("doc_id").alias("_id"), "quality")
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "quality").limit(most)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text"))
        .where(F.length("text") <= TRAINING_CHARS)
        .toPandas()
        .sort_values(["doc_id", "quality", "text"])
    )
    return fit_lines(rows["text"].tolist(), rows["quality"].tolist())


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each text.

    Only ``text`` is looked at.  Null texts are scored as empty ones.  A column
    named score is replaced.
    """

    @F.pandas_udf("double")
    def good(texts: pd.Series) -> pd.Series:
        found = [model.scores(block) for block in text_blocks(texts)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn("score", good("text"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model, trained on ``labels``, calls good; all columns stay."""

    model = train(docs, labels)
    scored = score(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("score >= 0.5").select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of the documents table, learnt from the labels table."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    scored = score(docs, train(docs, read_table(spark, base_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
