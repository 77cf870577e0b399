"""Mixing of document sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end; the mix reads this
stream in blocks of equally many words, from the start again where a source is
taken more than once.  The points of the golden-ratio sequence, mapped through
the cumulative weights, say which source each slot of the mix goes to.  They
spread every source evenly, so any stretch of the mix has nearly the target
weights.  The n-th slot of a source takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.spans import count_words
from linewise.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
WEIGHTS = (1, 2, 3)
#: A source is taken this many times over at most.
MAX_PASSES = 3
BLOCK_WORDS = 512
SHUFFLE_SEED = 7
GOLDEN = (5**0.5 - 1) / 2
#: Parts that running totals are summed in, so that no task holds a whole source.
STREAM_PARTS_BITS = 12
SLOT_PART = 1 << 16
#: Cells of the unit interval by which points find their source.
CELLS = 4096


def _running(rows: DataFrame, order: Sequence[str], amount: str | Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier rows of the same source.

    Rows come in order of their ``part``, then of ``order``; parts are summed
    in parallel.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    earlier = (Window.unboundedPreceding, -1)
    parts = rows.groupBy("source_no", "part").agg(F.sum(amount).alias("_sum"))
    by_source = Window.partitionBy("source_no").orderBy("part").rowsBetween(*earlier)
    parts = parts.select("source_no", "part", F.sum("_sum").over(by_source).alias("_earlier"))
    by_part = Window.partitionBy("source_no", "part").orderBy(*order)
    return (
        rows.withColumn("place", F.row_number().over(by_part))
        .withColumn("_here", F.sum(amount).over(by_part.rowsBetween(*earlier)))
        .join(parts, ["source_no", "part"])
        .withColumn("before", F.coalesce("_earlier", F.lit(0)) + F.coalesce("_here", F.lit(0)))
        .drop("_earlier", "_here")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Number the sources and give each its target in words.

    ``sizes`` has source and source_size.  Sources take the weights in turn, by
    code point, null last, and share the words of all sources.  No target is
    above ``MAX_PASSES`` times its source; the others share what is left over.

    The common level of words per weight is the largest one found by filling
    sources in the order in which they reach their limit.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))) + 1)
    every = Window.partitionBy()
    filled = every.orderBy(F.col("_limit") / F.col("weight"), "source_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    words = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(filled), F.lit(0))
    shares = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (
        sizes.withColumn("source_no", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", turn.cast("double"))
        .withColumn("_limit", MAX_PASSES * F.col("source_size"))
        .withColumn("_level", words / shares)
        .withColumn("_level", F.max("_level").over(every))
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("weight") * F.col("_level")))
        .withColumn("wanted", F.round("target").cast("long"))
        .drop("_limit", "_level")
    )


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Slots of the mix: source_no, block (the how-manieth slot of its source) and slot."""
    blocks = F.ceil(F.col("wanted") / block_words)
    every = Window.partitionBy().orderBy("source_no")
    shares = sources.select(
        "source_no",
        F.sum(blocks).over(Window.partitionBy()).alias("n"),
        (F.sum(blocks).over(every) - blocks).alias("low"),
        F.sum(blocks).over(every).alias("high"),
    ).where("high > low")
    total = shares.agg(F.max("n")).first()[0] or 0
    shares = shares.selectExpr("source_no", "low / n as low", "high / n as high").withColumn(
        "cell", F.explode(F.expr(f"sequence(int(low * {CELLS}), int(high * {CELLS}))"))
    )
    point = F.col("slot") * F.lit(GOLDEN)
    points = (
        sources.sparkSession.range(total)
        .withColumnRenamed("id", "slot")
        .withColumn("point", point - F.floor(point))
        .withColumn("cell", (F.col("point") * CELLS).cast("int"))
        .withColumn("part", F.floor(F.col("slot") / SLOT_PART))
    )
    given = points.join(shares, "cell").where("point >= low and point < high")
    ranked = _running(given.select("source_no", "part", "slot"), ["slot"], F.lit(1))
    return ranked.select("source_no", F.col("before").alias("block"), "slot")


def mixing_schedule(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Say where in the mix, and how much of, each document is taken.

    Takes doc_id, text and source; other columns are ignored.  Returns a row
    for every time a document is taken, and one for a document that isn't:
    source_no, part and place (which together name the document's row), doc_id,
    size and source_size in words, target of its source, round (0 for the first
    time), words (how many of its first words are taken, all but for the last
    document that a target has room for) and slot (null if not taken).
    Documents of one slot follow each other by part and place.  Null and empty
    texts have size 0 and are never taken.  Reruns give the same schedule.
    """
    key = F.xxhash64(F.lit(SHUFFLE_SEED), "doc_id")
    sized = docs.select(
        "doc_id",
        "source",
        count_words(F.coalesce("text", F.lit("")), SPACE).alias("size"),
        key.alias("key"),
    ).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = sources.checkpoint()
    numbered = (
        sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source", "source", "weight")
        .withColumn("part", F.shiftrightunsigned("key", 64 - STREAM_PARTS_BITS))
    )
    laid = _running(numbered, ["key", "doc_id", "size"], "size")
    rounds = F.array(
        *(
            F.struct(
                F.lit(i).alias("round"),
                F.least("size", F.col("wanted") - F.col("before") - i * F.col("source_size")).alias("words"),
            )
            for i in range(MAX_PASSES)
        )
    )
    taken = laid.select(
        "source_no", "part", "place", "doc_id", "size", "source_size", "target", "before",
        F.inline_outer(F.filter(rounds, lambda r: r["words"] > 0)),
    )
    block = F.floor((F.col("before") + F.col("round") * F.col("source_size")) / block_words)
    last = F.when(F.col("words") > 0, F.coalesce("slot", F.lit(2**62) + F.col("block")))
    return (
        taken.withColumn("block", block)
        .join(_slots(sources, block_words), ["source_no", "block"], "left")
        .withColumn("slot", last)
        .withColumn("words", F.coalesce("words", F.lit(0)))
        .drop("block", "before")
    )


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each document as often as it is taken.

    Keeps all columns and adds mix_slot, by which the rows are to be read.  The
    last document that a source's target has room for is cut to its first words.
    """
    # A word with the white space before it.
    steps = F.regexp_extract_all("doc.text", F.lit(rf"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    cut = F.when(
        F.col("_words") < F.col("_size"), F.array_join(F.slice(steps, F.lit(1), F.col("_words")), "")
    ).otherwise(F.col("doc.text"))
    plan = (
        mixing_schedule(docs, weights)
        .where("words > 0")
        .groupBy(F.col("doc_id").alias("_id"), "round")
        .agg(
            F.min("slot").alias("mix_slot"),
            F.max("words").cast("int").alias("_words"),
            F.max("size").alias("_size"),
        )
        .drop("round")
    )
    rows = docs.drop("mix_slot").select(F.struct("*").alias("doc"))
    mixed = rows.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("_id")))
    return mixed.withColumn("doc", F.col("doc").withField("text", cut)).select("doc.*", "mix_slot")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each row of the documents table the mix takes."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source"])
    return (
        mixing_schedule(docs)
        .groupBy("source_no", "part", "place", "doc_id", "size", "source_size", "target")
        .agg(F.sum("words").alias("taken"))
        .drop("source_no", "part", "place")
    )
