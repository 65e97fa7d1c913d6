"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end in shuffled order and cut into equal blocks, as many for a
small source as for a large one. The mix is a row of slots of one block each. The golden-ratio point of
each slot falls into one source's share of the unit interval, so every stretch of the mix has the
sources in nearly their target proportions. A source's slots take its blocks in turn, starting again
when all are used, until its target is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.prefix import hash_bucket, running_total
from tablelens.session import shared_dir

GOLDEN = 0.6180339887498949
#: Blocks that a source is cut into; one with fewer words has a block per word.
BLOCKS = 1 << 12
#: The points fall into a share of length s at least once in any 4 / s slots, so a schedule this many
#: times as long as the slots needed gives every source all of its own.
_LONGER = 4
_CELLS = 1024
#: A whole document, in the units in which shares of documents are added up exactly.
_WHOLE = 1 << 20


def word_count(text: str):
    """Number of words of a text column, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source with its number, size and target.

    Sources in order of code point, null last, have ``weights`` in turn and share the total size. No
    target exceeds ``most`` times its source's size; what is above goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", F.row_number().over(by_name).cast("long"))
    values = F.array(*map(F.lit, weights))
    sources = sources.withColumn("weight", F.get(values, (F.col("number") - 1) % len(weights)).cast("double"))
    sources = sources.withColumn("limit", F.col("source_size") * float(most))
    # Sources reach their limits in order of limit by weight; the common level follows from those left.
    tight = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = F.coalesce(F.sum("limit").over(tight.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(tight.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = sources.withColumn("level", (total - before) / left).withColumn("total", total)
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least("limit", F.col("weight") * level)).select(
        "source", "number", "source_size", "target", "total"
    )


def schedule(sources: DataFrame, total: int) -> DataFrame:
    """``(slot, number, turn)``: the source of each slot of the mix, and how many slots it had before.

    ``sources(number, slots)`` says how many slots each source needs, ``total`` in all.
    """
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    high, size = F.sum("slots").over(upto), F.lit(float(max(total, 1)))
    shares = sources.where("slots > 0").select(
        "number", "slots", ((high - F.col("slots")) / size).alias("low"), (high / size).alias("high")
    )
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))
    shares = shares.withColumn("cell", F.explode(cells))
    slots = sources.sparkSession.range(_LONGER * total).withColumnRenamed("id", "slot")
    slots = slots.withColumn("point", (F.col("slot") + 0.5) * GOLDEN % 1).withColumn("cell", F.floor(F.col("point") * _CELLS))
    placed = slots.join(shares, "cell").where("point >= low and point < high").select("slot", "number", "slots", F.lit(1).alias("one"))
    turns = running_total(placed, ["number"], F.shiftright("slot", 12), ["slot"], "one", "turn")
    return turns.where("turn < slots").select("slot", "number", "turn")


def _taken(docs: DataFrame, weights: tuple[float, ...], most: int, seed: int) -> DataFrame:
    """The columns of :func:`mix` with the ``number`` of the source and the words before the document in it."""
    spark = docs.sparkSession
    shared_dir(spark)
    row = F.monotonically_increasing_id().alias("row")
    sizes = docs.select(row, "doc_id", "source", word_count("text").alias("size")).checkpoint()
    sources = targets(sizes, weights, most).withColumn("blocks", F.least("source_size", F.lit(BLOCKS)))
    slots = F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))
    slots = F.when(F.col("target") > 0, F.greatest(F.round(slots), F.lit(1))).otherwise(0)
    sources = sources.withColumn("slots", slots.cast("long"))
    sources = sources.checkpoint()
    total = int(sources.agg(F.sum("slots")).first()[0] or 0)
    taken = (
        schedule(sources, total)
        .join(sources.select("number", "blocks"), "number")
        .groupBy("number", (F.col("turn") % F.col("blocks")).alias("block"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    named = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "row",
        "doc_id", "number", "size", "source_size", "target", "blocks", order.alias("order")
    )
    placed = running_total(named, ["number"], hash_bucket(F.col("order")), ["order", "doc_id", "size", "row"], "size", "start")
    # Word w of a source is in block w * blocks div source_size.
    first, last = (
        F.expr(f"({word}) * blocks div greatest(source_size, 1)") for word in ("start", "start + greatest(size, 1) - 1")
    )
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    low, high = (
        F.expr(f"(({block}) * source_size + blocks - 1) div greatest(blocks, 1)") for block in ("block", "block + 1")
    )
    inside = F.least(F.col("start") + F.col("size"), high) - F.greatest("start", low)
    words = F.sum(F.greatest(inside, F.lit(0)) * F.coalesce("times", F.lit(0))).cast("long")
    per_row = ["row", "doc_id", "number", "start", "size", "source_size", "target"]
    found = pieces.join(taken, ["number", "block"], "left").groupBy(*per_row).agg(words.alias("taken"))
    return found


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs(doc_id, source, text)``.

    ``taken`` is the number of words that the mix takes from the document, repeats counted. A source
    with a null name is a source like any other. Empty documents have size 0 and are never taken.
    """
    return _taken(docs, weights, most, seed).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in whole documents, columns unchanged.

    The shares that the mix takes of a source's documents are added up in its shuffled order, and a document
    is repeated whenever the total begins another whole one. So every source with a target has a document,
    even one that is larger than the target. Rows that share a doc_id, null included, are taken equally often.
    """
    plan = _taken(docs, weights, most, seed).where("size > 0")
    share = F.expr(f"taken * {_WHOLE} div size").alias("share")
    plan = plan.select("number", "row", "doc_id", "start", share, F.xxhash64("doc_id", F.lit(seed)).alias("order")).checkpoint()
    totals = running_total(plan, ["number"], hash_bucket(F.col("order")), ["start", "row"], "share", "before")
    begun = lambda total: F.ceil(total / F.lit(float(_WHOLE)))
    times = (begun(F.col("before") + F.col("share")) - begun(F.col("before"))).cast("int")
    plan = totals.groupBy("doc_id").agg(F.max(times).alias("times")).where("times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    repeated = rows.join(plan, F.col("row.doc_id").eqNullSafe(plan["doc_id"]))
    copies = repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return copies.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
