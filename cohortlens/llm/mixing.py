"""Mixing sources to target sizes by entropy balancing.

Each source gets a target number of words. Document rates stay as close to one
as the targets allow: of all rates that meet a source's target, the ones with
the least relative entropy are ``exp(tilt * sqrt(size))``, up to a highest rate,
with a document's mass in the entropy being the square root of its size. The
tilt of every source is the root of the convex dual's gradient, found for all
sources at once by Newton steps over a histogram of sizes, each step one
distributed aggregate, kept within a shrinking bracket.

Rates become whole copies by systematic rounding: along each source's documents
in order of size, running totals of the rates' fractions decide who gets the
next copy. What a few large documents then leave missing or take too much is made
up by one copy more or less of the source's smallest ones. What is still left is
closed by a few swaps: one copy more of one document for one copy less of another
whose sizes differ by about the gap. So even a source of ten documents ends near
its target. The order is global and the totals are whole numbers, so reruns
agree on any partitioning. A source that holds most documents is range-partitioned
like the rest.

Documents without words are taken at rate one and add nothing. A null source is
a source of its own. Rows alike in id, source and size are taken alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.expressions import unused
from cohortlens.sources.storage import cut_lineage

_UNIT = 1_000_000_000


@dataclass(frozen=True)
class MixRules:
    """Shares of the sources in their order, and the bounds of the mix."""

    weights: tuple[int, ...] = (5, 2, 1)  # repeating
    total_share: float = 1.5  # words in the mix by words in the corpus
    max_rate: int = 2
    tolerance: float = 1e-7
    max_steps: int = 60
    swaps: int = 4  # per source, to close what whole documents leave open


def source_targets(sizes: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, have the repeating weights. Targets
    stop at ``max_rate`` times the source's size; what is left over is shared by
    weight among the others. In order of size by weight, the sources that stop
    come first, which gives the final level in one pass over the sources.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(rules.weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, rules.weights)), place))
    )
    cap = rules.max_rate * F.col("source_size")
    by_level = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    total = rules.total_share * F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    stops = sources.withColumns({"cap": cap.cast("double"), "level": level})
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(Window.partitionBy())
    return stops.select("source", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), "cap")).alias("target"))


def _rate(tilt: Column, root: Column, most: float) -> Column:
    return F.when(tilt.isNull(), F.lit(float(most))).otherwise(F.least(F.lit(float(most)), F.exp(tilt * root)))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Add each source's ``tilt`` to its target; null where the highest rate is needed throughout.

    ``root`` in the dual is the square root of a document's size by its source's mean size.
    """
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    full = F.col("target") >= rules.max_rate * F.col("source_size") * (1 - rules.tolerance)
    state = cut_lineage(
        _same_source(targets, means, "left").withColumns(
            {
                "tilt": F.when(~full, F.log(F.col("target") / F.col("source_size"))),
                "low": F.lit(-1000.0),
                "high": F.lit(1000.0),
                "done": full,
            }
        )
    )
    histogram = cut_lineage(counts)
    for _ in range(rules.max_steps):
        if not state.where(~F.col("done")).limit(1).count():
            break
        open_sources = state.where(~F.col("done")).select("source", "tilt", "mean_size")
        root = F.sqrt(F.col("size") / F.col("mean_size"))
        rate = F.exp(F.col("tilt") * root)
        words = F.col("n") * F.col("size")
        sums = _same_source(histogram, open_sources, "inner").groupBy("source").agg(
            F.sum(words * F.least(F.lit(float(rules.max_rate)), rate)).alias("words"),
            F.sum(F.when(rate < rules.max_rate, words * root * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - gap / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (step > F.col("low")) & (step < F.col("high"))
        met = F.abs(gap) <= rules.tolerance * F.col("target")
        state = cut_lineage(
            _same_source(state, sums, "left")
            .withColumns({"low": low, "high": high, "step": step, "met": F.col("done") | F.coalesce(met, F.lit(True))})
            .withColumn("tilt", F.when(F.col("met"), F.col("tilt")).when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("done", F.col("met"))
            .drop("words", "slope", "step", "met")
        )
    return state.select("source", "source_size", "target", "mean_size", "tilt")


def _same_source(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the source, null equal to null."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"]), how).drop("_source")


_ORDER = ["size", "_hash", "doc_id"]


def _with_running_total(placed: DataFrame, value: str, col: str) -> DataFrame:
    """Add the total of ``value`` over a source's documents in order, up to and including each one.

    ``placed`` holds in ``_at`` the range of the global order that a document is in, so no
    task sums up more than one range.
    """
    sums = placed.groupBy("source", "_at").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("_source"), F.col("_at").alias("_range"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = placed.join(offsets, placed["source"].eqNullSafe(offsets["_source"]) & (placed["_at"] == offsets["_range"]))
    running = Window.partitionBy("source", "_at").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(col, F.col("_offset") + F.sum(value).over(running)).drop("_source", "_range", "_offset")


def document_copies(sizes: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Copies of each document of ``doc_id``, ``source``, ``size``.

    Returns one row per distinct input row with ``source_size``, ``target`` and ``copies``.
    """
    sizes = cut_lineage(sizes.select("doc_id", "source", F.col("size").cast("long").alias("size")))
    tilts = balanced_tilts(sizes, source_targets(sizes, rules), rules)
    # Sums of doubles differ in their last digits between runs; rounded tilts do not.
    rate = _rate(F.round("tilt", 9), F.sqrt(F.col("size") / F.col("mean_size")), rules.max_rate)
    alike = sizes.groupBy("doc_id", "source", "size").agg((F.count(F.lit(1)) * F.col("size")).alias("words"))
    rated = (
        _same_source(alike, tilts, "inner")
        .withColumn("rate", F.when(F.col("size") == 0, F.lit(1.0)).otherwise(rate))
        .withColumn("whole", F.floor("rate"))
        .withColumn("part", F.round((F.col("rate") - F.col("whole")) * _UNIT).cast("long"))
        .select("doc_id", "source", "size", "words", "source_size", "target", "whole", "part", F.xxhash64("doc_id").alias("_hash"))
    )
    placed = cut_lineage(rated.orderBy("source", *_ORDER).withColumn("_at", F.spark_partition_id()))
    reached = F.col("_reached") + _UNIT // 2
    copies = F.col("whole") + F.floor(reached / _UNIT) - F.floor((reached - F.col("part")) / _UNIT)
    rounded = cut_lineage(_with_running_total(placed, "part", "_reached").withColumn("copies", copies).drop("whole", "part", "_reached"))

    taken = F.sum(F.col("words") * F.col("copies"))
    missing = rounded.groupBy("source").agg(F.round(F.first("target") - taken).cast("long").alias("missing"))
    can_change = F.when(F.col("missing") > 0, F.col("copies") < rules.max_rate).otherwise(F.col("copies") > 0)
    changeable = _same_source(rounded, missing, "inner").withColumn("change", F.when(can_change, F.col("words")).otherwise(0))
    changes = (F.col("change") > 0) & (F.col("_changed") <= F.abs("missing"))
    filled = _with_running_total(changeable, "change", "_changed").withColumn(
        "copies", F.col("copies") + F.when(changes, F.signum("missing").cast("long")).otherwise(0)
    )
    return _with_swaps(
        cut_lineage(filled.select("doc_id", "source", "size", "words", "source_size", "target", "copies")), rules
    ).select("doc_id", "source", "size", "source_size", "target", "copies")


def _best_swaps(choices: DataFrame, gaps: DataFrame) -> DataFrame:
    """For each source the swap that leaves the smallest gap, if it is smaller than before.

    ``choices`` has one row per source and number of words, so a window holds a source's
    different sizes, not its documents. A document to add looks for the one to take away
    among its neighbours in the order of words, shifted by the gap.
    """
    near = _same_source(choices, gaps.where("gap <> 0"), "inner")
    add = near.where("more IS NOT NULL").select("source", "gap", (F.col("words") - F.col("gap")).alias("at"), F.struct("words", "more").alias("up"))
    less = near.where("fewer IS NOT NULL").select("source", "gap", F.col("words").alias("at"), F.struct("words", "fewer").alias("down"))
    order = Window.partitionBy("source").orderBy("at", F.col("up").isNotNull())
    below = F.last("down", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("down", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    pairs = (
        add.unionByName(less, allowMissingColumns=True)
        .select("source", "gap", "at", "up", F.array(below, above).alias("downs"))
        .where("up IS NOT NULL")
        .select("source", "gap", "at", "up", F.explode("downs").alias("down"))
        .withColumn("left", F.col("down.words") - F.col("at"))
        .where(F.abs("left") < F.abs("gap"))
    )
    best = F.min(F.struct(F.abs("left").alias("size"), "left", "up", "down"))
    return pairs.groupBy("source").agg(best.alias("best")).select("source", "best.left", "best.up", "best.down")


def _with_swaps(mixed: DataFrame, rules: MixRules) -> DataFrame:
    """Close each source's gap by swaps of single copies; no document changes twice."""
    document = F.struct("doc_id", "size")
    none = F.struct(F.lit(None).cast(mixed.schema["doc_id"].dataType).alias("doc_id"), F.lit(-1).cast("long").alias("size"))
    gaps = mixed.groupBy("source").agg(
        F.round(F.first("target") - F.sum(F.col("words") * F.col("copies"))).cast("long").alias("gap")
    )
    choices = mixed.where("words > 0").groupBy("source", "words").agg(
        F.min(F.when(F.col("copies") < rules.max_rate, document)).alias("more"),
        F.min(F.when(F.col("copies") > 0, document)).alias("fewer"),
    )
    gaps = cut_lineage(gaps)
    choices = cut_lineage(choices.unionByName(gaps.select("source", F.lit(0).cast("long").alias("words"), none.alias("more"), none.alias("fewer"))))
    swaps = None
    for _ in range(rules.swaps):
        found = cut_lineage(_best_swaps(choices, gaps))
        swaps = found if swaps is None else swaps.unionByName(found)
        gaps = _same_source(gaps, found, "inner").select("source", F.col("left").alias("gap"))
        used = found.select("source", F.explode(F.array("up.words", "down.words")).alias("_used")).where("_used > 0").withColumnRenamed("source", "_source")
        choices = choices.join(used, choices["source"].eqNullSafe(used["_source"]) & (choices["words"] == used["_used"]), "left_anti")
    if swaps is None:
        return mixed
    changed = swaps.select(
        F.col("source").alias("_source"),
        F.inline(F.array(F.struct(F.col("up.more").alias("_doc"), F.lit(1).alias("_by")), F.struct(F.col("down.fewer").alias("_doc"), F.lit(-1).alias("_by")))),
    )
    same = (
        mixed["source"].eqNullSafe(changed["_source"])
        & mixed["doc_id"].eqNullSafe(changed["_doc.doc_id"])
        & (mixed["size"] == changed["_doc.size"])
    )
    return mixed.join(changed, same, "left").withColumn("copies", F.col("copies") + F.coalesce("_by", F.lit(0)))


def mix_sources(docs: DataFrame, size_col: str = "size", id_col: str = "doc_id", source_col: str = "source", rules: MixRules = MixRules()) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document."""
    added = ["source_size", "target", "copies"]
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"))
    id_, source, size = (unused(docs, name) for name in ("_id", "_source", "_size"))
    copies = document_copies(sizes, rules).select(
        F.col("doc_id").alias(id_), F.col("source").alias(source), F.col("size").alias(size), *added
    )
    docs = docs.drop(*added)
    same = docs[id_col].eqNullSafe(copies[id_]) & docs[source_col].eqNullSafe(copies[source]) & (docs[size_col] == copies[size])
    return docs.join(copies, same).drop(id_, source, size)
