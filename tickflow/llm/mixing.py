"""Mixing the sources of a corpus to target weights.

Each source should give words in proportion to its weight, but may be repeated
only so often. Capped water-filling finds the targets: sources above their cap
are clamped to it and the excess goes to the others by weight, until none is
above. Seen as water, all open sources stand at one level (words per weight)
and a source is clamped where its cap per weight lies below the level. So one
pass over the sources in that order finds the final level directly.

Every document of a source is then taken as often as the target holds the whole
source, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Shares of a source that can be told apart when a part of it is taken.
SHARES = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, weight, source_size) with ``target``, the words that each should give.

    ``budget`` is the mix's size as a multiple of all sizes. A target never
    exceeds ``max_epochs`` times the source's size. Sources without a positive
    weight or without words get 0; if all caps together are below the budget,
    every source stands at its cap.
    """
    open_ = (F.col("weight") > 0) & (F.col("source_size") > 0)
    cap = F.when(open_, F.col("source_size") * F.lit(float(max_epochs))).otherwise(0.0)
    weight = F.when(open_, F.col("weight").cast("double")).otherwise(0.0)
    # One row per source, so a window over all of them stays small.
    below = Window.orderBy(F.col("_full"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return (sources.withColumns({"_cap": cap, "_weight": weight, "_total": F.sum("source_size").over(every) * F.lit(float(budget))})
            .withColumn("_full", F.when(open_, F.col("_cap") / F.col("_weight")).otherwise(0.0))
            .withColumns({"_clamped": F.coalesce(F.sum("_cap").over(below), F.lit(0.0)),
                          "_open": F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(below), F.lit(0.0))})
            # The level if exactly the sources before this one were clamped; the first at which this one isn't full is the right one.
            .withColumn("_level", F.when(open_, (F.col("_total") - F.col("_clamped")) / F.col("_open")))
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(every)["_level"])
            .withColumn("target", F.when(open_, F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))).otherwise(0.0))
            .select(*sources.columns, "target"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by the code points of the source's name, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))


def _share(id_col: str, seed: int) -> Column:
    """A document's place in its source, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), F.lit(SHARES)).cast("int")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] | DataFrame, budget: float, max_epochs: float, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """How often each document is taken, and the plan per source.

    ``weights`` is a table (source, weight) or the weights that sources get in
    turn. The first table has ``doc_id, source, size, source_size, target,
    repeats``; the second ``source, source_size, target, whole, again``: each
    document is taken ``whole`` times and once more if ``again`` lists its seeded
    share.

    A null source is a source of its own. Null and empty texts have size 0 and
    are taken as often as their source as a whole. Rows with equal ids are taken equally often.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               _share(id_col, seed).alias("share")), "mix-sizes")
    # At most SHARES rows a source go on from here, however many documents it has.
    by_share = stored(sizes.groupBy("source", "share").agg(F.sum("size").alias("size")), "mix-shares")
    sources = by_share.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    else:
        sources = cyclic_weights(sources, weights)
    filled = water_fill(sources, budget, max_epochs).withColumn("epochs", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    filled = filled.withColumn("whole", F.floor(F.col("epochs") + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    # At most SHARES entries a source: in the order of shares, each is taken once more if it still fits the rest.
    fits = F.aggregate(
        F.sort_array("shares"), F.struct(F.col("rest").alias("left"), F.array().cast("array<int>").alias("taken")),
        lambda at, x: F.when((x["size"] > 0) & (x["size"] <= at["left"]), F.struct((at["left"] - x["size"]).alias("left"), F.concat(at["taken"], F.array(x["share"])).alias("taken"))).otherwise(at))["taken"]
    again = (by_share.groupBy(F.col("source").alias("_source")).agg(F.collect_list(F.struct("share", "size")).alias("shares"))
             .join(filled, F.col("source").eqNullSafe(F.col("_source"))).withColumn("taken", fits))
    plan = stored(again.select("source", "source_size", "target", F.col("whole").cast("int").alias("whole"), F.col("taken").alias("again")), "mix-plan")
    named = plan.withColumnRenamed("source", "_source")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source")))
    return rows.select("doc_id", "source", "size", "source_size", "target", _repeats(F.col("whole"), F.col("again"), F.col("share")).alias("repeats")), plan


def _repeats(whole: Column, again: Column, share: Column) -> Column:
    return whole + F.array_contains(again, share).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] | DataFrame, budget: float, max_epochs: float, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's target takes it."""
    _, plan = plan_mix(docs, weights, budget, max_epochs, seed, id_col, text_col, source_col)
    plan = plan.select(F.col("source").alias("_mix_source"), F.struct("whole", "again").alias("_mix_plan"))
    rows = docs.select(F.col(source_col).alias("_mix_key"), _share(id_col, seed).alias("_mix_share"), F.struct("*").alias("_mix_row"))
    taken = rows.join(plan, F.col("_mix_key").eqNullSafe(F.col("_mix_source"))).withColumn("_mix_copies", _repeats(F.col("_mix_plan.whole"), F.col("_mix_plan.again"), F.col("_mix_share")))
    return taken.filter("_mix_copies > 0").select("_mix_row", F.explode(F.array_repeat(F.lit(True), F.col("_mix_copies")))).select("_mix_row.*")
