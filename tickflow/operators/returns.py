"""Minute returns of symbols and how they move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SUMS = ["n", "sum_a", "sum_b", "squares_a", "squares_b", "products"]


def minute_returns(prices: DataFrame) -> DataFrame:
    """The logarithmic change of each symbol's price since its row before; the first row has none.

    ``prices`` has one row for each symbol and minute, as ``filled_minutes`` gives them.
    """
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("minute"))
    return prices.select("symbol", "minute", (F.ln("price") - F.ln(before)).alias("change")).filter(F.col("change").isNotNull())


def symbol_correlation(returns: DataFrame, block: int = 250) -> DataFrame:
    """Pearson's correlation of every two symbols' returns over the minutes that both have.

    Null where there is one common minute only, or where one of the symbols always
    had the same return. Symbols are dealt into blocks of about ``block``. A task takes two
    blocks and one day, and multiplies them as matrices, so that pairs never meet
    minute by minute; only each pair's sums leave it. ``returns`` is read
    twice: store it first if it is costly.
    """
    blocks = -(-max(1, returns.select("symbol").distinct().count()) // block)

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        # Defined here, so that workers get it with the job and need not import this library.
        table = rows.pivot(index="symbol", columns="minute", values="change").sort_index()
        own = rows.drop_duplicates("symbol").set_index("symbol")["own"].reindex(table.index).to_numpy()
        there = table.notna().to_numpy().astype(float)
        x = table.fillna(0.0).to_numpy()
        n, total, squares, products = there @ there.T, x @ there.T, (x * x) @ there.T, x @ x.T
        a, b = np.triu_indices(len(x), 1)
        # Pairs within a block belong to the task that has this block alone.
        mine = (n[a, b] > 0) & ((own[a] != own[b]) | (rows["low"].iat[0] == rows["high"].iat[0]))
        a, b = a[mine], b[mine]
        names = table.index.to_numpy()
        return pd.DataFrame({"symbol_a": names[a], "symbol_b": names[b], "n": n[a, b], "sum_a": total[a, b], "sum_b": total[b, a],
                             "squares_a": squares[a, b], "squares_b": squares[b, a], "products": products[a, b]})

    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("own")
    dealt = returns.select("symbol", "minute", "change", own, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("other"))
    dealt = dealt.select("symbol", "minute", "change", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    parts = dealt.groupBy(F.to_date("minute"), "low", "high").applyInPandas(sums, "symbol_a string, symbol_b string, " + ", ".join(f"{c} double" for c in _SUMS))
    pairs = parts.groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in _SUMS])
    spread = {s: F.col("n") * F.col(f"squares_{s}") - F.col(f"sum_{s}") ** 2 for s in "ab"}
    # Equal returns leave a spread of nothing but rounding.
    varied = [spread[s] > 1e-12 * F.col("n") * F.col(f"squares_{s}") for s in "ab"]
    ratio = (F.col("n") * F.col("products") - F.col("sum_a") * F.col("sum_b")) / (F.sqrt(spread["a"]) * F.sqrt(spread["b"]))
    return pairs.select("symbol_a", "symbol_b", F.col("n").cast("long").alias("minutes"),
                        F.when(varied[0] & varied[1], F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)), 6)).alias("correlation"))
