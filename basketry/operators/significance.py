"""Which association rules chance alone cannot explain.

Each rule gets the probability that two unrelated halves would meet in as many baskets (one-sided
exact test of Fisher), and from it the share of false finds to expect among all rules that are at least
as clear (Benjamini and Hochberg, 1995). That share counts every pair of a frequent antecedent
and a frequent product as a trial, whether or not it became a rule.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.storage import Stager

MAX_FALSE_SHARE = 0.05
LEAST_CHANCE = 1e-300
RANGES = 64
STEP = 4096


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def chance_of_overlap(baskets: int, one: int, other: int, both: int) -> float:
    """The probability that ``one`` baskets drawn at random share at least ``both`` with ``other`` given ones."""
    low, high = max(0, one + other - baskets), min(one, other)
    if both <= low:
        return 1.0
    if both > high:
        return 0.0
    # The tail that does not hold the mean falls quickly from its first term on.
    upper = both * baskets > one * other
    first = both if upper else both - 1
    log_first = _log_choose(other, first) + _log_choose(baskets - other, one - first) - _log_choose(baskets, one)
    total, term, at = 1.0, 1.0, first
    while at != (high if upper else low) and term > 1e-18 * total:
        if upper:
            i = np.arange(at, min(at + STEP, high), dtype=float)
            ratios = (other - i) * (one - i) / ((i + 1) * (baskets - other - one + i + 1))
            at += len(i)
        else:
            i = np.arange(at, max(at - STEP, low), -1, dtype=float)
            ratios = i * (baskets - other - one + i) / ((other - i + 1) * (one - i + 1))
            at -= len(i)
        terms = term * np.cumprod(ratios)
        total, term = total + float(terms.sum()), float(terms[-1])
    log_tail = log_first + math.log(total)
    found = math.exp(min(log_tail, 0.0)) if log_tail > math.log(LEAST_CHANCE) else 0.0
    return found if upper else max(0.0, 1.0 - found)


@F.arrow_udf(T.DoubleType())
def overlap_chance(baskets: pa.Array, one: pa.Array, other: pa.Array, both: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (baskets, one, other, both))
    return pa.array([chance_of_overlap(*row) for row in zip(*columns)], pa.float64())


def false_shares(chances: DataFrame, trials: int) -> DataFrame:
    """``(p_value, q_value)`` for each distinct ``p_value`` of some rules.

    The values are sorted in ranges, and only one row for each range is brought together.
    """
    stage = Stager(chances.sparkSession, "false-shares")
    counted = chances.groupBy("p_value").agg(F.count(F.lit(1)).alias("rules")).repartitionByRange(RANGES, "p_value")
    ranged = stage(counted.withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("range").agg(F.sum("rules").alias("size"))
    offsets = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("offset"))
    up = Window.partitionBy("range").orderBy("p_value")
    share = trials * F.col("p_value") / (F.col("offset") + F.sum("rules").over(up))
    shares = stage(ranged.join(F.broadcast(offsets), "range").withColumn("share", share), "shares")
    # The least share among all values at least as large: within the range, and in the ranges after it.
    down = Window.partitionBy("range").orderBy(F.desc("p_value"))
    after = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    later = shares.groupBy("range").agg(F.min("share").alias("least")).select("range", F.min("least").over(after).alias("later"))
    least = F.least(F.min("share").over(down), F.col("later"), F.lit(1.0))
    return shares.join(F.broadcast(later), "range").select("p_value", least.alias("q_value"))


def significant_rules(
    rules: DataFrame, itemsets: DataFrame, counts: DataFrame, segment: list[str], max_false_share: float = MAX_FALSE_SHARE
) -> DataFrame:
    """The rules with ``p_value`` and ``q_value``, as far as the latter is at most ``max_false_share``.

    ``itemsets`` and ``counts`` are the mined sets and basket counts that the rules come from.
    """
    stage = Stager(rules.sparkSession, "significance")
    sets = itemsets.select(*segment, "items", "freq")
    singles = sets.where(F.size("items") == 1)
    products = singles.groupBy(*segment).agg(F.count(F.lit(1)).alias("products"))
    trials = sets.join(F.broadcast(products), segment).agg(F.sum(F.col("products") - F.size("items"))).first()[0] or 0
    one = sets.select(*segment, F.col("items").alias("antecedent"), F.col("freq").alias("one"))
    other = singles.select(*segment, F.col("items")[0].alias("consequent"), F.col("freq").alias("other"))
    known = rules.join(one, [*segment, "antecedent"]).join(other, [*segment, "consequent"]).join(F.broadcast(counts.select(*segment, "baskets")), segment)
    both = F.round(F.col("support") * F.col("baskets")).cast("bigint")
    judged = stage(known.withColumn("p_value", overlap_chance("baskets", "one", "other", both)).select(*rules.columns, "p_value"), "judged")
    shares = stage(false_shares(judged, trials), "q-values")
    return judged.join(shares, "p_value").where(F.col("q_value") <= max_false_share).select(*rules.columns, "p_value", "q_value")
