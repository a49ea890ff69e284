"""Exact frequent itemset mining that scales to very large and frequently repeated baskets.

Three lossless optimizations reduce the number of candidate pairs:

* Items below the minimum support are removed first.
* A regular basket is stored as a short array, and identical baskets become one weighted row.
* An oversized basket is never collected, and usually not expanded into pairs. A pair that occurs
  in five baskets must occur in one that isn't among the four largest of either item. An item's
  largest baskets therefore generate no candidates and are only used to verify candidates from
  other baskets. This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Spark's ``FPGrowth`` cannot limit the itemset size, so ten copies of one long order would make it
enumerate every subset of that order.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.operators.skew import split_large_groups
from orderloom.session import materialize

# A basket with more lines than this is oversized.
BASKET_LIMIT = 512
# Maximum oversized baskets per item deferred to verification; the rest generate candidate pairs.
MAX_DEFERRED = 16

_PAIR = ["a", "b"]


class FrequentItemsetMiner:
    """Finds itemsets that occur in at least ``min_baskets`` baskets.

    ``lines`` must have non-null ``basket`` and ``item`` columns. In all results, the ``baskets``
    column is the support count: the number of baskets containing the item or itemset.
    """

    def __init__(self, lines: DataFrame, min_baskets: int, limit: int = BASKET_LIMIT):
        self._min_baskets = min_baskets
        self._limit = limit
        frequent_items = materialize(
            lines.groupBy("item").count().filter(F.col("count") >= min_baskets)
        )
        lines = lines.join(frequent_items, "item", "left_semi")
        regular, oversized = split_large_groups(lines, ["basket"], limit)
        self._ordinary = materialize(_aggregate_baskets(regular))
        self._oversized = (
            None if oversized is None else materialize(oversized.distinct())
        )

    def item_counts(self) -> DataFrame:
        """Return the support count per ``item``, covering at least all items in frequent pairs."""
        basket_items = self._ordinary.select(
            F.explode("items").alias("item"), "baskets"
        )
        if self._oversized is not None:
            basket_items = basket_items.union(self._oversized.select("item", F.lit(1)))
        return _count_baskets(basket_items, ["item"])

    def frequent_pairs(self) -> DataFrame:
        """Return the frequent item pairs, with ``a < b``."""
        candidates = _explode_items(self._ordinary).select(
            "a", F.explode("rest").alias("b"), "baskets"
        )
        if self._oversized is None:
            return self._frequent(candidates, _PAIR)
        return self._frequent(self._with_oversized(candidates), _PAIR)

    def frequent_sets(self, max_size: int) -> DataFrame:
        """Return each frequent ``itemset`` of two to ``max_size`` items as a sorted array.

        Only frequent itemsets are extended, one item at a time. This method collects the frequent
        items of oversized baskets, so ``min_baskets`` should be proportional to the total basket
        count. That bounds the number of frequent items regardless of data size.
        """
        pairs = materialize(self.frequent_pairs())
        baskets = self._ordinary
        if self._oversized is not None:
            paired_items = pairs.select(
                F.explode(F.array(*_PAIR)).alias("item")
            ).distinct()
            baskets = baskets.union(
                _aggregate_baskets(
                    self._oversized.join(paired_items, "item", "left_semi")
                )
            )
        singletons = _explode_items(baskets.filter("size(items) > 2")).withColumn(
            "itemset", F.array("a")
        )
        candidates = _extend_itemsets(singletons, pairs)
        levels = [pairs.select(F.array(*_PAIR).alias("itemset"), "baskets")]
        while len(levels) + 1 < max_size and not levels[-1].isEmpty():
            candidates = _extend_itemsets(candidates, pairs)
            levels.append(materialize(self._frequent(candidates, ["itemset"])))
            candidates = candidates.join(levels[-1], "itemset", "left_semi")
        return reduce(DataFrame.unionByName, levels)

    def _frequent(self, candidates: DataFrame, keys: list[str]) -> DataFrame:
        return _count_baskets(candidates, keys).filter(
            F.col("baskets") >= self._min_baskets
        )

    def _with_oversized(self, regular_pairs: DataFrame) -> DataFrame:
        """Return partial counts that sum to the full support of each potentially frequent pair."""
        size_window = Window.partitionBy("item").orderBy(F.desc("group_size"), "basket")
        deferred = materialize(
            self._oversized.withColumn("place", F.row_number().over(size_window))
            .filter(F.col("place") <= min(self._min_baskets - 1, MAX_DEFERRED))
            .groupBy("item")
            .agg(F.collect_list("basket").alias("deferred"))
        )
        deferred_lines = deferred.select(F.explode("deferred").alias("basket"), "item")
        prefix_lines = self._oversized.join(
            deferred_lines, deferred_lines.columns, "left_anti"
        )

        candidates = _count_baskets(
            regular_pairs.union(self._pairs_in_slices(prefix_lines)), _PAIR
        )
        for side in _PAIR:
            candidates = candidates.join(
                deferred.toDF(side, f"deferred_{side}"), side, "left"
            )
        max_uncounted = F.least(
            *(F.zeroifnull(F.array_size(f"deferred_{side}")) for side in _PAIR)
        )
        can_be_frequent = F.col("baskets") + max_uncounted >= self._min_baskets
        candidates = materialize(candidates.filter(can_be_frequent))

        deferred_basket = F.explode(F.array_union("deferred_a", "deferred_b")).alias(
            "basket"
        )
        verified = candidates.select(*_PAIR, deferred_basket)
        for side in _PAIR:
            basket_items = self._oversized.withColumnRenamed("item", side)
            verified = verified.join(basket_items, ["basket", side], "left_semi")
        return candidates.select(*_PAIR, "baskets").union(
            verified.select(*_PAIR, F.lit(1))
        )

    def _pairs_in_slices(self, lines: DataFrame) -> DataFrame:
        """Pair the non-deferred items of oversized baskets, salting the self-join across tasks."""
        slices = lines.groupBy("basket").agg(
            F.ceil(F.count("*") / self._limit).alias("slices")
        )
        lines = lookup(lines, slices, ["basket"])
        left = lines.selectExpr(
            "basket", "item AS a", "pmod(xxhash64(item), slices) AS slice"
        )
        right = lines.selectExpr(
            "basket", "item AS b", "explode(sequence(0, slices - 1)) AS slice"
        )
        return (
            left.join(right, ["basket", "slice"])
            .filter("a < b")
            .select(*_PAIR, F.lit(1))
        )


def _aggregate_baskets(lines: DataFrame) -> DataFrame:
    """Collect each basket into a sorted ``items`` array and count identical ``baskets``."""
    item_arrays = lines.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return item_arrays.groupBy("items").agg(F.count("*").alias("baskets"))


def _explode_items(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per item ``a``, with the subsequent items in ``rest``."""
    return baskets.selectExpr("*", "posexplode(items) AS (place, a)").selectExpr(
        "a", "slice(items, place + 2, size(items)) AS rest", "baskets"
    )


def _extend_itemsets(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each ``itemset`` by each ``rest`` item frequently paired with its last item, ``a``."""
    return (
        candidates.selectExpr("*", "posexplode(rest) AS (place, b)")
        .join(pairs.select(*_PAIR), _PAIR, "left_semi")
        .selectExpr(
            "array_append(itemset, b) AS itemset",
            "b AS a",
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
    )


def _count_baskets(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
