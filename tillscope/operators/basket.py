"""Market basket analysis over customers' whole purchase histories.

A basket is everything one customer ever bought among the top item names.
Frequent itemsets come from Spark MLlib's parallel FP-growth. Rules are all
splits of a frequent itemset S into non-empty antecedents A and consequents
C (so consequents can hold several items): each itemset of k items expands
to 2^k - 2 bit masks, and f(A), f(C) are looked up by joining the sorted
sides back to the itemsets. Thresholds are compared on whole counts, so
boundary cases are exact: with N baskets,

    support = f(S)/N,  confidence = f(S)/f(A),  lift = confidence / (f(C)/N).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.kept import keep_table

RULE_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift"]


def _ratio(x: float) -> Fraction:
    return Fraction(str(x))


def _big(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,0)")


def top_items(items: DataFrame, n: int = 30) -> DataFrame:
    """rank, item_name, lines: item names with the most lines (nulls ignored, ties by name).

    Names are grouped with partial counts; only the top ``n`` rows are sorted.
    """
    counts = items.where(F.col("item_name").isNotNull()).groupBy("item_name").agg(
        F.count(F.lit(1)).alias("lines")
    )
    top = counts.orderBy(F.desc("lines"), F.asc("item_name")).limit(n)
    w = Window.orderBy(F.desc("lines"), F.asc("item_name"))
    return top.select(F.row_number().over(w).alias("rank"), "item_name", "lines")


def filter_top_items(items: DataFrame, top: DataFrame) -> DataFrame:
    """Lines whose item is among ``top`` (a semi join against at most n names)."""
    return items.join(F.broadcast(top.select("item_name")), "item_name", "left_semi")


def basket_counts(items: DataFrame, top: DataFrame) -> DataFrame:
    """Customer x item matrix of line counts over the top items, zero-filled."""
    names = [r[0] for r in top.orderBy("rank").select("item_name").collect()]
    wide = filter_top_items(items, top).groupBy("customer_id").pivot("item_name", names).count()
    return wide.na.fill(0)


def baskets(items: DataFrame, top: DataFrame) -> DataFrame:
    """customer_id, items: the sorted distinct top items each customer ever bought.

    ``collect_set`` holds at most n names per customer, combined map-side.
    """
    return filter_top_items(items, top).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("item_name")).alias("items")
    )


def frequent_itemsets(
    basket_df: DataFrame, min_support: float = 0.03, n_baskets: int | None = None
) -> DataFrame:
    """items, freq, support for every item set in at least ``min_support`` of the baskets."""
    n = basket_df.count() if n_baskets is None else n_baskets
    if n == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<string>, freq bigint, support double")
    share = _ratio(min_support)
    # MLlib keeps freq >= ceil(minSupport * N); ask for slightly less and filter exactly.
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, min_support * (1 - 1e-9))).fit(
        basket_df.select("items")
    )
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))
    return sets.where(_big("freq") * share.denominator >= F.lit(share.numerator * n)).select(
        "items", "freq", (F.col("freq") / F.lit(float(n))).alias("support")
    )


def rule_counts(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """antecedents, consequents, f_s, f_a, f_c, n for every split of every itemset of 2+ items."""
    sets = itemsets.select("items", "freq")
    big = sets.where(F.size("items") >= 2)
    mask_range = F.expr("sequence(1L, shiftleft(1L, size(items)) - 2L)")
    splits = big.select("items", F.col("freq").alias("f_s"), F.explode(mask_range).alias("mask"))
    rules = splits.select(
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1L) = 1L)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1L) = 0L)").alias("consequents"),
        "f_s",
    )
    ante = sets.select(F.col("items").alias("antecedents"), F.col("freq").alias("f_a"))
    cons = sets.select(F.col("items").alias("consequents"), F.col("freq").alias("f_c"))
    return (
        rules.join(ante, "antecedents")
        .join(cons, "consequents")
        .select("antecedents", "consequents", "f_s", "f_a", "f_c", F.lit(n_baskets).cast("bigint").alias("n"))
    )


def with_measures(counts: DataFrame) -> DataFrame:
    support = F.col("f_s") / F.col("n").cast("double")
    confidence = F.col("f_s") / F.col("f_a").cast("double")
    lift = confidence / (F.col("f_c") / F.col("n").cast("double"))
    return counts.withColumn("support", support).withColumn("confidence", confidence).withColumn("lift", lift)


def lift_at_least(min_lift: float) -> Column:
    ratio = _ratio(min_lift)
    return _big("f_s") * _big("n") * ratio.denominator >= _big("f_a") * _big("f_c") * ratio.numerator


def association_rule_counts(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """Rule counts and measures with lift at least ``min_lift``."""
    return with_measures(rule_counts(itemsets, n_baskets).where(lift_at_least(min_lift)))


def association_rules(itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0) -> DataFrame:
    """antecedents, consequents, support, confidence, lift for every split with enough lift."""
    return association_rule_counts(itemsets, n_baskets, min_lift).select(*RULE_COLUMNS)


def strong_rule_counts(
    rule_df: DataFrame,
    min_confidence: float = 0.6,
    min_lift: float = 1.1,
    min_support: float = 0.02,
) -> DataFrame:
    conf, supp = _ratio(min_confidence), _ratio(min_support)
    keep = (
        (_big("f_s") * conf.denominator >= _big("f_a") * conf.numerator)
        & lift_at_least(min_lift)
        & (_big("f_s") * supp.denominator >= _big("n") * supp.numerator)
    )
    return rule_df.where(keep)


def strong_rules(
    rule_df: DataFrame,
    min_confidence: float = 0.6,
    min_lift: float = 1.1,
    min_support: float = 0.02,
) -> DataFrame:
    """Rules passing all three thresholds (inclusive), by lift descending."""
    return (
        strong_rule_counts(rule_df, min_confidence, min_lift, min_support)
        .select(*RULE_COLUMNS)
        .orderBy(F.desc("lift"), F.asc("antecedents"), F.asc("consequents"))
    )


def market_basket_rules(strong: DataFrame) -> DataFrame:
    """The published table: itemsets as compact JSON arrays of the exact names."""
    return strong.select(
        F.to_json("antecedents").alias("antecedents"),
        F.to_json("consequents").alias("consequents"),
        "support",
        "confidence",
        "lift",
    )


def _rules_from_baskets(
    basket_df: DataFrame,
    n: int,
    n_top: int = 30,
    min_support: float = 0.03,
    min_lift: float = 1.0,
    min_confidence: float = 0.6,
    strong_lift: float = 1.1,
    strong_support: float = 0.02,
) -> DataFrame:
    sets = frequent_itemsets(basket_df, min_support, n).checkpoint(eager=True)
    rules = association_rule_counts(sets, n, min_lift)
    return strong_rules(rules, min_confidence, strong_lift, strong_support)


def mine_rules(items: DataFrame, n_top: int = 30, **params) -> DataFrame:
    """Strong rules from customer-item lines: top items, baskets, itemsets, rules."""
    top = top_items(items, n_top)
    basket_df = baskets(items, top).checkpoint(eager=True)
    return _rules_from_baskets(basket_df, basket_df.count(), n_top=n_top, **params)


def item_pairs_by_region(items_with_region: DataFrame) -> DataFrame:
    """region, antecedent, consequent, baskets, support, confidence, lift of items bought together.

    A basket is every distinct item name that one customer ever bought; a null
    region is a group. One row for each region and ordered pair. Each basket
    gives its pairs once, and they are counted before they are shuffled.
    """
    held = keep_table(
        items_with_region.where("item_name is not null and customer_id is not null")
        .groupBy("region", "customer_id")
        .agg(F.sort_array(F.collect_set("item_name")).alias("items")),
        "regional-baskets",
    )
    sizes = held.groupBy(F.col("region").alias("r")).agg(F.count("*").cast("double").alias("n"))
    singles = held.select("region", F.explode("items").alias("item")).groupBy("region", "item").count()
    pairs = (
        held.select("region", "items", F.posexplode("items").alias("i", "one"))
        .select("region", "one", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("two"))
        .groupBy("region", "one", "two")
        .agg(F.count("*").alias("baskets"))
    )
    both = pairs.toDF("region", "antecedent", "consequent", "baskets").union(
        pairs.select("region", "two", "one", "baskets")
    )
    one = singles.toDF("r1", "i1", "n1")
    two = singles.toDF("r2", "i2", "n2")
    confidence = F.col("baskets") / F.col("n1")
    return (
        both.join(one, F.col("region").eqNullSafe(F.col("r1")) & (F.col("antecedent") == F.col("i1")))
        .join(two, F.col("region").eqNullSafe(F.col("r2")) & (F.col("consequent") == F.col("i2")))
        .join(sizes, F.col("region").eqNullSafe(F.col("r")))
        .select(
            "region", "antecedent", "consequent", "baskets",
            (F.col("baskets") / F.col("n")).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("n2") / F.col("n"))).alias("lift"),
        )
    )


def sampled_market_basket_rules(
    items: DataFrame, fraction: float = 0.5, seed: int = 17, n_top: int = 30, **params
) -> DataFrame:
    """Strong rules mined from a random sample of customers (a sampling operator).

    A customer is in the sample by a hash of the id and ``seed``, so every
    sampled basket is whole and the sample is the same on each run; the
    thresholds apply to its own basket count.
    """
    drawn = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    return mine_rules(items.where(drawn), n_top=n_top, **params)
