"""What to offer each customer next, by the basket rules that fit what they bought.

Items are bits of one number, so a rule fits a basket if the basket has all bits
of its antecedents. Customers with the same basket share one row. A basket meets
only rules whose rarest antecedent it holds, never all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bits(items: str, names: list[str]) -> Column:
    """The array column ``items`` as a number with a bit for each of ``names``."""
    bit = F.create_map(*[F.lit(v) for n, name in enumerate(names) for v in (name, 1 << n)])
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda total, item: total.bitwiseOR(bit[item]))


def basket_recommendations(baskets: DataFrame, rules: DataFrame, names: list[str]) -> DataFrame:
    """customer_id, item_name, rank, confidence of the items that the ``rules`` suggest to each customer.

    ``baskets`` has ``customer_id`` and ``items``; ``rules`` has ``antecedents``,
    ``consequents`` and ``confidence``; ``names`` are all items in them, the most
    bought first, 62 at most. A rule fits a basket with all its antecedents and
    suggests those consequents that the basket lacks, with the highest confidence
    of any rule that does. Ranks run from 1, equal confidence by name. Customers
    without a suggestion have no rows.
    """
    if not names:
        return baskets.select("customer_id", F.lit("").alias("item_name"), F.lit(0).alias("rank"), F.lit(0.0).alias("confidence")).limit(0)
    held = baskets.select("customer_id", _bits("items", names).alias("basket"))
    # The highest bit is the item that the fewest baskets hold.
    rarest = lambda bits: F.length(F.bin(bits)) - 1
    offers = (
        rules.select(_bits("antecedents", names).alias("wanted"), F.explode("consequents").alias("item_name"), "confidence")
        .groupBy("wanted", "item_name").agg(F.max("confidence").alias("confidence"))
        .withColumn("item", rarest(F.col("wanted")))
        .withColumn("offered", _bits(F.array("item_name"), names))
    )
    kinds = held.select("basket").distinct()
    each = F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))
    by_item = kinds.withColumn("item", each).where(F.getbit("basket", F.col("item")) == 1)
    fits = (F.col("basket").bitwiseAND(F.col("wanted")) == F.col("wanted")) & (F.col("basket").bitwiseAND(F.col("offered")) == 0)
    best = by_item.join(offers, "item").where(fits).groupBy("basket", "item_name").agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy("basket").orderBy(F.desc("confidence"), F.asc("item_name"))
    ranked = best.withColumn("rank", F.row_number().over(order))
    return held.join(ranked, "basket").select("customer_id", "item_name", "rank", "confidence")
