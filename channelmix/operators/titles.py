"""Brand and product group of listings, guessed from their titles.

Listings without a known product drop out of every report by brand or group.
Their titles usually name both. Every word and pair of neighbouring words of a
title is a clue; it points to the value that most SKUs with that clue in their
titles have. A listing gets the value of its most reliable clue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmix.operators.products import complete_products

GUESSED = ("brand", "product_group")


def title_clues(title: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a title in lower
    case, and the empty clue, which every title has."""
    words = F.filter(F.split(F.lower(title), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs, F.array(F.lit(""))))


def known_listings(asin_sku_map: DataFrame, lookup: DataFrame) -> DataFrame:
    """Listings mapped to exactly one SKU that has a brand and a product group."""
    skus = asin_sku_map.groupBy("asin").agg(F.min("sku").alias("sku"), F.max("sku").alias("other")).where("sku = other")
    return skus.drop("other").join(complete_products(lookup), "sku")


def _clue_values(clues: DataFrame) -> DataFrame:
    """For each clue and guessed column (``kind``), how many SKUs have the clue
    and the two values most frequent among them.

    Two are enough to leave any one SKU out: that lowers one value's count by one."""
    labels = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in GUESSED]))
    skus = clues.where("sku is not null").select("clue", "sku", *GUESSED).distinct()
    counts = skus.select("clue", labels.alias("l")).groupBy("clue", "l.kind", "l.value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("clue", "kind")
    ranked = counts.select(
        "*", F.sum("n").over(group).alias("skus"), F.row_number().over(group.orderBy(F.desc("n"), F.desc("value"))).alias("place")
    )
    return ranked.where("place <= 2").groupBy("clue", "kind", "skus").agg(F.collect_list(F.struct("n", "value")).alias("top"))


def guess_products(titles: DataFrame, known: DataFrame) -> DataFrame:
    """One row per listing of ``titles`` (``asin``, ``product_name``) with
    ``known`` and its guessed ``brand`` and ``product_group``.

    A known listing's own SKU is left out of what its guess is learned from, so
    guesses for known listings tell how good the others are. Without a telling clue
    the most frequent value is taken; without any other known SKU there is none.
    A listing with several titles has the clues of all."""
    clues = (
        titles.where(F.col("product_name").rlike(r"\S"))
        .select("asin", "product_name")
        .distinct()
        .select("asin", F.explode(title_clues(F.col("product_name"))).alias("clue"))
        .join(known.select("asin", "sku", *GUESSED), "asin", "left")
    )
    own = F.when(F.col("kind") == "brand", F.col("brand")).otherwise(F.col("product_group"))
    mine = F.col("sku").isNotNull().cast("int")
    others = F.transform(
        "top", lambda t: F.struct((t["n"] - F.when(t["value"] == own, 1).otherwise(0)).alias("n"), t["value"].alias("value"))
    )
    # A value held by all of many SKUs beats one held by all of few.
    rated = clues.join(_clue_values(clues), "clue").select(
        "asin", "kind", "clue", (F.col("skus") - mine).alias("skus"), F.array_max(others).alias("best")
    )
    order = F.struct(F.col("clue") != "", F.col("best.n") / (F.col("skus") + 1), "best.n", "best.value")
    best = {k: F.max_by("best.value", F.when((F.col("kind") == k) & (F.col("best.n") > 0), order)).alias(k) for k in GUESSED}
    guessed = rated.groupBy("asin").agg(*best.values())
    listings = clues.groupBy("asin").agg((F.count("sku") > 0).alias("known"))
    return listings.join(guessed, "asin", "left").select("asin", "known", *GUESSED)


def listing_products(order_lines: DataFrame, parsed: DataFrame, known: DataFrame) -> DataFrame:
    """Guessed products of all listings with a title, and the ``units`` of
    their clean order lines: the sales at stake."""
    units = parsed.groupBy("asin").agg(F.sum("qty").alias("units"))
    return guess_products(order_lines, known).join(units, "asin", "left").withColumn("units", F.coalesce("units", F.lit(0.0)))


def guess_accuracy(guesses: DataFrame, known: DataFrame) -> DataFrame:
    """How many known listings there are, and the share of them whose brand,
    product group and both are guessed right."""
    true = known.select("asin", *[F.col(k).alias(f"true_{k}") for k in GUESSED])
    right = {k: F.coalesce(F.col(k) == F.col(f"true_{k}"), F.lit(False)) for k in GUESSED}
    share = lambda hit: F.avg(hit.cast("double"))
    return guesses.join(true, "asin").agg(
        F.count(F.lit(1)).alias("known_listings"),
        *[share(hit).alias(f"{k}_right") for k, hit in right.items()],
        share(right["brand"] & right["product_group"]).alias("both_right"),
    )


def recoverable_sales(parsed: DataFrame, guesses: DataFrame) -> DataFrame:
    """Monthly units and revenue per market, guessed brand and product group of
    the listings that have no known product: what the reports by brand miss."""
    lost = guesses.where(~F.col("known")).select("asin", *GUESSED)
    return parsed.join(lost, "asin").groupBy("marketplace", "year", "month", *GUESSED).agg(
        F.sum("qty").alias("units"), F.sum("price").alias("revenue"), F.count_distinct("asin").alias("listings")
    )
