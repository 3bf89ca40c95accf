"""Sampling a corpus to target shares of its sources, languages and topics.

The corpus is summed into cells, one for each combination of the margins'
values. Iterative proportional fitting ("raking") scales the cells' weights to
each margin's targets in turn until all fit. A document's sampling probability
is its cell's raked weight over its weight in the corpus, on one common scale.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.staging import discard, free_name, small_side, stage, stage_measured

log = logging.getLogger(__name__)

#: A null value of a margin is a value of its own, written like this.
NOTHING = "\u0000null"


def word_weight(text: str) -> Column:
    """Words of a text, counted by its blanks; a null or empty text has 0. For
    scripts with spaces only; token counts weigh all languages alike."""
    blanks = F.length(text) - F.length(F.replace(F.col(text), F.lit(" "), F.lit("")))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("double")


def text_form(text: str) -> Column:
    """A topic by form, for texts without labels: table, note or article."""
    return F.when(F.contains(F.col(text), F.lit(" | ")), "table").when(F.length(text) < 600, "note").otherwise("article")


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares (``margin``, ``share``) in proportion to each value's
    weight to the given power: 1 keeps the corpus, 0 makes all values equal."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("weight"), power).alias("raised"))
    total = sums.agg(F.sum("raised")).first()[0] or 1.0
    return sums.select(margin, (F.col("raised") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, passes: int = 40) -> DataFrame:
    """``cells`` with ``raked``: shares of the whole that match every margin's
    target shares to a relative ``tolerance``.

    Values without a target get no weight. Targets that contradict each other
    never fit all at once, and scaling on would shrink some cells to nothing.
    After ``passes`` rounds they stop, and ``not_below_own_targets`` holds."""
    current = cells.withColumn("raked", F.col("weight").cast("double"))
    for margin, target in targets.items():
        share = F.coalesce("share", F.lit(0.0)).alias(f"_share_{margin}")
        current = current.join(target, margin, "left").select(*current.columns, share)
    current = stage(current)
    for turn in range(passes):
        off = 0.0
        for margin in targets:
            # Stored after each margin: otherwise every step repeats those before it twice.
            held = current.groupBy(margin).agg(F.sum("raked").alias("_held"))
            factor = F.when(F.col("_held") > 0, F.col(f"_share_{margin}") / F.col("_held")).otherwise(0.0)
            scaled = current.join(held, margin).withColumn("_factor", factor).withColumn("raked", F.col("raked") * F.col("_factor"))
            moved = F.max(F.when(F.col("raked") > 0, F.abs(F.col("_factor") - 1)).otherwise(0.0)).alias("moved")
            last = current
            current, seen = stage_measured(scaled.select(*current.columns, "_factor"), moved)
            current = current.drop("_factor")
            discard(last)
            off = max(off, seen.get("moved") or 0.0)
        if off <= tolerance:
            return current.select(*cells.columns, "raked")
    current = current.select(*cells.columns, "raked")
    log.warning("the target shares don't fit after %d passes: cells are off by up to %.1f %%", passes, 100 * off)
    return not_below_own_targets(current, targets)


def not_below_own_targets(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``raked`` raised to at least the cell's share of the corpus
    times the reduction that each margin's target asks for by itself."""
    total = cells.agg(F.sum("weight")).first()[0] or 1.0
    bounded = cells.withColumn("least", F.col("weight") / total)
    for margin, target in targets.items():
        held = cells.groupBy(margin).agg((F.sum("weight") / total).alias("held"))
        reduced = F.when(F.col("held") > 0, F.least(F.lit(1.0), F.coalesce("share", F.lit(0.0)) / F.col("held"))).otherwise(0.0)
        bounded = bounded.join(held.join(target, margin, "left").select(margin, reduced.alias("reduced")), margin)
        bounded = bounded.withColumn("least", F.col("least") * F.col("reduced")).drop("reduced")
    return bounded.withColumn("raked", F.greatest("raked", "least")).drop("least")


def common_scale(cells: DataFrame, keep: float) -> float:
    """The factor on the cells' ``ratio`` at which the expected sample holds a
    share ``keep`` of the corpus' weight, with probabilities of 1 at most.

    Ratios can lie many powers of ten apart, so the search divides its range
    by equal factors."""
    ratio, weight = F.col("ratio"), F.col("weight")
    total, least, uncapped = cells.agg(F.sum(weight), F.min(F.when((ratio > 0) & (weight > 0), ratio)), F.sum(weight * ratio)).first()
    if not total or not least or keep <= 0:
        return 0.0
    high = 1.0 / least
    low = min(keep * total / uncapped, high)
    while high > low * (1 + 1e-6):
        tries = [low * (high / low) ** (i / 32) for i in range(32)] + [high]
        held = cells.agg(*[F.sum(weight * F.least(F.lit(1.0), ratio * t)) for t in tries]).first()
        over = next((i for i, h in enumerate(held) if h >= keep * total), 32)
        low, high = tries[max(over - 1, 0)], tries[over]
    return high


def sample_to_targets(
    docs: DataFrame,
    margins: dict[str, Column],
    weight: Column,
    keep: float = 0.5,
    power: float = 0.5,
    targets: dict[str, DataFrame] | None = None,
    identity: tuple[str, ...] = ("doc_id", "text"),
    probability: str = "sampling_probability",
    measure: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sample ``docs`` so that its ``weight`` meets target shares per margin.

    ``targets`` maps a margin's name to a table (name, ``share``); margins
    without one are tempered by ``power``. The sample is expected to hold a share
    ``keep`` of the weight. Cells that would need more than they have are kept
    whole. Whether a row is drawn depends only on its ``identity``, so a rerun
    draws the same rows, and equal rows share their fate.

    ``measure`` adds the columns that ``weight`` reads, for weights that take work,
    such as token counts; they are computed once and not returned.

    Returns the drawn rows with all their columns and ``probability``, which
    replaces a column of that name. Nulls in a margin are one more value. Rows
    of weight 0 go with their cell."""
    names = {m: free_name(docs, f"_margin_{m}") for m in margins}
    chance = free_name(docs, "_chance", probability)
    dealt = docs.select(
        "*", *[F.coalesce(c.cast("string"), F.lit(NOTHING)).alias(names[m]) for m, c in margins.items()]
    )
    cells, seen = stage_measured((measure(dealt) if measure else dealt).groupBy(*names.values()).agg(F.sum(weight).alias("weight")))
    aims = {
        n: targets[m].withColumnRenamed(m, n) if targets and m in targets else tempered_targets(cells, n, power)
        for m, n in names.items()
    }
    total = cells.agg(F.sum("weight")).first()[0] or 1.0
    ratio = F.when(F.col("weight") > 0, F.col("raked") * total / F.col("weight")).otherwise(1.0)
    raked, _ = stage_measured(rake(cells, aims).withColumn("ratio", ratio))
    scale = common_scale(raked, keep)
    chances = raked.select(*names.values(), F.least(F.lit(1.0), F.col("ratio") * scale).alias(chance))
    draw = F.pmod(F.xxhash64(*identity), F.lit(1 << 52)) / float(1 << 52)
    return (
        dealt.join(small_side(chances, seen.get("rows", 0)), list(names.values()))
        .where(draw < F.col(chance))
        .withColumn(probability, F.col(chance))
        .drop(chance, *names.values())
    )
