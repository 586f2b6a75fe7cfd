"""Source mixing with target weights that change over the course of training.

A *schedule* lists a source's weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. Its integral is the source's overall weight, which sets its
*target* word count. The integral up to a given time, scaled to that target, is the source's cumulative
*demand*. Each source fills its demand with documents in a seeded random order, repeated every epoch.
Inverting the demand gives the time of each document, and its *position* is the total demand of all
sources at that time.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.words import word_count
from slotwise.operators.joins import broadcast_if_small
from slotwise.operators.ranks import with_row_index
from slotwise.session import get_parallelism
from slotwise.storage.scratch import stash

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]

_PLAN_COLUMNS = ("size", "source_size", "target", "positions")


def plan_curriculum(
    documents: DataFrame,
    schedules: Schedules,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the row's ``positions`` in the mix.

    ``schedules`` maps each ``source`` to a schedule; sources without one are not sampled. A plain list is
    assigned round-robin to the sources in code point order, nulls last. The targets sum to ``share`` of the
    total word count. Each is capped at ``max_epochs`` times its source size, and the excess is redistributed
    by weight.

    Documents are never split, so a source misses its target by at most half a document. All rows are
    returned, duplicates count separately, and rows without words get no positions. Null is treated as a
    separate source. The result does not depend on partitioning. ``documents`` is read twice.
    """
    random_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Bucket the random key by range so that a source of any size is spread across all tasks.
    range_bucket = F.shiftright(
        random_key, 64 - (16 * get_parallelism(documents.sparkSession)).bit_length()
    )
    source = F.struct(
        F.isnull("source").alias("is_null"),
        F.col("source").cast("string").alias("name"),
    )
    # Alias the input columns instead of nesting them in a struct, so unused ones are pruned before the shuffle.
    alias_to_name = {f"carried_{i}": name for i, name in enumerate(documents.columns)}
    rows = documents.select("*", source, range_bucket, random_key, word_count("text"))
    rows = rows.toDF(*alias_to_name, "source", "stretch", "draw", "size")
    bucket_sizes = stash(
        rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    )
    source_sizes = bucket_sizes.groupBy("source").agg(
        F.sum("stretch_size").alias("source_size")
    )
    sources = _with_targets(_with_schedules(source_sizes, schedules), share, max_epochs)

    size_before = F.sum("stretch_size").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("stretch_size")
    bucket_offsets = stash(
        bucket_sizes.select("source", "stretch", size_before.alias("size_before")).join(
            sources, "source"
        )
    )
    bucket_window = (
        Window.partitionBy("source", "stretch")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("size_before") + F.sum("size").over(bucket_window) - F.col("size") / 2
    )
    with_midpoints = rows.join(
        broadcast_if_small(bucket_offsets), ["source", "stretch"]
    ).withColumn("middle", midpoint)

    epoch_midpoints = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    selected_midpoints = F.filter(
        epoch_midpoints, lambda demand: (F.col("size") > 0) & (demand < F.col("target"))
    )
    total_rates = _sum_rates(sources, len(_schedules_to_lists(schedules)[0]))
    positions = F.transform(
        selected_midpoints,
        lambda demand: _compute_position(demand, F.col("rates"), total_rates),
    )
    plan = with_midpoints.withColumn("positions", positions)
    input_columns = [
        F.col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan.select(*input_columns, *_PLAN_COLUMNS)


def expand_in_training_order(plan: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_curriculum` into one row per ``position``, globally sorted by position."""
    return (
        plan.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def mix_sources(
    documents: DataFrame, schedules: Schedules, **options: float
) -> DataFrame:
    """Sample, repeat and order documents according to the curriculum, returning only the input columns."""
    required_columns = ("doc_id", "text", "source")
    aliases = [
        name if name in required_columns else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    mixed = expand_in_training_order(
        plan_curriculum(documents.toDF(*aliases), schedules, **options)
    )
    return mixed.select(*aliases).toDF(*documents.columns)


def _schedules_to_lists(schedules: Schedules) -> list[list[float]]:
    raw_schedules = schedules.values() if isinstance(schedules, Mapping) else schedules
    schedule_lists = [list(map(float, weights)) for weights in raw_schedules]
    if (
        len({len(weights) for weights in schedule_lists}) != 1
        or len(schedule_lists[0]) < 2
        or np.min(schedule_lists) < 0
    ):
        raise ValueError(
            "schedules need the same number of weights, at least two, and none may be negative"
        )
    return schedule_lists


def _with_schedules(sources: DataFrame, schedules: Schedules) -> DataFrame:
    """Add each source's ``schedule`` and its integral, the ``weight``."""
    schedule_lists = _schedules_to_lists(schedules)
    if isinstance(schedules, Mapping):
        matches = (
            F.when(F.col("source.name").eqNullSafe(name), i)
            for i, name in enumerate(schedules)
        )
        sources = stash(
            sources.withColumn("turn", F.coalesce(*matches, F.lit(len(schedule_lists))))
        )
        schedule_lists.append([0.0] * len(schedule_lists[0]))
    else:
        sources = with_row_index(sources, ["source"], "turn")
    schedule_index = (F.col("turn") % len(schedule_lists)).cast("int")
    weights = [
        float(np.trapezoid(schedule)) / (len(schedule) - 1)
        for schedule in schedule_lists
    ]
    return sources.withColumns(
        {
            "schedule": F.lit(schedule_lists)[schedule_index],
            "weight": F.lit(weights)[schedule_index],
        }
    ).drop("turn")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target`` and its ``rates``, the schedule scaled to words per schedule interval.

    The words per unit of weight increase until the uncapped sources cover the shortfall of the capped ones.
    """
    weight = F.col("weight")
    max_words = max_epochs * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_words_expr = share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        remaining_words, uncapped_weight = sources.agg(
            remaining_words_expr, F.sum(F.when(~is_capped, weight))
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    target = F.least(max_words.cast("double"), words_per_weight * weight)
    scale = F.coalesce(
        F.try_divide(target, weight * (F.size("schedule") - 1)), F.lit(0.0)
    )
    rates = F.transform("schedule", lambda value: value * scale)
    return sources.select(
        "source", "source_size", target.alias("target"), rates.alias("rates")
    )


def _sum_rates(sources: DataFrame, n_points: int) -> list[float]:
    """Sum the rates across sources at each schedule point, using decimals so that row order cannot affect the result."""
    totals = sources.agg(
        *(F.sum(F.col("rates")[i].cast("decimal(38,9)")) for i in range(n_points))
    )
    return [float(total or 0) for total in totals.first()]


def _compute_position(
    demand: Column, rates: Column, total_rates: Sequence[float]
) -> Column:
    """Return the total demand of all sources at the time a source with these ``rates`` reaches ``demand``.

    At fraction t of the interval from rate a to rate b, demand has grown by a*t + (b - a)*t^2/2, which is solved for t.
    """
    interval_demands = []
    for i, (total_a, total_b) in enumerate(zip(total_rates, total_rates[1:])):
        a, b = rates[i], rates[i + 1]
        root = F.try_divide(
            2 * demand, a + F.sqrt(F.greatest(a * a + 2 * (b - a) * demand, F.lit(0.0)))
        )
        t = F.when(demand <= 0, 0.0).when(demand > (a + b) / 2, 1.0).otherwise(root)
        interval_demands.append(t * (total_a + (total_b - total_a) * t / 2))
        demand = demand - (a + b) / 2
    return sum(interval_demands)
