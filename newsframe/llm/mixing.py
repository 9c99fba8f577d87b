"""Resample sources to target sizes using entropy balancing.

Among all sampling rates that give each source its target word count, entropy balancing selects
those with the lowest relative entropy to a uniform rate (Hainmueller, 2012). They have the form
`min(max_copies, base_rate * exp(tilt * size))`, where a source's `tilt` is the Lagrange multiplier
of its word count constraint. The tilts minimise a convex dual whose gradient is the sampled word
count minus the target. Each Newton step is one aggregation. Only DataFrame functions are used, and
only scalar aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.text import null_safe_join_key
from newsframe.llm.documents import doc_key_exprs
from newsframe.llm.words import WORD_PATTERN
from newsframe.scale.joins import running_total, skew_join
from newsframe.scale.scratch import materialize

# Rates have converged once they are within half a word, or this relative error, of the target.
_TOLERANCE = 1e-7

# A sampling priority has three digits in this radix; the cutoff is found one digit at a time.
_PRIORITY_RADIX = 128
_PRIORITY_LEVELS = _PRIORITY_RADIX**3


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each (`doc_id`, `text`, `source`) row to include in the mixture.

    `budget` times the total word count is allocated to the sources by `weights`: either a DataFrame
    of (`source`, `weight`), or numbers assigned round-robin to the sources in code point order. A
    source's `target` is capped at `max_copies` times its `source_size`, and the excess is
    redistributed to the others. Each input row is returned as the struct `row`, along with its
    `size` in words, `source_size`, `target` and sampling `rate`.

    `copies` is the rate rounded down or up, using a random draw that depends only on the document
    and `seed`. A source's word count differs from its target by at most half of one priority level:
    a document, its duplicates, or about a millionth of a very large source.

    A null source is treated as a separate source and sorts last. Sources without a positive weight
    get no copies, nor do null or empty texts. Null ids are allowed, duplicate rows all count and
    get the same number of copies, and empty input returns no rows.
    """
    if not 0 < budget < math.inf or max_copies < 1:
        raise ValueError("the budget must be positive, and max_copies at least 1")
    docs_with_size = docs.select(
        null_safe_join_key("source").alias("key"),
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), *doc_key_exprs()).alias("draw"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(docs_with_size.drop("row"))
    histogram = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("documents"))
    )
    sources = histogram.groupBy("key").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets = _allocate_budget(
        materialize(_join_weights(sources, weights)), budget, max_copies
    )

    # Keep the base rate below the cap so that rates can be adjusted in either direction.
    base_rate = min(budget, 0.9 * max_copies)
    tilts = _solve_dual(histogram, targets, base_rate, max_copies)
    rate = _sampling_rate(base_rate, max_copies)
    cutoffs = _find_priority_cutoffs(doc_sizes, tilts, rate)
    plan = skew_join(
        docs_with_size, cutoffs, ["key"], "draw", "inner", keys_like=doc_sizes
    )
    copies = F.floor("rate") + (_sampling_priority() < F.col("cut")).cast("int")
    return plan.withColumn("rate", rate).select(
        "row",
        "size",
        "source_size",
        "target",
        "rate",
        copies.cast("int").alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, the number of times given by `plan_mixture`.

    Adds a 1-based `copy` index, replacing any existing column of that name.
    """
    plan = plan_mixture(docs, weights, budget, max_copies, seed)
    exploded = plan.select("row", F.posexplode(F.array_repeat(F.lit(True), "copies")))
    numbered_row = F.col("row").withField("copy", F.col("pos") + 1)
    return exploded.select(numbered_row.alias("row")).select("row.*")


def _join_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_by_key = (
            weights.groupBy(null_safe_join_key("source"))
            .sum("weight")
            .toDF("key", "weight")
        )
        weighted = sources.join(weights_by_key, "key", "left")
    else:
        weight_array = F.lit([float(weight) for weight in weights])
        with_null_flag = sources.withColumn("unnamed", F.col("key") == "")
        numbered = running_total(with_null_flag, ["unnamed", "key"], F.lit(1))
        weighted = numbered.withColumn(
            "weight", weight_array[(F.col("total") - 1) % len(weights)]
        )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    return weighted.select("key", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's `target` using water-filling.

    Raises the words per unit of weight until no further source reaches its capacity.
    """
    capacity = F.col("source_size") * max_copies
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (F.col("weight") * words_per_weight < capacity) & (
            F.col("weight") > 0
        )
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped & (F.col("weight") > 0), capacity).otherwise(0)),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _sampling_rate(base_rate: float, max_copies: int) -> Column:
    exponent = F.least(
        F.col("tilt") * F.col("size"), F.lit(math.log(max_copies / base_rate) + 1)
    )
    tilted_rate = F.least(base_rate * F.exp(exponent), F.lit(max_copies))
    return F.when(F.col("size") > 0, tilted_rate).otherwise(0.0)


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, base_rate: float, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt` using Newton's method with a bisection fallback.

    Documents with the same source and size share a rate, so each iteration reads only `histogram`.
    Sources with a zero or full-capacity target have an infinite tilt and need no iterations.
    """
    target, tilt = F.col("target"), F.col("tilt")
    is_at_capacity = target >= F.col("source_size") * max_copies
    boundary_tilt = F.when(target <= 0, -math.inf).when(is_at_capacity, math.inf)
    state = targets.select(
        "key",
        "source_size",
        "target",
        F.zeroifnull(boundary_tilt).alias("tilt"),
        F.lit(-math.inf).alias("low"),
        F.lit(math.inf).alias("high"),
        F.isnotnull(boundary_tilt).alias("settled"),
    )

    rate = _sampling_rate(base_rate, max_copies)
    expected_words = rate * F.col("size") * F.col("documents")
    curvature = F.when(rate < max_copies, expected_words * F.col("size"))
    # Decimal sums are order-independent, which keeps the iterations deterministic across runs.
    gradient = F.sum(expected_words.cast("decimal(28, 9)")).cast("double") - target
    hessian = F.sum(curvature.cast("decimal(36, 9)")).cast("double")

    low = F.when(F.col("gradient") < 0, tilt).otherwise(F.col("low"))
    high = F.when(F.col("gradient") > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide("gradient", "hessian")
    midpoint = (low + high) / 2
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise(midpoint)
    within_tolerance = F.abs("gradient") <= F.greatest(target * _TOLERANCE, F.lit(0.5))
    converged = (
        F.col("settled") | within_tolerance | (next_tilt <= low) | (next_tilt >= high)
    )
    updates = {
        "tilt": F.when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }

    while not state.filter(~F.col("settled")).isEmpty():
        derivatives = (
            skew_join(histogram, state, ["key"], "size", "inner")
            .groupBy(state.columns)
            .agg(gradient.alias("gradient"), hessian.alias("hessian"))
        )
        state = materialize(
            derivatives.withColumns(updates | {"settled": converged}).select(
                state.columns
            )
        )
    return state.select("key", "source_size", "target", "tilt")


def _sampling_priority() -> Column:
    """Return a document's priority for rounding up, lowest first (Rosén, "Pareto sampling", 1997).

    The priority falls in the lower half of the range with probability equal to the fractional part
    of `rate`. An integer rate is never rounded up, as its priority is never below a cutoff.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    round_down_weight = uniform * (1 - fraction)
    round_up_weight = fraction * (1 - uniform)
    return F.floor(
        round_down_weight / (round_down_weight + round_up_weight) * _PRIORITY_LEVELS
    )


def _find_priority_cutoffs(
    doc_sizes: DataFrame, tilts: DataFrame, rate: Column
) -> DataFrame:
    """Add each source's `cut`, such that rounding up all priorities below it best fits the target.

    Uses radix selection: each digit of the cutoff takes one aggregation and a running sum over
    `_PRIORITY_RADIX` rows per source.
    """
    sources = tilts.withColumn("cut", F.lit(0))
    cumulative_window = Window.partitionBy("key").orderBy("digit")
    for place_value in (_PRIORITY_RADIX**2, _PRIORITY_RADIX, 1):
        docs = skew_join(doc_sizes, sources, ["key"], "draw", "inner").withColumn(
            "rate", rate
        )
        digit = F.floor((_sampling_priority() - F.col("cut")) / place_value)
        digit = F.least(F.greatest(digit, F.lit(-1)), F.lit(_PRIORITY_RADIX))
        buckets = docs.groupBy(*sources.columns, digit.alias("digit")).agg(
            F.sum(F.floor("rate") * F.col("size")).alias("whole"),
            F.sum("size").alias("extra"),
        )
        sampled_words = F.sum("whole").over(Window.partitionBy("key")) + F.sum(
            "extra"
        ).over(cumulative_window)
        # Include the priority level that crosses the target if doing so reduces the error.
        slack = F.col("extra") / 2 if place_value == 1 else 0
        exceeds_target = (sampled_words - slack > F.col("target")) & (
            F.col("digit") >= 0
        )
        buckets = buckets.withColumn(
            "stop", F.when(exceeds_target, F.col("digit")).otherwise(_PRIORITY_RADIX)
        )
        cutoff = F.least(
            F.col("cut") + F.min("stop") * place_value, F.lit(_PRIORITY_LEVELS)
        )
        cutoffs = buckets.groupBy(sources.columns).agg(cutoff.alias("next"))
        sources = materialize(cutoffs.withColumn("cut", F.col("next")).drop("next"))
    return sources
