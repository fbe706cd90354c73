"""Mix sources to target weights using entropy balancing. Runs entirely in the JVM.

Among all sampling rates (expected copies) that meet each source's target word count, the mix uses
those with the smallest relative entropy from sampling every document once (Hainmueller, Political
Analysis 2012). By convex duality, the solution is an exponential tilt with one multiplier per
source:

    rate = min(max_copies, exp(tilt[source] * size))

Long documents contribute the most words per copy, so their rates deviate furthest from 1, in either
direction. To preserve a source's length distribution, entropy can be measured per word instead,
which removes the size from the exponent.

Newton's method solves for the multipliers, and the rates are then rounded to integer copy counts.
Sources, multipliers and documents all stay in DataFrames; only a few sums reach the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.llm.rows import (
    save,
    save_and_sum,
    tiebreak_order,
    summarize,
    replicate_documents,
    with_prefix_sum,
)
from playcounts.llm.text import text_or_empty, words
from playcounts.operators.lookup import Lookup
from playcounts.storage.scratch import release

# Newton's method converges when each source's expected word count is within this relative tolerance
# of its target, or within half a word.
TOLERANCE = 1e-4

# A document's size tier is floor(log2(source target / document size)), clamped between 0 and this.
_FINEST_TIER = 10


def _source_key() -> Column:
    """Return a null-safe join key that treats null as a separate source."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in sort order, nulls last."""
    sources = documents.select("source").distinct()
    sources = save(
        sources.withColumns({"list": F.lit(0), "nameless": F.col("source").isNull()})
    )
    indexed = with_prefix_sum(
        sources, F.lit(1), per="list", order=["nameless", "source"]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return indexed.select(
        "source", weights[F.col("sum_before") % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    per_word: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that word counts per source follow ``weights``.

    The total target is ``budget`` times the corpus word count. Each source's target is capped at
    ``max_copies`` times its word count, and the excess is redistributed to the other sources by
    weight. ``weights`` has the columns ``source`` and ``weight``; sources without a positive weight
    are not sampled. With ``per_word``, long and short documents in a source get the same rate.

    Returns one row per document: ``doc_id``, ``row_key``, ``source``, ``size`` (word count),
    ``source_size``, ``target``, ``rate``, ``copies`` and ``taken`` (words across all copies).
    ``copies`` is the rate rounded up or down. Long documents are rounded first so that shorter ones
    can offset the rounding error. A source deviates from its target by at most half a document,
    usually one of its shortest, or by ``TOLERANCE``. The plan is deterministic for a given input
    and seed.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled,
    and long texts are never split. Rounding ties are broken by ``doc_id``. Duplicate rows count as
    separate documents, other columns are ignored, and empty input produces an empty plan.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("expected a budget of 0 or more, and max_copies of 1 or more")
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    doc_sizes = summarize(documents, F.col("source"), _source_key(), size)

    # Sizes that sum to n have fewer than sqrt(2n) distinct values, so no source is a hot key here.
    histogram, corpus_size = save_and_sum(
        doc_sizes.groupBy("source_key", "size").agg(F.sum("size").alias("words")),
        F.col("words"),
    )
    source_weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    sources = save(
        histogram.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    targets = _with_targets(sources, budget * corpus_size, max_copies)
    tilt_scale = F.lit(1) if per_word else F.col("size")
    tilts = Lookup(
        _solve_dual(histogram, targets, tilt_scale, max_copies),
        "source_key",
        "source_size",
    )
    release(histogram, sources)

    doc_rates = tilts.join(doc_sizes).withColumn(
        "rate", _sampling_rate(tilt_scale, max_copies)
    )
    return _with_copies(doc_rates, seed).select(
        "doc_id",
        "row_key",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample documents using the copy counts from ``plan_mix``, preserving all columns."""
    return replicate_documents(
        documents, plan_mix(documents, weights, **options), F.col("copies")
    )


def _exact_sum(term: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, task completion order has no effect."""
    return F.sum(term.cast("decimal(38, 14)")).cast("double")


def _with_targets(sources: DataFrame, total_words: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    max_words = F.col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            _exact_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (total_words - capped_words) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, max_words)
            )
        level = next_level


def _sampling_rate(tilt_scale: Column, max_copies: int) -> Column:
    capped_rate = F.least(F.exp(F.col("tilt") * tilt_scale), F.lit(float(max_copies)))
    return F.when((F.col("size") > 0) & (F.col("target") > 0), capped_rate).otherwise(
        0.0
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, tilt_scale: Column, max_copies: int
) -> DataFrame:
    """Compute each source's ``tilt`` and ``sure_words`` (its word count with rates rounded down).

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. A single aggregation computes both. The cap makes the gradient non-smooth, so the
    solver falls back to bisection when a Newton step leaves the interval bracketing the solution.
    """
    tilt, target = F.col("tilt"), F.col("target")
    max_tilt = math.log(max_copies) + 1
    target_ratio = F.try_divide(target, F.col("source_size"))
    state = targets.select(
        "source_key",
        "source_size",
        "target",
        F.when(target_ratio >= max_copies, max_tilt).otherwise(0.0).alias("tilt"),
        (F.least(F.log(target_ratio), F.lit(0.0)) - 1).alias("low"),
        F.lit(max_tilt).alias("high"),
    )

    rate = _sampling_rate(tilt_scale, max_copies)
    expected_words = F.col("words") * rate
    agg_exprs = [
        (_exact_sum(expected_words) - target).alias("gradient"),
        _exact_sum(F.when(rate < max_copies, expected_words * tilt_scale)).alias(
            "curvature"
        ),
        F.sum(F.col("words") * F.floor(rate)).alias("sure_words"),
    ]
    gradient = F.col("gradient")
    is_unconverged = F.abs(gradient) > F.greatest(target * TOLERANCE, F.lit(0.5))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(gradient, F.col("curvature"))
    next_tilt = F.when((newton > low) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": F.when(is_unconverged, next_tilt).otherwise(tilt),
        "low": low,
        "high": high,
    }

    previous = state
    while True:
        current, num_unconverged = save_and_sum(
            histogram.join(state, "source_key").groupBy(*state.columns).agg(*agg_exprs),
            is_unconverged.cast("int"),
        )
        release(previous)
        if not num_unconverged:
            return current.select(
                "source_key", "source_size", "target", "tilt", "sure_words"
            )
        previous = current
        state = current.withColumns(updates).select(*state.columns)


def _with_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by Pareto sampling (Rosén, 1997) on the rates' fractional parts, per size tier.

    Within a tier, documents are ranked by the odds of a uniform draw divided by the odds of their
    fractional part, then rounded up until the tier's quota is reached. This meets the target
    without the variance of independent draws.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 12) + 0.5
    ) / 2**52
    raw_tier = F.floor(F.log2(F.try_divide("target", "size")))
    tier = F.greatest(F.least(raw_tier, F.lit(_FINEST_TIER)), F.lit(0))
    tiered = doc_rates.withColumns(
        {
            "fraction": fraction,
            "spare": F.when(fraction > 0, F.col("size")).otherwise(0),
            "tier": tier,
            "queue": F.concat_ws(" ", tier, "source_key"),
            "turn": F.try_divide(uniform * (1 - fraction), fraction * (1 - uniform)),
            "seniority": tiebreak_order(),
        }
    )
    ranked = save(
        with_prefix_sum(
            tiered, F.col("spare"), per="queue", order=["turn", "seniority"]
        )
    )
    quotas = Lookup(_compute_tier_quotas(ranked), "queue", weight="documents")
    midpoint = F.col("sum_before") + F.col("size") / 2
    is_rounded_up = (F.col("fraction") > 0) & (midpoint <= F.col("quota"))
    return quotas.join(ranked).withColumn(
        "copies", F.floor("rate") + is_rounded_up.cast("long")
    )


def _compute_tier_quotas(ranked: DataFrame) -> DataFrame:
    """Return the ``documents`` count and round-up word ``quota`` per ``queue`` (source and tier).

    A source's tiers are processed from the longest documents to the shortest, carrying the rounding
    error forward. Among the cutoffs whose remainder the finer tiers can still cover, each tier
    picks the one whose remainder is closest to their expected round-up word count. The finest tier
    receives the final remainder.

    Only cutoffs up to the target are collected, so tier t has at most 2 ** (t + 1) of them.
    """
    is_cutoff = (F.col("tier") < _FINEST_TIER) & (F.col("sum_before") < F.col("target"))
    shortfall = (F.col("target") - F.col("sure_words")).alias("missing")
    tiers = ranked.groupBy("source_key", shortfall, "tier", "queue").agg(
        F.count("*").alias("documents"),
        F.sum("spare").alias("spare"),
        _exact_sum(F.col("fraction") * F.col("size")).alias("expected"),
        F.collect_set(F.when(is_cutoff, F.col("sum_before") + F.col("spare"))).alias(
            "cuts"
        ),
    )
    finer_window = (
        Window.partitionBy("source_key").orderBy("tier").rowsBetween(1, _FINEST_TIER)
    )
    finer_totals = [
        F.zeroifnull(F.sum(name).over(finer_window)).alias(f"finer_{name}")
        for name in ("spare", "expected")
    ]
    tier_stats = F.struct("tier", "queue", "documents", "cuts", *finer_totals).alias(
        "described"
    )

    def append_quota(quotas: Column, tier: Column) -> Column:
        unallocated = F.aggregate(
            quotas, F.col("missing"), lambda acc, quota: acc - quota
        )

        def score_cutoff(cutoff: Column) -> Column:
            remainder = unallocated - cutoff
            error = F.greatest(-remainder, remainder - tier["finer_spare"], F.lit(0.0))
            deviation = F.abs(remainder - tier["finer_expected"])
            return F.struct(
                error.alias("miss"), deviation.alias("drift"), cutoff.alias("cut")
            )

        best_cutoff = F.array_min(
            F.transform(F.array_append(tier["cuts"], 0), score_cutoff)
        )["cut"]
        return F.array_append(
            quotas,
            F.when(tier["tier"] < _FINEST_TIER, best_cutoff).otherwise(unallocated),
        )

    quotas = F.aggregate("tiers", F.array().cast("array<double>"), append_quota)
    tier_quotas = F.zip_with(
        "tiers", quotas, lambda tier, quota: tier.withField("quota", quota)
    )
    return (
        tiers.select("source_key", "missing", tier_stats)
        .groupBy("source_key", "missing")
        .agg(F.sort_array(F.collect_list("described")).alias("tiers"))
        .select(F.inline(tier_quotas))
        .select("queue", "documents", "quota")
    )
