"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets one copy for every full pass over its source that fits in the target. The
remainder is sampled without replacement and with unequal probabilities: documents are ranked by
random odds divided by their inclusion odds, and the lowest ranks are selected. The sample size is
fixed in words, so each source ends within half a document of its target.

No source is fully sorted. A histogram of the ranks locates each sample's cutoff, and only the
narrow bin containing it is sorted. The result is one cutoff per source that any task can apply, so
the texts are never shuffled unless the source table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwright.llm.expressions import row_key, text_or_empty
from listwright.llm.staging import store
from listwright.operators.joins import skew_lookup_join

# Log odds have a density of at most 1/4, so a bin holds about 1/4096 of its source or less.
_BINS_PER_UNIT = 1024
# Larger in magnitude than the log odds of any random draw.
_MAX_LOG_ODDS = 100.0


@dataclass(frozen=True)
class MixConfig:
    """Output size and sampling settings for a mix.

    The mix has ``share`` times the corpus word count. No document appears more than ``max_copies``
    times; a source's shortfall is redistributed among the other sources by weight.
    Inclusion probabilities are proportional to ``importance(size)``, by default the size itself.
    The expression may reference document columns, and a null or negative value is treated as 0.
    """

    share: float = 1.0
    max_copies: int = 3
    importance: Callable[[Column], Column] | None = None
    seed: int = 0


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes count words separated by ASCII whitespace. ``weights`` has ``source`` and ``weight``
    columns. Null is treated as a regular source, multiple weights for a source are summed, and a
    source without a positive weight gets no copies. Rows with the same id and text get the same
    random draw and are sampled together.
    """
    doc_sizes = store(_with_document_sizes(docs, config).drop("row"))
    allocated = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), profile=doc_sizes
    )
    return allocated.select(
        "doc_id", "stratum.source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document repeated the number of times assigned by ``allocate_copies``."""
    rows = _with_document_sizes(docs, config)
    doc_sizes = store(rows.drop("row"))
    allocated = _with_copies(
        rows, _build_sampling_plan(doc_sizes, weights, config), profile=doc_sizes
    )
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return allocated.select("row", repeats).select("row.*")


def _with_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    importance = config.importance(size) if config.importance else size
    random_bits = F.shiftrightunsigned(F.xxhash64(row_key(), F.lit(config.seed)), 12)
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("stratum"),
        size.alias("size"),
        F.greatest(importance.cast("double"), F.lit(0.0)).alias("importance"),
        _log_odds((random_bits + 0.5) / 2.0**52).alias("draw"),
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's target, number of full copies and sampling rank cutoff."""
    quotas = store(_compute_source_quotas(doc_sizes, weights, config))
    ranked = skew_lookup_join(doc_sizes, quotas, "stratum", "inner").select(
        "stratum", "size", "remainder", _sampling_rank().alias("rank")
    )
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * _BINS_PER_UNIT))

    histogram = ranked.groupBy("stratum", "remainder", "bin").agg(
        F.sum("size").alias("size")
    )
    sampled_bins = histogram.withColumn(
        "before", _cumulative_size_before("bin")
    ).filter("before <= remainder")
    cutoff_bins = sampled_bins.groupBy("stratum").agg(
        *(F.max(name).alias(name) for name in ("bin", "before"))
    )

    joined = skew_lookup_join(
        ranked,
        store(cutoff_bins.withColumnRenamed("bin", "last")),
        "stratum",
        profile=doc_sizes,
    )
    by_rank = joined.filter("bin = last").groupBy(
        "stratum", "remainder", "bin", "before", "rank"
    )
    midpoint = F.col("before") + _cumulative_size_before("rank") + F.col("size") / 2
    rejected_rank = F.when(midpoint >= F.col("remainder"), F.col("rank"))
    cutoffs = (
        by_rank.agg(F.sum("size").alias("size"))
        .withColumn(
            "cutoff", F.coalesce(rejected_rank, (F.col("bin") + 1) / _BINS_PER_UNIT)
        )
        .groupBy("stratum")
        .agg(F.min("cutoff").alias("cutoff"))
    )
    return store(quotas.join(cutoffs, "stratum"))


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute targets with the water-filling algorithm, returning one row per source.

    Sources saturate in order of capacity per unit weight. Assuming the first k are saturated gives
    a candidate level for the rest, and the true level is the maximum over all k.
    """
    # Sum as decimals so the result does not depend on row order.
    mass = F.sum((F.col("importance") * F.col("size")).cast("decimal(38, 9)")).cast(
        "double"
    )
    sources = doc_sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), mass.alias("mass")
    )
    source_weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.sum("weight").alias("given")
    )

    size = F.col("source_size")
    weight = F.greatest(F.col("given").cast("double"), F.lit(0.0))
    capacity = (size * config.max_copies).cast("double")
    saturation_order = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "stratum"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return (
            F.sum(value).over(
                saturation_order.rowsBetween(Window.unboundedPreceding, 0)
            )
            - value
        )

    remaining = config.share * F.sum(size).over(full_window) - sum_preceding(capacity)
    level = F.when(
        weight > 0,
        F.try_divide(
            remaining, F.sum(weight).over(full_window) - sum_preceding(weight)
        ),
    )
    max_level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    full_copies = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast(
        "int"
    )
    return (
        sources.join(source_weights, "stratum", "left")
        .withColumn("level", level)
        .withColumn("target", F.least(capacity, weight * max_level))
        .withColumns(
            {"whole": full_copies, "remainder": F.col("target") - full_copies * size}
        )
        .withColumn("remainder", F.greatest("remainder", F.lit(0.0)))
        .drop("given", "level")
    )


def _with_copies(df: DataFrame, plan: DataFrame, profile: DataFrame) -> DataFrame:
    is_sampled = (F.col("remainder") > 0) & (_sampling_rank() < F.col("cutoff"))
    with_plan = skew_lookup_join(df, plan, "stratum", profile=profile)
    return with_plan.withColumn("copies", F.col("whole") + is_sampled.cast("int"))


def _sampling_rank() -> Column:
    """Return the log ratio of a document's random odds to its inclusion odds."""
    inclusion_prob = F.try_divide(
        F.col("remainder") * F.col("importance"), F.col("mass")
    )
    log_odds = F.when(inclusion_prob >= 1, _MAX_LOG_ODDS).when(
        inclusion_prob > 0, _log_odds(inclusion_prob)
    )
    return F.col("draw") - log_odds.otherwise(-_MAX_LOG_ODDS)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("stratum").orderBy(order_col)) - F.col(
        "size"
    )
