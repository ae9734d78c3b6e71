"""Values over time: price quantiles from mergeable summaries, and report values unlike those before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quantile sketches of this size err by about 0.4 % in rank.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

LEAST_EARLIER = 5
UNUSUAL_FACTOR = 5


def price_summaries(prices: DataFrame, keys: Sequence[str], price: str) -> DataFrame:
    """``wins`` and ``prices``, a sketch of all values of ``price``, for each group of ``keys``."""
    return prices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("wins"), F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("prices")
    )


def merged_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summaries of larger groups, made from those of smaller ones."""
    return summaries.groupBy(*keys).agg(F.sum("wins").alias("wins"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))


def with_quantiles(summaries: DataFrame) -> DataFrame:
    """``summaries`` with the estimated ``QUANTILES`` instead of the sketch."""
    found = {name: F.kll_sketch_get_quantile_double("prices", F.lit(rank)) for name, rank in QUANTILES.items()}
    return summaries.withColumns(found).drop("prices")


def _median(values: Column) -> Column:
    """The median of a non-empty array; of an even number of values the mean of the middle two."""
    middle = F.floor(F.size(values) / 2).cast("int")
    ordered = F.array_sort(values)
    return F.when(F.size(values) % 2 == 1, F.get(ordered, middle).cast("double")).otherwise(
        (F.get(ordered, middle - 1) + F.get(ordered, middle)) / 2
    )


def unusual_values(
    values: DataFrame, group: Sequence[str], date: str, value: str,
    factor: float = UNUSUAL_FACTOR, least_earlier: int = LEAST_EARLIER,
) -> DataFrame:
    """Values far from what the same ``group`` showed on all earlier dates.

    ``baseline`` is the median of the earlier values, ``spread`` the median of
    their distances from it. A value is unusual when it lies more than ``factor``
    times the larger of ``spread`` and 1 away. Groups have one row for each
    date at most, so their history is a list as long as the number of dates.
    """
    history = values.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(date).alias("date"), F.col(value).alias("value")))).alias("history")
    )
    dated = history.select(*group, "history", F.posexplode("history").alias("place", "now")).where(
        F.col("place") >= least_earlier
    )
    earlier = F.transform(F.slice("history", F.lit(1), F.col("place")), lambda old: old["value"])
    judged = dated.withColumn("earlier", earlier).withColumn("baseline", _median(F.col("earlier")))
    distances = F.transform("earlier", lambda old: F.abs(old - F.col("baseline")))
    return (
        judged.withColumn("spread", _median(distances))
        .where(F.abs(F.col("now.value") - F.col("baseline")) > factor * F.greatest("spread", F.lit(1.0)))
        .select(*group, F.col("now.date").alias(date), F.col("now.value").alias(value), "baseline", "spread")
    )
