"""Approximate and sampled analyses built on Spark's mergeable sketches.

Sketches are aggregated partially on each map task and merged after the
shuffle, so their cost per group is fixed whatever the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.measures import total_activity
from cellpulse.functions.timecols import utc_date
from cellpulse.operators.usage import hourly_usage
from cellpulse.schema import KEY

# log2 of the number of HLL buckets: about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Home network country code, sampled at its own rate.
HOME_COUNTRY = 39


def approx_distinct_cells_per_country_day(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct cells per (country, UTC date).

    Uses the HyperLogLog sketch aggregate, which is exact while a sketch holds
    only a few values and merges across partitions.
    """
    return (
        clean.select("country_code", utc_date("slot_ms").alias("date"), "cell_id")
        .groupBy("country_code", "date")
        .agg(F.hll_sketch_agg("cell_id", lg_k).alias("_sk"))
        .select(
            "country_code", "date", F.hll_sketch_estimate("_sk").alias("cells_estimate")
        )
    )


def approx_hourly_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 95th percentile of each cell's hourly activity.

    ``percentile_approx`` skips NaN, but a NaN hour must rank above every number,
    so NaN is mapped to +infinity for the sketch and back afterwards.
    """
    hourly = hourly_usage(clean, ordered=False)
    ranked = F.when(F.isnan("activity"), F.lit(float("inf"))).otherwise(F.col("activity"))
    q = (
        hourly.groupBy("cell_id")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.percentile_approx(ranked, [0.5, 0.95], accuracy).alias("_q"),
        )
    )

    def back(c):
        return F.when(c == F.lit(float("inf")), F.lit(float("nan"))).otherwise(c)

    return q.select("cell_id", "hours", back(F.col("_q")[0]).alias("p50"), back(F.col("_q")[1]).alias("p95"))


def approx_top_cells(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cells carrying at least ``min_share`` of all network activity, with their share.

    Per-cell sums are exact (one partial row per cell and map task crosses the
    network); the network total is a scalar subquery, which Spark evaluates once
    and inlines, so no join or single-partition window is needed.  NaN totals are
    left out.
    """
    totals = clean.select("cell_id", total_activity(fill=False).alias("total")).where(
        ~F.isnan("total")
    )
    per_cell = totals.groupBy("cell_id").agg(F.sum("total").alias("_sum"))
    network = per_cell.agg(F.sum("_sum")).scalar()
    return per_cell.select(
        "cell_id", (F.col("_sum") / network).alias("share_estimate")
    ).where(F.col("share_estimate") >= min_share)


def sample_records_by_country(
    clean: DataFrame,
    seed: int = 42,
    home_rate: float = 0.01,
    other_rate: float = 0.10,
    home_country: int = HOME_COUNTRY,
) -> DataFrame:
    """Stratified Bernoulli sample: ``home_rate`` of home traffic, ``other_rate`` of the rest.

    Each row's draw is a hash of its key and the seed, not ``rand()``, so the
    sample repeats for a fixed seed whatever the partitioning or row order.
    """
    draw = (F.pmod(F.xxhash64(*[F.col(k) for k in KEY], F.lit(seed)), F.lit(1 << 53))
            / F.lit(float(1 << 53)))
    rate = F.when(F.col("country_code") == home_country, F.lit(home_rate)).otherwise(
        F.lit(other_rate)
    )
    return clean.where(draw < rate)
