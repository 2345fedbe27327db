"""Spatial grouping of busy cells into connected regions of the cell grid.

Connected components are found with iterative min-label propagation over the
edges between edge-adjacent hot cells, plus pointer jumping (a vertex adopts
its label's label), which shortens the number of rounds from the region
diameter to roughly its logarithm.  Every round is a pair of equi-joins and an
aggregate keyed by (date, cell), so no date or region is ever gathered into a
single task.  Each round's labels are checkpointed to the session's checkpoint
folder so lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.session import require_checkpoint_dir


def hot_cells(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid cells whose daily activity exceeds that date's mean over grid cells with data.

    Only exact cell ids of the grid count; NaN activity is never hot.
    """
    cells = grid.select("cell_id", "grid_row", "grid_col")
    on_grid = daily.join(cells, "cell_id", "inner")
    # One row per date: bounded by the calendar, so it is broadcast rather than
    # sending each day's cells to a single task for a join on the date.
    means = on_grid.groupBy("date").agg(F.avg("activity").alias("_mean"))
    return (
        on_grid.join(F.broadcast(means), "date", "inner")
        .where(~F.isnan("activity") & ~F.isnan("_mean") & (F.col("activity") > F.col("_mean")))
        .select("date", "cell_id", "grid_row", "grid_col")
    )


def _adjacent_pairs(hot: DataFrame) -> DataFrame:
    """Both directions of every edge between hot cells sharing a side on the same date.

    Each neighbour direction is its own equi-join on (date, row, column), so
    Spark hashes on all three keys; a single join with an OR of the two
    directions would have the date as its only key and compare every pair of
    hot cells of a day.
    """
    cells = hot.select("date", "cell_id", "grid_row", "grid_col")
    shifted = cells.select(
        "date",
        F.col("cell_id").alias("dst"),
        F.col("grid_row").alias("_row"),
        F.col("grid_col").alias("_col"),
    )
    pairs = None
    for d_row, d_col in ((0, 1), (1, 0)):
        neighbour = shifted.select(
            F.col("date").alias("_date"),
            "dst",
            (F.col("_row") - d_row).alias("_row"),
            (F.col("_col") - d_col).alias("_col"),
        )
        joined = cells.join(
            neighbour,
            (F.col("date") == F.col("_date"))
            & (F.col("grid_row") == F.col("_row"))
            & (F.col("grid_col") == F.col("_col")),
        ).select("date", F.col("cell_id").alias("src"), "dst")
        pairs = joined if pairs is None else pairs.unionByName(joined)
    return pairs.unionByName(
        pairs.select("date", F.col("dst").alias("src"), F.col("src").alias("dst"))
    )


def connected_regions(hot: DataFrame) -> DataFrame:
    """Label each hot (date, cell) with the least (grid_row, grid_col, cell_id) of its region."""
    spark = hot.sparkSession
    require_checkpoint_dir(spark)
    # Hot cells feed both the edges and the first labels: materialise them once
    # so the scan, deduplication and daily totals upstream run a single time.
    hot = hot.checkpoint()
    edges = _adjacent_pairs(hot).checkpoint()
    labels = hot.select(
        "date",
        "cell_id",
        F.struct("grid_row", "grid_col", "cell_id").alias("label"),
    ).checkpoint()
    while True:
        from_neighbours = edges.join(
            labels.withColumnRenamed("cell_id", "src"), ["date", "src"], "inner"
        ).select("date", F.col("dst").alias("cell_id"), "label")
        spread = (
            labels.unionByName(from_neighbours)
            .groupBy("date", "cell_id")
            .agg(F.min("label").alias("label"))
        )
        # Pointer jumping: adopt the label of the cell named by the current label.
        parent = spread.select(
            F.col("date").alias("_pdate"),
            F.col("cell_id").alias("_root"),
            F.col("label").alias("_root_label"),
        )
        jumped = (
            spread.join(
                parent,
                (F.col("date") == F.col("_pdate")) & (F.col("label.cell_id") == F.col("_root")),
                "left",
            )
            .select(
                "date",
                "cell_id",
                F.least(F.col("label"), F.coalesce(F.col("_root_label"), F.col("label"))).alias(
                    "label"
                ),
            )
            .checkpoint()
        )
        previous = labels.select(
            F.col("date").alias("_odate"),
            F.col("cell_id").alias("_ocell"),
            F.col("label").alias("_olabel"),
        )
        changed = (
            jumped.join(
                previous,
                (F.col("date") == F.col("_odate")) & (F.col("cell_id") == F.col("_ocell")),
            )
            .where(F.col("label") != F.col("_olabel"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def hotspot_regions(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per hot (cell, date) with its region's representative cell and size."""
    labels = connected_regions(hot_cells(daily, grid))
    sizes = labels.groupBy("date", "label").agg(F.count(F.lit(1)).alias("region_size"))
    return labels.join(sizes, ["date", "label"]).select(
        "cell_id",
        "date",
        F.col("label.cell_id").alias("region_cell_id"),
        "region_size",
    )
