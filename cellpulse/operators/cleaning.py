"""Cleaning: null keys, missing measures and duplicate keys.

"Clean rows" are the basis of every analysis:

1. rows with a null ``cell_id``, ``slot_ms`` or ``country_code`` are set aside;
2. a null measure becomes 0, NaN stays NaN;
3. per key one row survives, the one with the greatest measure tuple
   ``(sms_in, sms_out, call_in, call_out, internet)`` compared left to right,
   with NaN above every number (Spark's own ordering of doubles).

The survivor is chosen with ``max(struct(...))`` grouped by the full key.  Spark
plans it as a partial aggregate before the shuffle and a final one after, so
repeated copies of a key collapse map-side and a hot key never reaches a single
task whole.  The shuffle is hashed on all three key columns, so a busy cell is
spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.measures import filled
from cellpulse.schema import KEY, MEASURES, key_not_null


def fill_missing_measures(records: DataFrame) -> DataFrame:
    """Replace null measures by 0.0, keeping every row and every other column."""
    return records.select(
        *[filled(c).alias(c) if c in MEASURES else F.col(c) for c in records.columns]
    )


def null_key_rows(records: DataFrame) -> DataFrame:
    """Rows that cannot be keyed: any of the three key columns is null."""
    return records.where(~key_not_null())


def deduplicate_records(filled_records: DataFrame, keep: str = "greatest") -> DataFrame:
    """One row per key: the greatest filled measure tuple, NaN greatest.

    Expects non-null keys and filled measures.  The result does not depend on
    row order or partitioning, and running it on its own output is a no-op.
    ``keep="any"`` keeps an arbitrary row per key instead (a hash aggregate,
    cheaper, but not repeatable when a key's copies differ).
    """
    if keep == "any":
        return filled_records.dropDuplicates(list(KEY)).select(*KEY, *MEASURES)
    if keep != "greatest":
        raise ValueError("keep must be 'greatest' or 'any'")
    best = F.max(F.struct(*[F.col(m) for m in MEASURES])).alias("_best")
    return filled_records.groupBy(*KEY).agg(best).select(
        *KEY, *[F.col("_best")[m].alias(m) for m in MEASURES]
    )


def clean_rows(records: DataFrame, keep: str = "greatest") -> DataFrame:
    """Clean eight-column records: drop null keys, fill, deduplicate."""
    keyed = records.where(key_not_null()).select(
        *[F.col(k) for k in KEY], *[filled(m).alias(m) for m in MEASURES]
    )
    return deduplicate_records(keyed, keep)


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Keys delivered more than once, with copies, measure versions and files.

    Measures are compared as delivered: null equals null, NaN equals NaN and
    null differs from 0.  Keys seen once give no row.
    """
    version = F.struct(*[F.col(m) for m in MEASURES])
    return (
        records.where(key_not_null())
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct(F.col("source_file")).alias("files"),
        )
        .where(F.col("copies") > 1)
    )
