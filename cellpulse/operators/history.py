"""The versions each clean record had as corrections landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.measures import filled
from cellpulse.schema import KEY, MEASURES, key_not_null


def clean_record_history(records: DataFrame) -> DataFrame:
    """One row per key and version, valid from ``valid_from`` until ``valid_to`` (null: still).

    The clean table keeps each key's greatest measure tuple, so a landing makes a
    new version only if its greatest tuple exceeds everything landed before.  The
    versions valid at a time are the clean table of that time.  Rows that land
    together collapse before the window, which holds a key's landings only.
    """
    landed = (
        records.where(key_not_null())
        .select(*KEY, "landed_at", F.struct(*[filled(m).alias(m) for m in MEASURES]).alias("now"))
        .groupBy(*KEY, "landed_at")
        .agg(F.max("now").alias("now"))
    )
    in_order = Window.partitionBy(*KEY).orderBy("landed_at")
    before = F.max("now").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    versions = landed.withColumn("before", before).where("before is null or now > before")
    return versions.select(
        *KEY,
        *[F.col("now")[m].alias(m) for m in MEASURES],
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )
