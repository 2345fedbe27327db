"""The record schema and binding of arbitrary tables to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ("cell_id", "slot_ms", "country_code")
MEASURES = ("sms_in", "sms_out", "call_in", "call_out", "internet")
RECORD_COLUMNS = KEY + MEASURES

RECORD_TYPES = {
    "cell_id": T.StringType(),
    "slot_ms": T.LongType(),
    "country_code": T.IntegerType(),
    **{m: T.DoubleType() for m in MEASURES},
}

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, RECORD_TYPES[name], True) for name in RECORD_COLUMNS]
)

STORED_RECORD_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)


LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.StringType(), True),
        T.StructField("grid_row", T.IntegerType(), True),
        T.StructField("grid_col", T.IntegerType(), True),
        T.StructField("centroid_lon", T.DoubleType(), True),
        T.StructField("centroid_lat", T.DoubleType(), True),
        T.StructField("area_name", T.StringType(), True),
        T.StructField("land_use", T.StringType(), True),
    ]
)


def key_not_null(df: DataFrame | None = None) -> Column:
    """Predicate that every key column is present."""
    cond = F.lit(True)
    for k in KEY:
        cond = cond & F.col(k).isNotNull()
    return cond


def conform_records(df: DataFrame) -> DataFrame:
    """Bind ``df`` by column name to the eight-column record schema.

    Columns are matched by name, cast to the record types with ``try_cast`` so
    that a value which cannot be converted becomes null instead of failing the
    job, and every other column is dropped.  Values that already have the right
    type pass through untouched (NaN and nulls included).
    """
    cols = []
    for name in RECORD_COLUMNS:
        target = RECORD_TYPES[name]
        source = df.schema[name].dataType
        c = F.col(name)
        if source != target:
            c = c.try_cast(target)
        cols.append(c.alias(name))
    return df.select(*cols)
