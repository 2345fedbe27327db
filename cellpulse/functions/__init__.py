"""Column expressions shared by the operators; all built from Spark built-ins."""

from cellpulse.functions.measures import (
    band,
    filled,
    flag_above,
    flag_below,
    total_activity,
)
from cellpulse.functions.masking import mask_cell_id
from cellpulse.functions.timecols import (
    local_date,
    local_hour,
    local_timestamp,
    utc_date,
    utc_hour,
    week_start,
)

__all__ = [
    "band",
    "filled",
    "flag_above",
    "flag_below",
    "total_activity",
    "mask_cell_id",
    "local_date",
    "local_hour",
    "local_timestamp",
    "utc_date",
    "utc_hour",
    "week_start",
]
