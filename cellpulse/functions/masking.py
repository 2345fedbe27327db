"""Salted MD5 masking of cell ids, printed as an unsigned base-10 integer.

The digest of ``cell_id || salt`` (UTF-8 bytes) is read as an unsigned 128-bit
big-endian integer.  Spark has no 128-bit integer, and ``conv`` stops at 64 bits,
so the two 64-bit halves are combined in ``DECIMAL`` arithmetic:

    value = hi * 2^64 + lo,   2^64 = 1844674407 * 10^10 + 3709551616

With ``t = hi * 3709551616 + lo`` the low ten digits are ``t mod 10^10`` and the
rest is ``hi * 1844674407 + t div 10^10``; every intermediate fits ``DECIMAL(38)``.
The low digits are taken off before the division, which would round otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^64 split at ten decimal digits: 2^64 = TWO64_HIGH * 10^10 + TWO64_LOW.
TWO64_HIGH = 1844674407
TWO64_LOW = 3709551616
TEN10 = 10_000_000_000


def mask_cell_id(cell_id: str | Column, salt: str) -> Column:
    """Masked id, or null when ``cell_id`` is null.  ``salt`` is required."""
    if not salt:
        raise ValueError("a non-empty salt is required to mask cell ids")
    c = F.col(cell_id) if isinstance(cell_id, str) else cell_id
    digest = F.md5(F.concat(c, F.lit(salt)))
    hi = F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(digest, 17, 16), 16, 10).cast("decimal(20,0)")
    t = hi * F.lit(TWO64_LOW).cast("decimal(10,0)") + lo
    low10 = t % F.lit(TEN10).cast("decimal(11,0)")
    carry = F.floor((t - low10) / F.lit(TEN10).cast("decimal(11,0)")).cast("decimal(30,0)")
    high = hi * F.lit(TWO64_HIGH).cast("decimal(10,0)") + carry
    low_text = low10.cast("decimal(10,0)").cast("string")
    # Not wrapped in a test for null, which gives null anyway: Spark computes repeated parts
    # of an expression once, but not inside a branch.
    return F.when(
        high > 0,
        F.concat(high.cast("decimal(38,0)").cast("string"), F.lpad(low_text, 10, "0")),
    ).otherwise(low_text)
