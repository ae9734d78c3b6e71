"""IPv4 text to its unsigned 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal part 0-255 without sign, space or leading zero.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ipv4_to_long(col: Column) -> Column:
    """The address as a bigint, or null unless the text is exact dotted IPv4."""
    parts = F.split(col, r"\.")
    number = (
        F.shiftleft(F.get(parts, 0).cast("bigint"), 24)
        + F.shiftleft(F.get(parts, 1).cast("bigint"), 16)
        + F.shiftleft(F.get(parts, 2).cast("bigint"), 8)
        + F.get(parts, 3).cast("bigint")
    )
    return F.when(col.rlike(IPV4_PATTERN), number)
