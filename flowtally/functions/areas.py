"""Column expressions for routing a phone number to its service area.

The area partitioner takes the first three characters of the routing key's
string form and looks them up in a fixed map; any other prefix goes to the
default area. Matching is exact text: no trimming, no country-code handling,
no digit-width folding.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed routing map of the area partitioner: phone prefix -> area number.
AREA_BY_PREFIX: Mapping[str, int] = {"136": 0, "137": 1, "138": 2, "139": 3}
# Area of every prefix that is not in the map.
DEFAULT_AREA = 4
# Number of areas, and so of partitions when records are routed by area.
N_AREAS = 5
# Characters (Unicode code points) of the key that select the area.
PREFIX_LENGTH = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_prefix(key: str | Column, length: int = PREFIX_LENGTH) -> Column:
    """The first ``length`` code points of the key's string form."""
    return F.substring(_col(key).cast("string"), 1, length)


def is_short_key(key: str | Column, length: int = PREFIX_LENGTH) -> Column:
    """True when the key is null or has fewer than ``length`` characters."""
    k = _col(key).cast("string")
    return k.isNull() | (F.char_length(k) < length)


def area_of_prefix(
    prefix: str | Column,
    mapping: Mapping[str, int] = AREA_BY_PREFIX,
    default: int = DEFAULT_AREA,
) -> Column:
    """Exact lookup of ``prefix`` in ``mapping``; ``default`` for a miss.

    Built as a CASE chain, which stays in generated code and needs no join.
    """
    p = _col(prefix)
    expr = None
    for text, area in mapping.items():
        expr = (F.when if expr is None else expr.when)(p == F.lit(text), F.lit(area))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")


def area_of_key(
    key: str | Column,
    mapping: Mapping[str, int] = AREA_BY_PREFIX,
    default: int = DEFAULT_AREA,
    length: int = PREFIX_LENGTH,
) -> Column:
    """Area of a routing key by its prefix (no guard for short keys)."""
    return area_of_prefix(key_prefix(key, length), mapping, default)
