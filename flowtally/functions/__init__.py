"""Built-in Spark column expressions for traffic lines, records and areas."""

from flowtally.functions.areas import (
    AREA_BY_PREFIX,
    DEFAULT_AREA,
    N_AREAS,
    PREFIX_LENGTH,
    area_of_key,
    area_of_prefix,
    is_short_key,
    key_prefix,
)
from flowtally.functions.fields import (
    BAD_DOWN_FLOW,
    BAD_UP_FLOW,
    REASONS,
    TAB,
    TOO_FEW_FIELDS,
    fail_when,
    reject_reason,
    split_tokens,
    strict_long,
    token,
)
from flowtally.functions.text import RECORD_LINE_FIELDS, record_line, total

__all__ = [
    "AREA_BY_PREFIX",
    "BAD_DOWN_FLOW",
    "BAD_UP_FLOW",
    "DEFAULT_AREA",
    "N_AREAS",
    "PREFIX_LENGTH",
    "REASONS",
    "RECORD_LINE_FIELDS",
    "TAB",
    "TOO_FEW_FIELDS",
    "area_of_key",
    "area_of_prefix",
    "fail_when",
    "is_short_key",
    "key_prefix",
    "record_line",
    "reject_reason",
    "split_tokens",
    "strict_long",
    "token",
    "total",
]
