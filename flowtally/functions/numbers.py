"""Column expressions that bring the spellings of a phone number together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"
# The country code or the trunk zero in front of a number.
DIALLING_PREFIX = r"\A(\+86|0)"
# A subscriber's number: eleven digits, the first of them 1.
SUBSCRIBER_NUMBER = r"\A1[0-9]{10}\z"


def ascii_digits(text: str | Column) -> Column:
    """``text`` with full-width digits written as ASCII digits."""
    return F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def is_subscriber_number(number: str | Column) -> Column:
    """Whether ``number`` has the form of a subscriber's number."""
    return (F.col(number) if isinstance(number, str) else number).rlike(SUBSCRIBER_NUMBER)


def subscriber_number(phone: str | Column) -> Column:
    """The subscriber's number that ``phone`` spells, or ``phone`` as written if it spells none.

    Full-width digits, spaces at both ends and one leading ``+86`` or ``0`` make no
    difference."""
    bare = F.regexp_replace(F.trim(ascii_digits(phone)), DIALLING_PREFIX, "")
    return F.when(is_subscriber_number(bare), bare).otherwise(F.col(phone) if isinstance(phone, str) else phone)
