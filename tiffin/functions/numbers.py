"""Reading whole numbers out of loosely typed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole JSON number (or a string holding one): minus, digits, a fraction of zeros.
# Anything else (prefixes, spaces, words) is rejected.  \z ends the text itself,
# where $ would allow a line break after it.
_JSON_WHOLE = r"^-?[0-9]+(\.0+)?\z"
_JSON_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def json_whole_number(text: Column, to: str = "bigint") -> Column:
    """Whole value of a JSON number or numeric string, else null.

    ``7``, ``"7"`` and ``8.0`` give 7 and 8; ``8.5``, ``"用户ID_44"``, null and
    values that overflow ``to`` (``bigint`` or ``int``) give null.
    """
    dec = text.try_cast("decimal(38,18)")
    # The decimal is rounded; a fraction that it lost still shows in the double.
    exact = (dec == F.floor(dec)) & (dec.cast("double") == text.try_cast("double"))
    return (F.when(text.rlike(_JSON_WHOLE), F.substring_index(text, ".", 1).try_cast(to))
            .when(text.rlike(_JSON_EXPONENT) & exact, dec.try_cast(to)))


def trimmed_integer(text: Column, to: str = "bigint") -> Column:
    """Integer from text after removing leading and trailing spaces, else null."""
    t = F.trim(text)
    return F.when(t.rlike(_DECIMAL_INTEGER), t.try_cast(to))


def decimal_integer(text: Column, to: str = "bigint") -> Column:
    """Integer from text that is exactly a decimal whole number, else null."""
    return F.when(text.rlike(_DECIMAL_INTEGER), text.try_cast(to))
