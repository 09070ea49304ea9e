"""Lenient parsing of string ids to integers. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

_ID_TYPES = {32: "int", 64: "bigint"}

_PLAIN_DIGITS = r"\A[0-9]{1,9}\z"
_PADDING = r"[\x00-\x20\x7F]*+"
_NUMBER = (
    rf"\A{_PADDING}(?<sign>[+-]?+)(?=[0-9.])(?<whole>[0-9]*+)(?:\.[0-9]*+)?{_PADDING}\z"
)


def id_type(bits: int) -> str:
    """Return the Spark type for an id width; raise ``ValueError`` unless ``bits`` is 32 or 64."""
    if bits not in _ID_TYPES:
        raise ValueError(f"ids are 32 or 64 bits wide, not {bits}")
    return _ID_TYPES[bits]


def is_number(text: Column) -> Column:
    """Check whether the text is a well-formed numeric id, regardless of magnitude."""
    return text.rlike(_NUMBER)


def parse_id(text: Column, bits: int = 32) -> Column:
    """Parse an id as a signed integer of ``bits`` bits.

    Surrounding ASCII spaces and control characters are ignored and fractions are truncated, so
    ``' +012'`` and ``'12.7'`` return 12 and ``'.5'`` returns 0. Exponents, separators, non-ASCII
    digits and out-of-range values return null.

    A failing ``try_cast`` throws and catches an exception, which is much slower than a regex match.
    The text is therefore validated first, with a fast path for the common case of plain digits.
    """
    target_type = id_type(bits)
    integer_part = regexp_replace(text, _NUMBER, "${sign}0${whole}")
    return when(text.rlike(_PLAIN_DIGITS), text.cast(target_type)).when(
        is_number(text), integer_part.try_cast(target_type)
    )
