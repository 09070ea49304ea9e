"""Key filter predicates and fixed-width hash keys."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from spokelake.functions.clock import epoch_day
from spokelake.schema import TRIP_SCHEMA

Key = date | int | str


def is_in_keys(column: str, keys: Iterable[Key]) -> Column:
    """Check whether a column's value is in ``keys``, which must all have the same type.

    Dates are compared as epoch days. Date literals would go through Java's legacy calendar, which
    rejects or shifts some of the early dates produced by faulty clocks.
    """
    keys = list(keys)
    if not keys:
        return lit(False)
    if isinstance(keys[0], date):
        epoch_days = ", ".join(str(epoch_day(day)) for day in keys)
        return F.expr(f"unix_date(`{column}`) IN ({epoch_days})")
    return col(column).isin(keys)


def fingerprint(*columns: Column | str) -> Column:
    """Return a null-safe 64-bit hash of the columns.

    ``xxhash64`` alone skips nulls, which would make ``(null, 7)`` and ``(7, null)`` collide.
    """
    return xxhash64(*[expr for column in columns for expr in (isnull(column), column)])


def trip_digest() -> dict[str, Column]:
    """Return two named 64-bit hashes of the ten trip columns that together form a row digest.

    Columns are cast to their published types, so sources with narrower integers hash identically.
    """
    columns = [col(field.name).cast(field.dataType) for field in TRIP_SCHEMA]
    return {
        name: fingerprint(lit(name), *columns) for name in ("digest_high", "digest_low")
    }
