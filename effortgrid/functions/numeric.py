"""Exact decimal handling of double-valued coordinates and dates.

Effort tables hold doubles that were typed or computed with float noise.  To
get stable keys, every double is first read as its 15-significant-digit
decimal (the way a relational database casts a double to ``numeric``) and only
then rounded or floored.  Rounding is half away from zero.  All helpers are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"
COORD = "decimal(5,2)"
DATE3 = "decimal(7,3)"

# Largest magnitude accepted when a coordinate is turned into an integer cell index.
_INDEX_LIMIT = 1.0e6


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal15(c) -> Column:
    """The double as its 15-significant-digit decimal; NULL for NULL, NaN or infinity."""
    # format_string renders NULL as the text 'null', which try_cast turns back into NULL.
    return F.format_string("%.14e", col_of(c)).try_cast(EXACT)


# Distance from a rounding boundary, in units of the last kept place, below which
# the exact decimal path decides; elsewhere double arithmetic gives the same answer.
_GUARD = 1e-6
# Scaled magnitudes (value * 10**places) below this use the double fast path: there
# both the double's distance from its 15-digit decimal and the rounding error of
# the scaling stay far below the guard.
_FAST_LIMIT = 1.0e7
# Magnitudes beyond this have no cell index.
_INDEX_LIMIT_EXACT = 1.0e9


def round_index(c, places: int) -> Column:
    """round(value, places) * 10**places as a long, half away from zero on the 15-digit decimal.

    Values not within ``_GUARD`` of a half step are rounded in double
    arithmetic, which cannot differ from the exact rule there; the rest take
    the exact decimal path.  NULL, NaN and infinity give NULL.
    """
    c = col_of(c)
    y = c * F.lit(float(10**places))
    fl = F.floor(y)
    frac = y - fl
    fast = ~F.isnan(c) & (F.abs(y) < _FAST_LIMIT) & (F.abs(frac - 0.5) > _GUARD)
    exact = (F.round(decimal15(c), places) * F.lit(10**places)).cast("long")
    return F.when(fast, F.when(frac > 0.5, fl + 1).otherwise(fl)).otherwise(
        F.when(F.abs(c) < _INDEX_LIMIT_EXACT, exact)
    )


def round_places(c, places: int, out_type: str | None = None) -> Column:
    """Round a double to ``places`` decimals, half away from zero, via its 15-digit decimal."""
    return index_to_decimal(round_index(c, places), places, out_type or f"decimal(38,{places})")


def round_coord(c) -> Column:
    """Coordinate rounded to 2 places as decimal(5,2)."""
    return round_places(c, 2, COORD)


def round_date(c) -> Column:
    """Decimal year rounded to 3 places as decimal(7,3)."""
    return round_places(c, 3, DATE3)


def places_of(step: float) -> int:
    """Number of decimals of a grid step that is a power of ten (1, 0.1, 0.01, ...)."""
    for places in range(0, 7):
        if abs(step * 10**places - round(step * 10**places)) < 1e-9 and round(step * 10**places) == 1:
            return places
    raise ValueError(f"grid step must be a power of ten no finer than 1e-6, got {step}")


def cell_index(c, places: int = 2) -> Column:
    """Integer index of a rounded coordinate: round(value, places) * 10**places, NULL if absent."""
    return round_index(c, places)


def on_grid_index(c, places: int = 2) -> Column:
    """Integer index of a coordinate that lies exactly on the grid, else NULL.

    A double is on the grid when it equals the double nearest to ``k / 10**places``;
    integer division by a power of ten is correctly rounded, so the test is exact.
    """
    c = col_of(c)
    k = F.when(F.abs(c) < _INDEX_LIMIT, F.round(c * F.lit(float(10**places))).cast("long"))
    return F.when(k / F.lit(float(10**places)) == c, k)


def coord_type(places: int) -> str:
    """Decimal type of coordinates below 1000 with ``places`` decimals."""
    return f"decimal({3 + places},{places})"


def index_to_decimal(idx, places: int = 2, out_type: str | None = None) -> Column:
    """Turn an integer cell index back into its exact decimal coordinate; NULL where it does not fit the type."""
    return (col_of(idx).cast("decimal(20,0)") / F.lit(10**places)).try_cast(out_type or coord_type(places))


def index_to_double(idx, places: int = 2) -> Column:
    """The double nearest to ``idx / 10**places`` (division is correctly rounded)."""
    return col_of(idx).cast("double") / F.lit(float(10**places))


def floor_index(c, places: int = 2) -> Column:
    """floor(value * 10**places) on the 15-digit decimal, as a long (fast path away from integers)."""
    c = col_of(c)
    y = c * F.lit(float(10**places))
    fl = F.floor(y)
    frac = y - fl
    fast = ~F.isnan(c) & (F.abs(y) < _FAST_LIMIT) & (frac > _GUARD) & (frac < 1 - _GUARD)
    exact = F.floor(decimal15(c) * F.lit(10**places)).cast("long")
    return F.when(fast, fl).otherwise(F.when(F.abs(c) < _INDEX_LIMIT_EXACT, exact))


def floor_cell(c, places: int = 2, out_type: str | None = None) -> Column:
    """Lower-left cell corner: floor(value * 10**places) / 10**places on the 15-digit decimal."""
    return index_to_decimal(floor_index(c, places), places, out_type)


def cell_centre(c, places: int = 2) -> Column:
    """Centre of the cell whose lower-left corner is ``c``: 15-digit decimal plus half a step, as double.

    A corner that is exactly the double nearest ``index / 10**places`` has that
    decimal as its 15-digit form, so it takes the fast path
    ``(10 * index + 5) / 10**(places + 1)``: a correctly rounded division, equal
    to the exact decimal's nearest double.
    """
    c = col_of(c)
    k = on_grid_index(c, places)
    fast = (k * 10 + 5).cast("double") / F.lit(float(10 ** (places + 1)))
    half = F.lit(5).cast("decimal(1,0)") / F.lit(10 ** (places + 1))
    return F.when(k.isNotNull(), fast).otherwise((decimal15(c) + half).cast("double"))


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def sum_skip_missing(c) -> Column:
    """Sum that skips NULL and NaN and gives 0 when nothing is left."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))
