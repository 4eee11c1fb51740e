"""Numeric expressions: decimal rounding, guarded division, exact percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: str | Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals as ``decimal(precision, scale)``.

    A double goes through its shortest decimal text (``0.15`` stays 0.15, not
    0.1499...), then rounds HALF_UP, which is half away from zero for decimals.
    Values that do not fit become NULL (``try_cast``), never an error.
    """
    wide = _c(col).try_cast(f"decimal(38,{max(scale + 4, 10)})")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (no ANSI divide-by-zero error)."""
    return F.try_divide(_c(num), _c(den))


def exact_percentile(col: str | Column, q: float) -> Column:
    """Continuous percentile with linear interpolation between order statistics.

    10, 20, 30, 40 at 0.9 gives 37.  Holds each group's values in memory, which
    suits hourly groups; use :func:`approx_percentile` for long ranges.
    """
    return F.percentile(_c(col).cast("double"), F.lit(q))


def approx_percentile(col: str | Column, q: float, accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantile: rank error at most ``1 / accuracy`` of the group size."""
    return F.percentile_approx(_c(col).cast("double"), F.lit(q), F.lit(accuracy))


def nudge(col: str | Column, digits: int = 6) -> Column:
    """Round a double for cross-engine comparison (``round(x + 1e-9, digits)``)."""
    return F.round(_c(col) + F.lit(1e-9), digits)
