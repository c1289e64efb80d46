"""Probability bands, threshold grids and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower edges of the ten probability bands of width 0.1.
PROBABILITY_BANDS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]

# Alert thresholds swept by the threshold report.
SWEEP_THRESHOLDS = [0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95]

# A feed alert is high risk above this probability (the value itself is not).
HIGH_RISK_THRESHOLD = 0.8

# A transaction is predicted fraud above this probability (0.5 itself is not).
DECISION_THRESHOLD = 0.5


def probability_band(col: Column | str, edges: list[float] = PROBABILITY_BANDS) -> Column:
    """The largest edge not above the value (1.0 falls in the last band); null stays null.

    A chain of comparisons against the edges as written, so a value that
    equals an edge lands in that band exactly, with no floor arithmetic.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for edge in sorted(edges, reverse=True):
        cond = c >= F.lit(edge)
        expr = F.when(cond, F.lit(edge)) if expr is None else expr.when(cond, F.lit(edge))
    return expr


def display_probability(col: Column | str, digits: int = 3) -> Column:
    """Text with exactly ``digits`` decimals, rounded half away from zero; null stays null.

    ``round`` on the decimal form of the double (half up), then a cast to a
    decimal of scale ``digits`` written as text, so 0.8 gives "0.800".
    """
    c = F.col(col) if isinstance(col, str) else col
    rounded = F.round(c.try_cast("decimal(38,18)"), digits).cast(f"decimal(38,{digits})")
    return rounded.cast("string")
