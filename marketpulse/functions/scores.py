"""Score rounding and confidence bands.

Scores are carried as exact decimals read from the reply's JSON text, so that
"half up" rounding and the band thresholds behave as on paper rather than on
binary floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpulse.schemas import SCORE

#: Confidence bands, as (exclusive lower bound, name), checked from the top.
BANDS = [(0.9, "very high confidence"), (0.7, "high confidence"), (0.5, "moderate confidence")]
LOW_BAND = "low confidence"


def confidence_band(score: Column) -> Column:
    """Band of a score: > 0.9 very high, > 0.7 high, > 0.5 moderate, else low."""
    expr = None
    for bound, name in BANDS:
        cond = score > F.lit(bound).cast("decimal(2,1)")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOW_BAND))


def round_score(score: Column) -> Column:
    """Round an exact decimal score half up to 4 places, as ``decimal(5,4)``."""
    return F.round(score, 4).cast(SCORE)


def ten_thousandths(score: Column) -> Column:
    """A ``decimal(5,4)`` score as a whole number of ten-thousandths."""
    return (score * 10000).cast("long")


def mean_score_half_up(sum_tt: Column, n: Column) -> Column:
    """Mean of ``n`` scores summing to ``sum_tt`` ten-thousandths, rounded half up to 4 places."""
    q = F.floor((sum_tt * 2 + n) / (n * 2))
    return (q.cast("decimal(20,0)") / 10000).cast(SCORE)


def band_of_mean(sum_tt: Column, n: Column) -> Column:
    """Band of the exact mean ``sum_tt / n`` (in ten-thousandths), without rounding first."""
    expr = None
    for bound, name in BANDS:
        cond = sum_tt > n * int(round(bound * 10000))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOW_BAND))
