"""Yeo-Johnson power transform as a column expression (Yeo and Johnson, 2000)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.text import col_of


def yeo_johnson(x: str | Column, lam: float | Column) -> Column:
    """psi(x, l): ((x+1)^l - 1)/l for x >= 0 (ln(x+1) at l = 0);
    -((1-x)^(2-l) - 1)/(2-l) for x < 0 (-ln(1-x) at l = 2). Null stays null."""
    x = col_of(x)
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    two = F.lit(2.0) - lam
    neg = F.when(F.abs(two) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, two) - 1) / two)
    return F.when(x >= 0, pos).when(x < 0, neg)
