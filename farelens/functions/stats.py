"""Aggregate expressions that never raise: guarded correlation and percentage shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over complete pairs; NULL when a deviation is 0 or there are no pairs.

    Population covariance over the product of population deviations. Spark's own ``corr``
    raises under ANSI mode on a constant column; ``try_divide`` turns that case into NULL.
    """
    xc, yc = _col(x), _col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xp = F.when(both, xc.cast("double"))
    yp = F.when(both, yc.cast("double"))
    return F.try_divide(F.covar_pop(xp, yp), F.stddev_pop(xp) * F.stddev_pop(yp))


def flag_share(flag: Column | str) -> Column:
    """100 × rows with a true flag / all rows; NULL for no rows. NULL flags count below only."""
    return F.try_divide(F.count_if(_col(flag)).cast("double") * 100.0, F.count(F.lit(1)).cast("double"))


def sample_stddev(c: Column | str) -> Column:
    """Sample standard deviation; NULL for fewer than two values (never NaN)."""
    col = _col(c).cast("double")
    return F.when(F.count(col) >= 2, F.stddev_samp(col))
