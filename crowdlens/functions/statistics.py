"""Distribution functions that Spark SQL lacks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper tail probability of the chi-square distribution, or 0 if it is below ``MIN_P_VALUE``.

    The lower tail is computed from the power series of the regularised incomplete gamma function. Statistics
    beyond the Laurent-Massart bound for a tail of exp(-25) return 0 without evaluating the series.
    """
    shape, x = dof / 2, statistic / 2
    log_gamma = F.aggregate(
        F.sequence(dof, F.lit(1), F.lit(-2)),
        F.when(dof % 2 == 1, math.log(math.pi) / 2).otherwise(0.0),
        lambda acc, k: acc + F.log(k / 2),
    )
    n_terms = F.ceil(2 * x).cast("int") + 60
    series = F.aggregate(
        F.sequence(n_terms, F.lit(1)),
        F.lit(1.0),
        lambda acc, n: 1 + acc * x / (shape + n),
    )
    p_value = 1 - F.exp(shape * F.log(x) - x - log_gamma) * series
    return (
        F.when((dof == 0) | (statistic <= 0), 1.0)
        .when(statistic > dof + 10 * F.sqrt(dof) + 50, 0.0)
        .when(p_value < MIN_P_VALUE, 0.0)
        .otherwise(p_value)
    )
