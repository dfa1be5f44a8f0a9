"""P-values and normal quantiles as Spark columns.

PySpark has no ``erf`` or incomplete gamma/beta functions, but Spark ships the
Apache Commons Math special functions; ``try_reflect`` calls them per row on the
executors and yields null for null input. Apply these to result rows (a few per
test), not inside aggregates. Normal quantiles, which whole tables need, are plain
arithmetic.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_SQRT2 = math.sqrt(2.0)


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return F.lit(0.5) * _call(_ERF, "erfc", z / F.lit(_SQRT2))


def normal_two_sided(z: Column) -> Column:
    return _call(_ERF, "erfc", F.abs(z) / F.lit(_SQRT2))


# Coefficients of the rational approximations in Wichura's algorithm AS 241 (1988), highest
# power first: numerator and denominator for the middle, the tails and the far tails.
_MIDDLE = ((2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4, 4.5921953931549871457e+4,
            1.3731693765509461125e+4, 1.9715909503065514427e+3, 1.3314166789178437745e+2, 3.3871328727963666080e+0),
           (5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4, 2.1213794301586595867e+4,
            5.3941960214247511077e+3, 6.8718700749205790830e+2, 4.2313330701600911252e+1, 1.0))
_TAIL = ((7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1, 1.27045825245236838258e+0,
          3.64784832476320460504e+0, 5.76949722146069140550e+0, 4.63033784615654529590e+0, 1.42343711074968357734e+0),
         (1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2, 1.48103976427480074590e-1,
          6.89767334985100004550e-1, 1.67638483018380384940e+0, 2.05319162663775882187e+0, 1.0))
_FAR_TAIL = ((2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3, 2.65321895265761230930e-2,
              2.96560571828504891230e-1, 1.78482653991729133580e+0, 5.46378491116411436990e+0, 6.65790464350110377720e+0),
             (2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5, 7.86869131145613259100e-4,
              1.48753612908506148525e-2, 1.36929880922735805310e-1, 5.99832206555887937690e-1, 1.0))


def _ratio(coefficients: tuple[tuple[float, ...], tuple[float, ...]], x: Column) -> Column:
    above, below = (reduce(lambda total, c: total * x + F.lit(c), rest, F.lit(first)) for first, *rest in coefficients)
    return above / below


def inverse_normal(q: Column) -> Column:
    """Standard normal quantile of probability q in (0, 1); null elsewhere."""
    off = q - F.lit(0.5)
    depth = F.sqrt(-F.ln(F.least(q, F.lit(1.0) - q)))
    tail = F.when(depth <= 5.0, _ratio(_TAIL, depth - F.lit(1.6))).otherwise(_ratio(_FAR_TAIL, depth - F.lit(5.0)))
    inside = F.when(F.abs(off) <= 0.425, off * _ratio(_MIDDLE, F.lit(0.180625) - off * off)).otherwise(F.signum(off) * tail)
    return F.when((q > 0) & (q < 1), inside)


def chi2_upper_tail(x: Column, df: Column) -> Column:
    return F.when(x <= 0, F.lit(1.0)).otherwise(
        _call(_GAMMA, "regularizedGammaQ", df / F.lit(2.0), x / F.lit(2.0)))


def t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p of Student's t with df degrees of freedom."""
    x = F.try_divide(df, df + t * t)
    return _call(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    x = F.try_divide(d2, d2 + d1 * f)
    return _call(_BETA, "regularizedBeta", x, d2 / F.lit(2.0), d1 / F.lit(2.0))


def stars(p: Column) -> Column:
    """Significance stars: *** below 0.001, ** below 0.01, * below 0.05, else ns."""
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("ns"))
