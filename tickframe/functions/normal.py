"""The standard normal distribution as column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, log, signum, sqrt, when

from tickframe.functions.numeric import polynomial

# Rational approximations. Each row is a (numerator, denominator) coefficient pair, in ascending
# order of degree.

# Quantiles for probabilities within 0.425 of 0.5 (Wichura 1988, algorithm AS 241).
_CENTRAL_QUANTILE_COEFFS = (
    (3.3871328727963666080e0, 1.0),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (2.5090809287301226727e3, 5.2264952788528545610e3),
)
# Tail quantiles, from the same algorithm.
_TAIL_QUANTILE_COEFFS = (
    (1.42343711074968357734e0, 1.0),
    (4.63033784615654529590e0, 2.05319162663775882187e0),
    (5.76949722146069140550e0, 1.67638483018380384940e0),
    (3.64784832476320460504e0, 6.89767334985100004550e-1),
    (1.27045825245236838258e0, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
# The upper tail area divided by exp(-z^2 / 2) (Hart et al. 1968).
_TAIL_AREA_COEFFS = (
    (220.206867912376, 440.413735824752),
    (221.213596169931, 793.826512519948),
    (112.079291497871, 637.333633378831),
    (33.912866078383, 296.564248779674),
    (6.37396220353165, 86.7807322029461),
    (0.700383064443688, 16.064177579207),
    (0.0352624965998911, 1.75566716318264),
    (0.0, 0.0883883476483184),
)


def normal_quantile(probability: Column) -> Column:
    """Compute the inverse CDF, to double precision for tail probabilities of at least 1e-11."""
    offset = probability - 0.5
    central = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_QUANTILE_COEFFS
    )
    r = sqrt(-log(least(probability, 1 - probability)))
    tail = signum(offset) * _evaluate_rational(r - 1.6, _TAIL_QUANTILE_COEFFS)
    return when(F.abs(offset) <= 0.425, central).otherwise(tail)


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    tail_area = exp(-z * z / 2) * _evaluate_rational(F.abs(z), _TAIL_AREA_COEFFS)
    return when(z >= 0, tail_area).otherwise(1 - tail_area)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = zip(*coefficients)
    return polynomial(x, numerator) / polynomial(x, denominator)
