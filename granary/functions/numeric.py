"""Numeric column functions: CO2 calibration curves, sanitising and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary import config


def _usable_resistance(rs: Column) -> Column:
    return rs.isNotNull() & ~F.isnan(rs) & (rs > 0)


def co2_log(rs: Column, r0: float | Column = config.CO2_LOG_R0) -> Column:
    """MQ-135 log-log curve: 10 ^ ((log10(rs / r0) - 1.92) / -0.42), rounded to 2 places.

    Null for a missing, NaN, zero or negative resistance.
    """
    ppm = F.pow(F.lit(10.0), (F.log10(rs / F.lit(r0)) - F.lit(config.CO2_LOG_B)) / F.lit(config.CO2_LOG_A))
    return F.when(_usable_resistance(rs), F.round(ppm, 2))


def co2_power(rs: Column, r0: float = config.CO2_POWER_R0) -> Column:
    """Power-law curve of the older bridge: 116.6020682 * (rs / r0) ^ -2.7690348537, rounded to 2 places.

    Null for a missing, NaN, zero or negative resistance.
    """
    ppm = F.lit(config.CO2_POWER_K) * F.pow(rs / F.lit(r0), F.lit(config.CO2_POWER_E))
    return F.when(_usable_resistance(rs), F.round(ppm, 2))


def finite(x: Column) -> Column:
    """Whether ``x`` is a number: neither null nor NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or(x: Column, default: float = 0.0) -> Column:
    """``x`` when it is a finite number, else ``default`` (null, NaN and infinities replaced)."""
    return F.when(finite(x), x).otherwise(F.lit(default))


def shortest_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, as JavaScript prints numbers.

    Whole numbers have no '.0' (30, not 30.0); magnitudes from 1e-6 up to
    1e21 are written out in plain decimal, beyond that with an exponent
    ('1e+21', '1e-7'). Built on Spark's shortest-digit double-to-string cast.
    """
    text = x.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, parts, 1)
    frac = F.regexp_replace(F.regexp_extract(text, parts, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(text, parts, 2), frac)
    e = F.regexp_extract(text, parts, 4).try_cast("int")
    n = F.length(digits)
    big = F.when(n <= e + 1, F.rpad(digits, e + 1, "0")).otherwise(
        F.concat(F.substring(digits, 1, e + 1), F.lit("."), F.substr(digits, e + 2)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    mantissa = F.when(F.length(frac) == 0, F.regexp_extract(text, parts, 2)).otherwise(
        F.concat(F.regexp_extract(text, parts, 2), F.lit("."), frac))
    exp_form = F.concat(mantissa, F.lit("e"), F.when(e >= 0, F.lit("+")).otherwise(F.lit("")), e.cast("string"))
    scientific = F.concat(sign, F.when(e >= 21, exp_form).when(e >= 0, big).when(e >= -6, small).otherwise(exp_form))
    plain = F.regexp_replace(text, r"\.0$", "")
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(x == 0, F.lit("0"))
        .when(text.contains("E"), scientific)
        .otherwise(plain)
    )
