"""Stored window summaries rolled up to hours and days per silo."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.numeric import finite, finite_or

PERIODS = {"hour": 3600, "day": 86400}
KEY = ["silo_id", "period", "started_at"]
#: Measures with the columns of their mean, deviation, least and greatest value in a summary.
MEASURES = {
    "temperature": ("avg_temperature", "std_temperature", "min_temperature", "max_temperature"),
    "humidity": ("avg_humidity", "std_humidity", "min_humidity", "max_humidity"),
    "co2": ("avg_co2", "std_co2", None, None),
}


def summary_rollup(summaries: DataFrame) -> DataFrame:
    """Statistics per silo and UTC hour or day, as if taken over all readings behind the summaries.

    Partial summaries of one window hold different readings, so each of them counts with
    its number of readings. A mean of 0 stands for a missing one and is left out. Deviations
    are taken from the mean of the whole period, found first: a shorter way through sums
    of squares would lose small deviations of large values.
    """
    starts = F.array(*[
        F.struct(F.lit(name).alias("period"), F.timestamp_seconds(F.floor(F.unix_seconds("period_start") / width) * width).alias("started_at"))
        for name, width in PERIODS.items()])
    rows = summaries.where("silo_id IS NOT NULL AND n_readings >= 1").select("*", F.inline(starts))
    counted = {m: finite(F.col(mean)) & (F.col(mean) != 0) for m, (mean, *_) in MEASURES.items()}
    n = F.col("n_readings")

    def total(measure: str, value) -> F.Column:
        return F.sum(F.when(counted[measure], value))

    means = rows.groupBy(*KEY).agg(*[
        column for m, (mean, *_) in MEASURES.items() for column in (
            total(m, n).alias(f"n_{m}"), F.try_divide(total(m, n * F.col(mean)), total(m, n)).alias(f"mean_{m}"))])
    columns = [F.count_distinct("device_id").alias("devices"), F.sum(n).alias("n_readings")]
    for m, (mean, deviation, least, greatest) in MEASURES.items():
        spread = (n - 1) * F.pow(finite_or(F.col(deviation)), 2) + n * F.pow(F.col(mean) - F.col(f"mean_{m}"), 2)
        size = F.first(f"n_{m}")
        columns += [
            F.first(f"mean_{m}").alias(f"avg_{m}"),
            F.when(size > 1, F.sqrt(F.try_divide(total(m, spread), size - 1))).when(size == 1, 0.0).alias(f"std_{m}")]
        if least:
            columns += [F.min(F.when(counted[m] & finite(F.col(least)), F.col(least))).alias(f"min_{m}"),
                        F.max(F.when(counted[m] & finite(F.col(greatest)), F.col(greatest))).alias(f"max_{m}")]
    risk = F.max(F.when(finite(F.col("risk_probability")), F.col("risk_probability"))).alias("worst_risk")
    return rows.join(means, KEY).groupBy(*KEY).agg(*columns, risk)
