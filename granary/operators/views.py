"""Read models of the catalog: the listings the API serves, for every row at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_NAME = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

# The listings restated in DuckDB SQL over the same tables, used to test them.
SUMMARY_VIEW_SQL = """
SELECT s.id, s.silo_id, si.name AS silo_name, s.device_id, s.period_start, s.period_end,
       s.avg_temperature, s.avg_humidity, s.avg_co2, s.environment_score, s.risk_probability, s.risk_category
FROM summaries s LEFT JOIN silos si ON si.id = s.silo_id
"""

DEVICE_VIEW_SQL = """
SELECT d.id, d.name, d.is_online, d.last_seen_at, d.created_at, d.silo_id, s.name AS silo_name
FROM devices d LEFT JOIN silos s ON s.id = d.silo_id
"""

SILO_VIEW_SQL = """
SELECT s.id, s.name, s.description, s.grain, s.in_use, s.max_temperature, s.min_temperature,
       s.max_humidity, s.min_humidity, s.max_air_quality, s.min_air_quality, s.company_id,
       c.name AS company_name
FROM silos s LEFT JOIN companies c ON c.id = s.company_id
"""


def _names(table: DataFrame, prefix: str) -> DataFrame:
    """(id, name) of a parent table under prefixed names, one row per id."""
    best = table.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by("name", F.struct("updated_at", "name")).alias("name"))
    return best.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))


def summary_view(summaries: DataFrame, silos: DataFrame) -> DataFrame:
    """Stored summaries with their silo's name (null for a null or unknown silo)."""
    return summaries.join(_names(silos, "silo"), "silo_id", "left").select(
        "id", "silo_id", "silo_name", "device_id", "period_start", "period_end", "avg_temperature",
        "avg_humidity", "avg_co2", "environment_score", "risk_probability", "risk_category")


def alert_view(alerts: DataFrame, silos: DataFrame) -> DataFrame:
    """Stored alerts with their silo as a nested {id, name}, null for a null or unknown silo."""
    joined = alerts.join(_names(silos, "silo").withColumn("_found", F.lit(True)), "silo_id", "left")
    silo = F.when(F.col("_found"), F.struct(F.col("silo_id").alias("id"), F.col("silo_name").alias("name")))
    return joined.select("id", "type", "level", "current_value", "email_sent", "message", "created_at",
                         "updated_at", silo.alias("silo"))


def device_view(devices: DataFrame, silos: DataFrame) -> DataFrame:
    """Devices with silo id and name, both null when unassigned."""
    return devices.join(_names(silos, "silo"), "silo_id", "left").select(
        "id", "name", "is_online", "last_seen_at", "created_at", "silo_id", "silo_name")


def silo_view(silos: DataFrame, companies: DataFrame) -> DataFrame:
    """Silos with their limits and the owning company's name."""
    return silos.join(_names(companies, "company"), "company_id", "left").select(
        "id", "name", "description", "grain", "in_use", "max_temperature", "min_temperature", "max_humidity",
        "min_humidity", "max_air_quality", "min_air_quality", "company_id", "company_name")


def user_view(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Users with their company as a nested {id, name}; no password or MFA secret column."""
    joined = users.join(_names(companies, "company").withColumn("_found", F.lit(True)), "company_id", "left")
    company = F.when(F.col("_found"), F.struct(F.col("company_id").alias("id"), F.col("company_name").alias("name")))
    return joined.select("id", "name", "email", "role", "mfa", "mfa_enabled_at", "created_at", "updated_at",
                         company.alias("company"))


def login_lookup(attempts: DataFrame, users: DataFrame, companies: DataFrame) -> DataFrame:
    """Each distinct address of ``attempts`` (``email``) with its user, company and next login step.

    Addresses match exactly, case and spaces included; of users that share one, the
    smallest id is taken. Passwords and MFA secrets are never read.
    """
    accounts = users.groupBy("email").agg(
        F.min_by(F.struct("id", "company_id", "mfa", "mfa_enabled_at"), "id").alias("_user"))
    step = F.when(F.col("_user.mfa") & F.col("_user.mfa_enabled_at").isNotNull(), "mfaRequired").otherwise("mfaSetupRequired")
    found = attempts.select("email").distinct().join(accounts, "email", "left").select(
        "email", F.col("_user").isNotNull().alias("found"), F.col("_user.id").alias("user_id"),
        F.col("_user.company_id").alias("company_id"), F.when(F.col("_user").isNotNull(), step).alias("next_step"))
    return found.join(_names(companies, "company"), "company_id", "left").select(
        "email", "found", "user_id", "company_id", "company_name", "next_step")


def _children(table: DataFrame, parent_key: str) -> DataFrame:
    return table.where(F.col(parent_key).isNotNull()).groupBy(parent_key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("id").cast("long").alias("id"), F.col("name")))).alias("_kids"))


def company_overview(companies: DataFrame, users: DataFrame, silos: DataFrame) -> DataFrame:
    """Companies with arrays of their users and silos as {id, name}, sorted by id, empty when none.

    Each child list is aggregated on its own and joined to companies, so users
    and silos never multiply each other.
    """
    empty = F.array().cast(T.ArrayType(ID_NAME))
    u = _children(users, "company_id").withColumnRenamed("_kids", "users").withColumnRenamed("company_id", "id")
    s = _children(silos, "company_id").withColumnRenamed("_kids", "silos").withColumnRenamed("company_id", "id")
    out = companies.join(u, "id", "left").join(s, "id", "left")
    return out.select("id", "name", "cnpj", "description", "address", "created_at", "updated_at",
                      F.coalesce("users", empty).alias("users"), F.coalesce("silos", empty).alias("silos"))
