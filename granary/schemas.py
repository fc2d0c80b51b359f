"""Declared schemas of every stored table. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampType()
_str = T.StringType()
_long = T.LongType()
_dbl = T.DoubleType()
_bool = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENVELOPE_LOG = _struct(
    ("topic", _str),
    ("partition", T.IntegerType()),
    ("offset", _long),
    ("timestamp", _ts),
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
)

DEVICE_MESSAGES = _struct(
    ("topic", _str),
    ("payload", T.BinaryType()),
    ("received_at", _ts),
    ("seq", _long),
)

COMPANIES = _struct(
    ("id", _long),
    ("name", _str),
    ("cnpj", _str),
    ("description", _str),
    ("address", _str),
    ("created_at", _ts),
    ("updated_at", _ts),
)

USERS = _struct(
    ("id", _long),
    ("company_id", _long),
    ("name", _str),
    ("email", _str),
    ("password", _str),
    ("role", _str),
    ("mfa", _bool),
    ("mfa_secret", _str),
    ("mfa_enabled_at", _ts),
    ("created_at", _ts),
    ("updated_at", _ts),
)

SILOS = _struct(
    ("id", _long),
    ("company_id", _long),
    ("name", _str),
    ("description", _str),
    ("grain", _str),
    ("in_use", _bool),
    ("max_temperature", _dbl),
    ("min_temperature", _dbl),
    ("max_humidity", _dbl),
    ("min_humidity", _dbl),
    ("max_air_quality", _dbl),
    ("min_air_quality", _dbl),
    ("created_at", _ts),
    ("updated_at", _ts),
)

DEVICES = _struct(
    ("id", _str),
    ("silo_id", _long),
    ("name", _str),
    ("is_online", _bool),
    ("last_seen_at", _ts),
    ("created_at", _ts),
    ("updated_at", _ts),
)

ALERTS = _struct(
    ("id", _long),
    ("silo_id", _long),
    ("type", _str),
    ("level", _str),
    ("current_value", _dbl),
    ("email_sent", _bool),
    ("message", _str),
    ("created_at", _ts),
    ("updated_at", _ts),
)

SUMMARIES = _struct(
    ("id", _long),
    ("silo_id", _long),
    ("device_id", _str),
    ("period_start", _ts),
    ("period_end", _ts),
    ("n_readings", _long),
    ("avg_temperature", _dbl),
    ("avg_humidity", _dbl),
    ("avg_co2", _dbl),
    ("max_temperature", _dbl),
    ("min_temperature", _dbl),
    ("max_humidity", _dbl),
    ("min_humidity", _dbl),
    ("std_temperature", _dbl),
    ("std_humidity", _dbl),
    ("std_co2", _dbl),
    ("pct_over_temp", _dbl),
    ("pct_over_hum", _dbl),
    ("corr_temp_hum", _dbl),
    ("corr_temp_co2", _dbl),
    ("corr_hum_co2", _dbl),
    ("environment_score", _dbl),
    ("risk_probability", _dbl),
    ("risk_category", _str),
    ("created_at", _ts),
)

COMMANDS = _struct(
    ("command_id", _long),
    ("device_id", _str),
    ("command", _str),
    ("issued_at", _ts),
)

API_REQUESTS = _struct(
    ("request_id", _long),
    ("entity", _str),
    ("action", _str),
    ("target_id", _str),
    ("body", _str),
    ("received_at", _ts),
)

LABELLED_FEATURES = _struct(
    ("sample_id", _long),
    *((name, _dbl) for name in (
        "avg_temperature",
        "avg_humidity",
        "avg_co2_ppm",
        "temp_humidity_interaction",
        "temp_variability",
        "humid_variability",
        "co2_trend",
        "consecutive_high_humidity_periods",
        "temp_elevation_from_safe",
        "critical_zone_duration",
    )),
    ("label", _dbl),
)

TABLES: dict[str, T.StructType] = {
    "envelope_log": ENVELOPE_LOG,
    "device_messages": DEVICE_MESSAGES,
    "companies": COMPANIES,
    "users": USERS,
    "silos": SILOS,
    "devices": DEVICES,
    "alerts": ALERTS,
    "summaries": SUMMARIES,
    "commands": COMMANDS,
    "api_requests": API_REQUESTS,
    "labelled_features": LABELLED_FEATURES,
}
