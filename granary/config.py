"""Domain constants shared by the batch and streaming jobs.

Every value here is a default; the operators take them as parameters so a
deployment can change window width, timeouts or calibration without code edits.
"""

from __future__ import annotations

# Width of the tumbling analytics window, in seconds (epoch-aligned, half-open).
WINDOW_SECONDS = 300

# History kept by the consumer, in seconds (5 hours).
RETENTION_SECONDS = 5 * 3600

# Silence after which the bridge treats a device as offline, in seconds.
BRIDGE_PRESENCE_TIMEOUT_SECONDS = 150

# Staleness after which the API's sweep turns a device offline, in seconds.
API_PRESENCE_TIMEOUT_SECONDS = 60

# Lateness bound of the streaming summaries, in seconds.
STREAM_LATENESS_SECONDS = 30 * 60

# MQ-135 log-log calibration used by analytics: ppm = 10 ^ ((log10(rs / r0) - B) / A).
CO2_LOG_R0 = 1040.0
CO2_LOG_A = -0.42
CO2_LOG_B = 1.92

# Power-law calibration of the older bridge: ppm = K * (rs / r0) ^ E.
CO2_POWER_R0 = 5500.0
CO2_POWER_K = 116.6020682
CO2_POWER_E = -2.7690348537

# Limits used only when a reading's silo has no record at all.
DEFAULT_TEMP_LIMIT = 40.0
DEFAULT_HUM_LIMIT = 80.0

# Neutral means substituted for a missing or zero window mean when building features.
NEUTRAL_TEMPERATURE = 20.0
NEUTRAL_HUMIDITY = 50.0
NEUTRAL_CO2 = 400.0

# Spoilage-risk bands, highest first: (lower bound, label, colour, recommended action).
# The labels are stored values and must stay exactly as written.
RISK_BANDS = (
    (0.8, "CRÍTICO", "red", "Act now: increase aeration and check grain moisture"),
    (0.6, "ALTO", "orange", "Monitor continuously and consider aeration"),
    (0.4, "MODERADO", "yellow", "Watch closely and adjust ventilation if needed"),
    (0.0, "BAIXO", "green", "Conditions are safe"),
)

# The ten spoilage features, in the order the classifier expects them.
FEATURE_COLUMNS = (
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
)

# Random-forest settings of the spoilage classifier.
FOREST_TREES = 100
FOREST_MAX_DEPTH = 10
FOREST_MIN_LEAF = 2
FOREST_SEED = 42

# The fifteen window aggregates that are stored and sanitized.
SUMMARY_METRICS = (
    "avg_temperature",
    "avg_humidity",
    "avg_co2",
    "max_temperature",
    "min_temperature",
    "max_humidity",
    "min_humidity",
    "std_temperature",
    "std_humidity",
    "std_co2",
    "pct_over_temp",
    "pct_over_hum",
    "corr_temp_hum",
    "corr_temp_co2",
    "corr_hum_co2",
)

# Alert texts raised by the threshold rule, as the API writes them.
TEMPERATURE_ALERT_TEXT = "Temperatura média {v}°C acima do limite de {m}°C"
HUMIDITY_ALERT_TEXT = "Umidade média {v}% acima do limite de {m}%"
