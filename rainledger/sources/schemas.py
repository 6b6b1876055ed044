"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

# The eight columns of a daily report, in CSV column order.
OBSERVATION_FIELDS = {
    "station": "string",
    "date": "int",
    "element": "string",
    "value": "int",
    "mflag": "string",
    "qflag": "string",
    "sflag": "string",
    "obstime": "string",
}
OBSERVATION_KEY = ["station", "date", "element"]
OBSERVATION_VALUE_COLUMNS = [
    name for name in OBSERVATION_FIELDS if name not in OBSERVATION_KEY
]

OBSERVATIONS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in OBSERVATION_FIELDS.items()
)
TEXT_LINES_SCHEMA = "line_id bigint, line string"
STATIONS_SCHEMA = "line_id bigint, station string, latitude double, longitude double"
TRAINING_SCHEMA = (
    "avg_prcp double, station string, yy int, latitude double, longitude double"
)
MODEL_FIELDS = (
    "span double, w_year double, w_latitude double, w_longitude double, intercept double, "
    "min_prcp double, max_prcp double, min_year double, max_year double, "
    "min_latitude double, max_latitude double, min_longitude double, max_longitude double"
)
MODELS_SCHEMA = f"model_id bigint, {MODEL_FIELDS}"

# A report with the metadata of its latest change. Deleted keys are retained as tombstones.
LATEST_CHANGES_SCHEMA = f"{OBSERVATIONS_SCHEMA}, update_id bigint, issued_at timestamp, deleted boolean, yy int"
VERSIONS_SCHEMA = (
    f"{OBSERVATIONS_SCHEMA}, version int, update_id bigint, valid_from timestamp, valid_to timestamp, "
    "deleted boolean, yy int"
)
POSITIONS_SCHEMA = "station string, latitude double, longitude double"
DAY_SUMS_SCHEMA = (
    "station string, yy int, base bigint, n_values array<bigint>, total array<bigint>"
)
MEANS_SCHEMA = "station string, yy int, n_values bigint, avg_prcp double"
HISTORY_SCHEMA = "country string, yy int, n_stations bigint, avg_prcp double"
LATENESS_SCHEMA = (
    "issue_day date, code string, n_changes bigint, n_deletes bigint, n_late bigint, "
    "max_lag_days int"
)
RECORD_HIGHS_SCHEMA = "station string, record_prcp int, record_day date"
ALERTS_SCHEMA = "update_id bigint, station string, date int, value int, record_prcp int, record_day date"
STREAKS_SCHEMA = "station string, last_day date, streak_days int, longest_streak int"

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "observation_lines": "line_id bigint, file_name string, line string",
    "observation_updates": (
        f"update_id bigint, issued_at timestamp, change_type string, {OBSERVATIONS_SCHEMA}"
    ),
    "station_lines": TEXT_LINES_SCHEMA,
    "station_supplement_lines": TEXT_LINES_SCHEMA,
    "country_lines": TEXT_LINES_SCHEMA,
    "saved_models": MODELS_SCHEMA,
    "forecast_requests": (
        "request_id bigint, requested_at timestamp, model_id bigint, yy int, "
        "latitude double, longitude double"
    ),
}
