"""Expected results as SQL (DuckDB dialect) for the jobs whose results SQL can state exactly.

Each constant computes one job's result over the data folder's tables registered as views under
their own names. The test suite runs them with DuckDB and compares with the Spark jobs. Shared steps
are written once as common table expressions and composed into the queries.
"""

from __future__ import annotations

# Raw text with surrounding spaces and tabs removed.
_TRIMMED = "trim({col}, ' ' || chr(9))"

# Valid wall-clock start time, or NULL (strict layout, real date, hour 00-23, minute/second 00-59).
PARSED_TIME = """CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?')
          AND substr(t, 12, 2) <= '23' AND substr(t, 15, 2) <= '59' AND substr(t, 18, 2) <= '59'
     THEN try_cast(substr(t, 1, 10) || ' ' || substr(t, 12, 8)
                   || coalesce('.' || nullif(substr(regexp_extract(t, '\\.([0-9]{{1,9}})$', 1), 1, 6), ''), '')
                   AS TIMESTAMP) END"""

MISSING_TOKEN_LIST = (
    "'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

CLEAN_STATION = f"CASE WHEN s <> '' AND s NOT IN ({MISSING_TOKEN_LIST}) THEN s END"


LINES_CTE = """lines AS (
  SELECT DISTINCT source_file, file_row, ride_id, started_at, start_station_id
  FROM trips
  WHERE suffix(regexp_extract(source_file, '[^/]*$'), '_processed.csv')
)"""

PARSED_CTE = """parsed AS (
  SELECT *, ({time}) AS parsed_time, ({station}) AS parsed_station
  FROM (SELECT *, trim(started_at, ' ' || chr(9)) AS t, trim(start_station_id, ' ' || chr(9)) AS s FROM {source})
)"""

CLEAN_CTE = """clean AS (
  SELECT source_file, file_row, ride_id, parsed_time AS started_at, parsed_station AS start_station_id,
         strftime(parsed_time, '%Y-%m') AS year_month
  FROM parsed WHERE parsed_time IS NOT NULL AND parsed_station IS NOT NULL
)"""

HOURLY_CTE = """hourly AS (
  SELECT start_station_id, date_trunc('hour', started_at) AS datetime, count(*) AS ride_count
  FROM clean GROUP BY 1, 2
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _parsed(source: str) -> str:
    return PARSED_CTE.format(time=PARSED_TIME.format(), station=CLEAN_STATION, source=source)


CLEAN_TRIPS_PREFIX = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE)
HOURLY_PREFIX = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE)

PARSE_TRIP_TIMES_SQL = (
    "SELECT started_at_raw, (" + PARSED_TIME.format() + ") AS started_at FROM ("
    "SELECT started_at_raw, trim(started_at_raw, ' ' || chr(9)) AS t "
    "FROM (SELECT DISTINCT started_at AS started_at_raw FROM trips))"
)

PARSE_STATION_IDS_SQL = (
    "SELECT station_raw, (" + CLEAN_STATION + ") AS start_station_id FROM ("
    "SELECT station_raw, trim(station_raw, ' ' || chr(9)) AS s "
    "FROM (SELECT DISTINCT start_station_id AS station_raw FROM trips))"
)

TRIP_CLEANING_SQL = CLEAN_TRIPS_PREFIX + "SELECT * FROM clean"

TRIP_QUARANTINE_SQL = _with(LINES_CTE, _parsed("lines")) + """
SELECT source_file, file_row, ride_id, started_at, start_station_id,
       CASE WHEN parsed_time IS NULL THEN 'bad_time' ELSE 'no_station' END AS reason
FROM parsed WHERE parsed_time IS NULL OR parsed_station IS NULL"""

CAPPED_LINES_CTE = """capped AS (
  SELECT source_file, file_row, ride_id, started_at, start_station_id FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY file_row) AS r FROM lines)
  WHERE r <= 10000
)"""

CAPPED_TRIP_LINES_SQL = _with(LINES_CTE, CAPPED_LINES_CTE) + "SELECT * FROM capped"

TRIP_FILE_DISCOVERY_SQL = """
SELECT path, CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS position
FROM landing_files
WHERE starts_with(path, 'landing/') AND suffix(regexp_extract(path, '[^/]*$'), '_processed.csv')"""

INGEST_VALID_ROW_REPORT_SQL = _with(LINES_CTE, CAPPED_LINES_CTE) + """
SELECT f.path AS source_file, CAST(coalesce(c.lines_read, 0) AS BIGINT) AS lines_read,
       CAST(coalesce(c.valid_time_lines, 0) AS BIGINT) AS valid_time_lines
FROM (SELECT path FROM landing_files
      WHERE starts_with(path, 'landing/') AND suffix(regexp_extract(path, '[^/]*$'), '_processed.csv')) f
LEFT JOIN (
  SELECT source_file, count(*) AS lines_read, count(parsed_time) AS valid_time_lines
  FROM (SELECT source_file, (""" + PARSED_TIME.format() + """) AS parsed_time
        FROM (SELECT source_file, trim(started_at, ' ' || chr(9)) AS t FROM capped))
  GROUP BY 1) c ON c.source_file = f.path"""

DUPLICATE_TRIP_REPORT_SQL = _with(LINES_CTE) + """
SELECT ride_id, count(*) AS lines, count(DISTINCT source_file) AS files
FROM lines GROUP BY ride_id HAVING count(*) >= 2"""

LATE_TRIP_REPORT_SQL = CLEAN_TRIPS_PREFIX + """
SELECT source_file, year_month AS trip_month,
       substr(m, 1, 4) || '-' || substr(m, 5, 2) AS file_month, count(*) AS lines,
       year_month < substr(m, 1, 4) || '-' || substr(m, 5, 2) AS late
FROM (SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), '[0-9]{6}') AS m FROM clean)
GROUP BY source_file, year_month, m"""

HOURLY_COUNTS_SQL = HOURLY_PREFIX + "SELECT * FROM hourly"

FILLED_CTE = """filled AS (
  SELECT g.start_station_id, g.datetime, coalesce(h.ride_count, 0) AS ride_count
  FROM (SELECT start_station_id, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
        FROM hourly GROUP BY 1) g
  LEFT JOIN hourly h USING (start_station_id, datetime)
)"""

FILLED_HOURLY_COUNTS_SQL = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE) + "SELECT * FROM filled"

_LAGS = ", ".join(f"lag(ride_count, {k}) OVER w AS lag_{k}" for k in range(1, 29))


def _mean(n: int) -> str:
    frame = f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(ride_count) OVER {frame} = {n} THEN sum(ride_count) OVER {frame} / {float(n)} END AS rolling_mean_{n}"


def _std(n: int) -> str:
    frame = f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return (
        f"CASE WHEN count(ride_count) OVER {frame} = {n} THEN sqrt(CAST({n} * sum(ride_count * ride_count) OVER {frame}"
        f" - sum(ride_count) OVER {frame} * sum(ride_count) OVER {frame} AS DOUBLE) / {float(n * (n - 1))}) END AS rolling_std_{n}"
    )


_CALENDAR = (
    "CAST(hour(datetime) AS INTEGER) AS hour, CAST(isodow(datetime) - 1 AS INTEGER) AS weekday, "
    "CAST(CASE WHEN isodow(datetime) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, "
    "CAST(month(datetime) AS INTEGER) AS month"
)
_WINDOW = "WINDOW w AS (PARTITION BY start_station_id ORDER BY datetime)"

LAG_FEATURES_SQL = HOURLY_PREFIX + f"SELECT start_station_id, datetime, ride_count, {_LAGS} FROM hourly {_WINDOW}"

ROLLING_FEATURES_SQL = HOURLY_PREFIX + (
    f"SELECT start_station_id, datetime, ride_count, {_mean(6)}, {_std(6)}, {_mean(12)}, {_mean(24)} FROM hourly {_WINDOW}"
)

ROLLING_STD_ALL_WINDOWS_SQL = HOURLY_PREFIX + (
    f"SELECT start_station_id, datetime, ride_count, {_std(6)}, {_std(12)}, {_std(24)} FROM hourly {_WINDOW}"
)

CALENDAR_FEATURES_SQL = HOURLY_PREFIX + f"SELECT start_station_id, datetime, ride_count, {_CALENDAR} FROM hourly"

_ALL_FEATURES = f"{_LAGS}, {_mean(6)}, {_std(6)}, {_mean(12)}, {_mean(24)}, {_CALENDAR}"
_LAG_NAMES = ", ".join(f"lag_{k}" for k in range(1, 29))
FEATURE_COLUMN_LIST = (
    f"start_station_id, datetime, ride_count, {_LAG_NAMES}, rolling_mean_6, rolling_std_6, rolling_mean_12, "
    "rolling_mean_24, hour, weekday, is_weekend, month"
)

CAPPED_HOURLY_PREFIX = _with(LINES_CTE, CAPPED_LINES_CTE, _parsed("capped"), CLEAN_CTE, HOURLY_CTE)

FEATURES_CTE = f"""features AS (
  SELECT {FEATURE_COLUMN_LIST} FROM (SELECT start_station_id, datetime, ride_count, {_ALL_FEATURES} FROM hourly {_WINDOW})
  WHERE lag_28 IS NOT NULL AND rolling_mean_24 IS NOT NULL
)"""

TRIP_FEATURE_BUILD_SQL = _with(LINES_CTE, CAPPED_LINES_CTE, _parsed("capped"), CLEAN_CTE, HOURLY_CTE, FEATURES_CTE) + (
    "SELECT * FROM features"
)
FEATURES_PREFIX = _with(LINES_CTE, CAPPED_LINES_CTE, _parsed("capped"), CLEAN_CTE, HOURLY_CTE, FEATURES_CTE)

CAPPED_HOURLY_COUNTS_SQL = CAPPED_HOURLY_PREFIX + "SELECT * FROM hourly"

CLOCK_HOUR_FEATURE_TABLE_SQL = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE) + f"""
SELECT {FEATURE_COLUMN_LIST}, rolling_std_12, rolling_std_24 FROM (
  SELECT start_station_id, datetime, ride_count, {_ALL_FEATURES}, {_std(12)}, {_std(24)} FROM filled {_WINDOW})
WHERE lag_28 IS NOT NULL"""

STATION_HISTORY_SUMMARY_SQL = HOURLY_PREFIX + """
SELECT start_station_id, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS active_hours,
       CAST(date_diff('hour', min(datetime), max(datetime)) + 1 AS BIGINT) AS span_hours,
       CAST(sum(ride_count) AS BIGINT) AS trips, CAST(greatest(count(*) - 28, 0) AS BIGINT) AS feature_rows
FROM hourly GROUP BY 1"""

TOP_STATIONS_SQL = CLEAN_TRIPS_PREFIX + """
SELECT start_station_id, trips, CAST(row_number() OVER (ORDER BY trips DESC, start_station_id) AS INTEGER) AS station_rank
FROM (SELECT start_station_id, count(*) AS trips FROM clean GROUP BY 1)
QUALIFY station_rank <= 3"""

MONTHLY_TRIP_CAP_SQL = CLEAN_TRIPS_PREFIX + """
SELECT source_file, file_row, ride_id, started_at, start_station_id, year_month, CAST(month_rank AS INTEGER) AS month_rank
FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY started_at, ride_id, source_file, file_row) AS month_rank
      FROM clean)
WHERE month_rank <= 10000"""

MODEL_INPUT_COLUMNS_SQL = (
    "SELECT 'lag_' || i AS feature, CAST(i - 1 AS INTEGER) AS feature_index FROM range(1, 29) t(i) "
    "UNION ALL SELECT * FROM (VALUES ('rolling_mean_6', 28), ('rolling_std_6', 29), ('rolling_mean_12', 30), "
    "('rolling_mean_24', 31), ('hour', 32), ('weekday', 33), ('is_weekend', 34)) v(feature, feature_index)"
)

# Uncapped feature table (all lines of matching files), as the streaming jobs keep it.
UNCAPPED_FEATURES_PREFIX = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FEATURES_CTE)
UNCAPPED_FEATURE_TABLE_SQL = UNCAPPED_FEATURES_PREFIX + "SELECT * FROM features"

LATEST_STATION_FEATURES_SQL = UNCAPPED_FEATURES_PREFIX + """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY datetime DESC) AS r FROM features)
WHERE r = 1"""

SPLIT_CTE = """split AS (
  SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM (
    SELECT *, row_number() OVER (ORDER BY datetime, start_station_id) AS position, count(*) OVER () AS n
    FROM features)
),
train_mean AS (SELECT avg(ride_count) AS m FROM split WHERE split = 'train'),
hour_means AS (
  SELECT CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS train_rows, avg(ride_count) AS mean_ride_count
  FROM split WHERE split = 'train' GROUP BY 1
)"""

SPLIT_PREFIX = FEATURES_PREFIX.rstrip("\n") + ",\n" + SPLIT_CTE + "\n"

TIME_SPLIT_SQL = SPLIT_PREFIX + "SELECT start_station_id, datetime, ride_count, position, split FROM split"

MEAN_BASELINE_MAE_SQL = SPLIT_PREFIX + """
SELECT (SELECT count(*) FROM split WHERE split = 'train') AS train_rows, count(*) AS test_rows,
       any_value(m) AS train_mean, avg(abs(ride_count - m)) AS mae
FROM split, train_mean WHERE split = 'test'"""

HOUR_OF_DAY_MEANS_SQL = SPLIT_PREFIX + "SELECT * FROM hour_means"

_HOUR_SCORED = """(SELECT s.*, h.mean_ride_count IS NULL AS fallback, coalesce(h.mean_ride_count, t.m) AS prediction, t.m AS m
  FROM split s CROSS JOIN train_mean t LEFT JOIN hour_means h ON h.hour = hour(s.datetime)
  WHERE s.split = 'test')"""

HOUR_MEAN_BASELINE_MAE_SQL = SPLIT_PREFIX + f"""
SELECT count(*) AS test_rows, count(*) FILTER (WHERE fallback) AS fallback_rows,
       avg(abs(ride_count - prediction)) AS mae
FROM {_HOUR_SCORED}"""

BASELINE_ERROR_BY_STATION_SQL = SPLIT_PREFIX + f"""
SELECT start_station_id, count(*) AS test_rows, avg(abs(ride_count - m)) AS mean_mae,
       avg(abs(ride_count - prediction)) AS hour_mean_mae
FROM {_HOUR_SCORED} GROUP BY 1"""

LATEST_ROWS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY datetime DESC) AS recency
  FROM features) WHERE recency <= 48)"""

LATEST_FEATURE_ROWS_SQL = FEATURES_PREFIX + f"""
SELECT start_station_id, datetime, ride_count, CAST(recency AS INTEGER) AS recency FROM {LATEST_ROWS}"""

PREDICT_LATEST_MEAN_BASELINE_SQL = SPLIT_PREFIX + f"""
SELECT l.start_station_id, l.datetime, t.m AS predicted_ride_count FROM {LATEST_ROWS} l CROSS JOIN train_mean t"""

LATEST_ROWS_BACKTEST_SQL = SPLIT_PREFIX + f"""
SELECT l.start_station_id, count(*) AS scored_rows, avg(abs(l.ride_count - t.m)) AS mae, avg(t.m - l.ride_count) AS bias
FROM {LATEST_ROWS} l CROSS JOIN train_mean t GROUP BY 1"""

FORECAST_48H_HOUR_MEAN_SQL = SPLIT_PREFIX.rstrip("\n") + """,
all_hourly AS (
  SELECT start_station_id, date_trunc('hour', started_at) AS datetime FROM (
    SELECT DISTINCT source_file, file_row, parsed_time AS started_at, parsed_station AS start_station_id FROM (
      SELECT *, (""" + PARSED_TIME.format() + """) AS parsed_time, (""" + CLEAN_STATION + """) AS parsed_station
      FROM (SELECT *, trim(started_at, ' ' || chr(9)) AS t, trim(start_station_id, ' ' || chr(9)) AS s FROM lines))
    WHERE parsed_time IS NOT NULL AND parsed_station IS NOT NULL)
),
eligible AS (
  SELECT start_station_id, max(datetime) AS last_hour FROM all_hourly GROUP BY 1
  HAVING date_diff('hour', min(datetime), max(datetime)) + 1 >= 28
)
SELECT e.start_station_id, e.last_hour + to_hours(CAST(s.step AS BIGINT)) AS datetime, CAST(s.step AS INTEGER) AS step,
       coalesce(h.mean_ride_count, t.m) AS predicted_ride_count
FROM eligible e CROSS JOIN range(1, 49) s(step) CROSS JOIN train_mean t
LEFT JOIN hour_means h ON h.hour = hour(e.last_hour + to_hours(CAST(s.step AS BIGINT)))"""

_FINAL_METRICS = """(SELECT run_uuid, key, value, step, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY run_uuid, key ORDER BY step DESC, timestamp DESC, value DESC) AS r
  FROM run_metrics) WHERE r = 1)"""

RUN_FINAL_METRICS_SQL = "SELECT * FROM " + _FINAL_METRICS

_TAGS = """(SELECT run_uuid, max(value) FILTER (WHERE key = 'run_name') AS tag_run_name,
       max(value) FILTER (WHERE key = 'batch_id') AS tag_batch_id,
       max(value) FILTER (WHERE key = 'model_path') AS tag_model_path
  FROM run_tags GROUP BY run_uuid)"""

_MAE = f"(SELECT run_uuid, value AS mae FROM {_FINAL_METRICS} WHERE key = 'mae')"

RUN_TABLE_FLATTEN_SQL = f"""
SELECT r.run_uuid AS run_id, e.name AS experiment, t.tag_batch_id AS batch_id,
       coalesce(r.name, t.tag_run_name) AS run_name, r.status, r.start_time, m.mae, p.params,
       CASE WHEN p.params['feature_cols'] IS NOT NULL THEN string_split(p.params['feature_cols'], ',') END AS feature_cols,
       t.tag_model_path AS model_path, r.lifecycle_stage = 'deleted' AS deleted
FROM runs r
LEFT JOIN experiments e USING (experiment_id)
LEFT JOIN {_TAGS} t USING (run_uuid)
LEFT JOIN {_MAE} m USING (run_uuid)
LEFT JOIN (SELECT run_uuid, map_from_entries(list(struct_pack(key := key, value := value) ORDER BY key)) AS params
           FROM (SELECT DISTINCT run_uuid, key, value FROM run_params) GROUP BY run_uuid) p USING (run_uuid)"""

_CANDIDATES = f"""(SELECT r.run_uuid, coalesce(r.name, t.tag_run_name) AS run_name, m.mae, r.start_time,
       t.tag_model_path AS model_path, t.tag_batch_id AS batch_id
  FROM runs r JOIN experiments e USING (experiment_id)
  JOIN {_MAE} m USING (run_uuid)
  LEFT JOIN {_TAGS} t USING (run_uuid)
  WHERE e.name = 'station_demand_hourly' AND r.lifecycle_stage = 'active' AND m.mae IS NOT NULL AND CAST(m.mae AS VARCHAR) <> 'nan')"""

BEST_RUN_SQL = f"""
SELECT run_uuid, run_name, mae, start_time, model_path FROM {_CANDIDATES}
ORDER BY mae, start_time DESC, run_uuid LIMIT 1"""

BEST_RUN_PER_BATCH_SQL = f"""
SELECT batch_id, run_uuid, run_name, mae, start_time, model_path FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY mae, start_time DESC, run_uuid) AS r
  FROM {_CANDIDATES} WHERE batch_id IS NOT NULL) WHERE r = 1"""

EXPERIMENT_RUN_SUMMARY_SQL = f"""
SELECT e.experiment_id, e.name, count(r.run_uuid) AS runs,
       count(*) FILTER (WHERE r.lifecycle_stage = 'active') AS active_runs,
       count(*) FILTER (WHERE r.lifecycle_stage = 'active' AND r.status = 'FINISHED') AS finished_runs,
       count(*) FILTER (WHERE r.lifecycle_stage = 'active' AND m.mae IS NOT NULL AND NOT isnan(m.mae)) AS with_mae,
       min(m.mae) FILTER (WHERE r.lifecycle_stage = 'active' AND m.mae IS NOT NULL AND NOT isnan(m.mae)) AS best_mae,
       max(r.start_time) AS last_start
FROM experiments e LEFT JOIN runs r USING (experiment_id) LEFT JOIN {_MAE} m USING (run_uuid)
GROUP BY e.experiment_id, e.name"""

MODEL_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "MAE" ASC NULLS LAST, "Model", run_uuid) AS INTEGER) AS position,
       "Model", "MAE", run_uuid
FROM (
  SELECT r.run_uuid,
         coalesce(r.name, t.tag_run_name,
                  'Run ' || CAST(row_number() OVER (ORDER BY r.start_time DESC, r.run_uuid) - 1 AS VARCHAR)) AS "Model",
         CASE WHEN m.mae IS NOT NULL AND NOT isnan(m.mae) THEN m.mae END AS "MAE"
  FROM runs r JOIN experiments e USING (experiment_id)
  LEFT JOIN {_MAE} m USING (run_uuid) LEFT JOIN {_TAGS} t USING (run_uuid)
  WHERE e.name = 'station_demand_hourly' AND r.lifecycle_stage = 'active')"""

MONTHLY_TRIP_PREPARATION_SQL = CLEAN_TRIPS_PREFIX + """,
capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY started_at, ride_id, source_file, file_row) AS r
                 FROM clean) WHERE r <= 10000
),
top AS (SELECT start_station_id FROM capped GROUP BY 1 ORDER BY count(*) DESC, start_station_id LIMIT 3)
SELECT source_file, file_row, ride_id, started_at, start_station_id, year_month
FROM capped WHERE start_station_id IN (SELECT start_station_id FROM top)"""

STATION_HOURLY_PROFILE_SQL = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE) + """
SELECT start_station_id, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS clock_hours,
       count(*) FILTER (WHERE ride_count > 0) AS active_hours, CAST(sum(ride_count) AS BIGINT) AS trips,
       sum(ride_count) / count(*) AS mean_per_clock_hour,
       CASE WHEN count(*) FILTER (WHERE ride_count > 0) > 0
            THEN sum(ride_count) / count(*) FILTER (WHERE ride_count > 0) END AS mean_per_active_hour
FROM filled GROUP BY 1, 2"""

WEEKDAY_HOUR_DEMAND_SQL = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE) + """
SELECT CAST(isodow(datetime) - 1 AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS station_hours, CAST(sum(ride_count) AS BIGINT) AS trips, sum(ride_count) / count(*) AS mean_trips
FROM filled GROUP BY 1, 2"""

BASELINE_IMPROVEMENT_REPORT_SQL = f"""
WITH typed AS (
  SELECT c.*, p.value AS model_type FROM {_CANDIDATES} c
  JOIN (SELECT DISTINCT run_uuid, value FROM run_params WHERE key = 'model_type') p USING (run_uuid)
  WHERE c.batch_id IS NOT NULL AND p.value IN ('mean_baseline', 'gbt')
),
tree AS (
  SELECT batch_id, mae, run_uuid FROM typed WHERE model_type = 'gbt'
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY mae, start_time DESC, run_uuid) = 1
)
SELECT b.batch_id, b.baseline_mae, t.mae AS tree_mae, t.run_uuid AS tree_run_uuid, b.baseline_mae - t.mae AS mae_gain
FROM (SELECT batch_id, min(mae) FILTER (WHERE model_type = 'mean_baseline') AS baseline_mae FROM typed GROUP BY 1) b
LEFT JOIN tree t USING (batch_id)"""

RUN_PARAM_DRIFT_SQL = f"""
WITH tagged AS (
  SELECT r.run_uuid, r.experiment_id, t.tag_batch_id AS batch_id, r.start_time
  FROM runs r JOIN {_TAGS} t USING (run_uuid)
  WHERE r.lifecycle_stage = 'active' AND t.tag_batch_id IS NOT NULL
),
batches AS (
  SELECT experiment_id, batch_id,
         CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY min(start_time), batch_id) AS INTEGER) AS batch_position
  FROM tagged GROUP BY 1, 2
),
logged AS (
  SELECT experiment_id, batch_id, key AS param_key, list_sort(list(DISTINCT value)) AS param_values
  FROM tagged JOIN run_params USING (run_uuid) GROUP BY 1, 2, 3
),
complete AS (
  SELECT b.experiment_id, k.param_key, b.batch_id, b.batch_position, coalesce(l.param_values, []) AS param_values
  FROM batches b JOIN (SELECT DISTINCT experiment_id, param_key FROM logged) k USING (experiment_id)
  LEFT JOIN logged l USING (experiment_id, batch_id, param_key)
)
SELECT *, coalesce(param_values <> lag(param_values) OVER (PARTITION BY experiment_id, param_key ORDER BY batch_position), false) AS changed
FROM complete"""

# For every model input, the greatest gap between the shares of training and of test rows up to any value.
_DRIFT_INPUTS = _LAG_NAMES + ", rolling_mean_6, rolling_std_6, rolling_mean_12, rolling_mean_24, hour, weekday, is_weekend"
_DRIFT_VALUES = ", ".join(f"CAST({name.strip()} AS DOUBLE) AS {name.strip()}" for name in _DRIFT_INPUTS.split(","))
INPUT_DRIFT_REPORT_SQL = UNCAPPED_FEATURES_PREFIX.rstrip("\n") + ",\n" + SPLIT_CTE + f""",
inputs AS (UNPIVOT (SELECT split = 'train' AS trains, {_DRIFT_VALUES} FROM split) ON {_DRIFT_INPUTS} INTO NAME feature VALUE v),
steps AS (
  SELECT feature, round(v, 6) AS v, count(*) FILTER (WHERE trains) AS train_n, count(*) FILTER (WHERE NOT trains) AS test_n
  FROM inputs GROUP BY 1, 2
),
gaps AS (
  SELECT feature, abs(sum(train_n) OVER up / sum(train_n) OVER whole - sum(test_n) OVER up / sum(test_n) OVER whole) AS gap
  FROM steps WINDOW up AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
)
SELECT feature, avg(v) FILTER (WHERE trains) AS train_mean, avg(v) FILTER (WHERE NOT trains) AS test_mean,
       any_value(distance) AS distance
FROM inputs JOIN (SELECT feature, max(gap) AS distance FROM gaps GROUP BY 1) USING (feature) GROUP BY feature"""


def _all_trip_columns(*ctes: str) -> str:
    """Distinct matching lines with all their columns, and parsed times and stations of both ends."""
    time = lambda c: "(SELECT " + PARSED_TIME.format() + f" FROM (SELECT trim({c}, ' ' || chr(9)) AS t))"
    text = lambda c: f"(SELECT {CLEAN_STATION} FROM (SELECT trim({c}, ' ' || chr(9)) AS s))"
    return _with(f"""sides AS (
  SELECT source_file, file_row, ride_id, {time("started_at")} AS began, {time("ended_at")} AS ended,
         {text("start_station_id")} AS start_id, {text("end_station_id")} AS end_id,
         {text("start_station_name")} AS start_name, {text("end_station_name")} AS end_name, start_lat, start_lng, end_lat, end_lng
  FROM (SELECT DISTINCT * FROM trips WHERE suffix(regexp_extract(source_file, '[^/]*$'), '_processed.csv'))
)""", *ctes)


_FIRST_OF_RIDE = "QUALIFY ride_id IS NULL OR row_number() OVER (PARTITION BY ride_id ORDER BY source_file, file_row) = 1"

BIKES_UNDER_WAY_SQL = _all_trip_columns(
    f"rides AS (SELECT began, ended FROM sides WHERE ended > began {_FIRST_OF_RIDE})",
    "events AS (SELECT began AS moment, 1 AS change FROM rides UNION ALL SELECT ended, -1 FROM rides)",
    "moments AS (FROM events UNION ALL SELECT DISTINCT date_trunc('hour', moment), 0 FROM events)",
    "levels AS (SELECT *, date_trunc('hour', moment) AS datetime, sum(change) OVER (ORDER BY moment) AS under_way FROM moments)",
) + """SELECT datetime, count(*) FILTER (WHERE change = 1) AS starts, count(*) FILTER (WHERE change = -1) AS ends,
       CAST(max(under_way) AS BIGINT) AS peak_under_way, CAST(max_by(under_way, moment) AS BIGINT) AS left_under_way
FROM levels GROUP BY datetime"""

REBALANCING_PLAN_SQL = _all_trip_columns(
    f"departed AS (SELECT start_id AS station_id, began AS moment, 1 AS change FROM sides WHERE began IS NOT NULL AND start_id IS NOT NULL {_FIRST_OF_RIDE})",
    f"arrived AS (SELECT end_id AS station_id, ended AS moment, -1 AS change FROM sides WHERE ended IS NOT NULL AND end_id IS NOT NULL {_FIRST_OF_RIDE})",
    "levels AS (SELECT *, CAST(moment AS DATE) AS date, sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS gone FROM (FROM departed UNION ALL FROM arrived))",
) + """SELECT station_id, date, count(*) FILTER (WHERE change = 1) AS departures, count(*) FILTER (WHERE change = -1) AS arrivals,
       CAST(greatest(max(gone), 0) AS BIGINT) AS bikes_needed, CAST(greatest(max(-gone), 0) AS BIGINT) AS docks_needed
FROM levels GROUP BY station_id, date"""

_DIRECTORY_CTES = (
    """sightings AS (
  SELECT start_id AS station_id, start_name AS name, start_lat AS lat, start_lng AS lng FROM sides WHERE start_id IS NOT NULL
  UNION ALL SELECT end_id, end_name, end_lat, end_lng FROM sides WHERE end_id IS NOT NULL)""",
    """names AS (SELECT station_id, name FROM sightings WHERE name IS NOT NULL GROUP BY station_id, name
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) = 1)""",
    """directory AS (SELECT station_id, any_value(n.name) AS name,
         median(s.lat) FILTER (WHERE s.lat BETWEEN -90 AND 90 AND s.lng BETWEEN -180 AND 180) AS lat,
         median(s.lng) FILTER (WHERE s.lat BETWEEN -90 AND 90 AND s.lng BETWEEN -180 AND 180) AS lng, count(*) AS sightings
  FROM sightings s LEFT JOIN names n USING (station_id) GROUP BY station_id)""",
)

STATION_DIRECTORY_SQL = _all_trip_columns(*_DIRECTORY_CTES) + "SELECT * FROM directory"

STATION_OUTAGES_SQL = _with(LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE) + """
SELECT start_station_id, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS empty_hours, sum(usual) AS expected_trips
FROM (SELECT *, avg(ride_count) OVER (PARTITION BY start_station_id, hour(datetime), isodow(datetime) IN (6, 7)) AS usual,
             count(*) FILTER (WHERE ride_count > 0) OVER (PARTITION BY start_station_id ORDER BY datetime) AS gap FROM filled)
WHERE ride_count = 0 GROUP BY start_station_id, gap HAVING round(sum(usual), 6) >= 7"""

NEIGHBOUR_DEMAND_FEATURES_SQL = _all_trip_columns(*_DIRECTORY_CTES, """near AS (
  SELECT a.station_id, b.station_id AS neighbour_id FROM directory a JOIN directory b ON a.station_id <> b.station_id
  WHERE 2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) <= 500)""",
    LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE,
    "around AS (SELECT n.station_id, h.datetime, sum(h.ride_count) AS trips FROM near n JOIN hourly h ON h.start_station_id = n.neighbour_id GROUP BY ALL)",
) + """SELECT f.start_station_id, f.datetime, f.ride_count, (SELECT count(*) FROM near WHERE station_id = f.start_station_id) AS neighbours,
       CAST(coalesce(one.trips, 0) AS BIGINT) AS neighbour_lag_1, CAST(coalesce(day.trips, 0) AS BIGINT) AS neighbour_lag_24
FROM (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY datetime) > 28) f
LEFT JOIN around one ON one.station_id = f.start_station_id AND one.datetime = f.datetime - INTERVAL 1 HOUR
LEFT JOIN around day ON day.station_id = f.start_station_id AND day.datetime = f.datetime - INTERVAL 24 HOUR"""

SERVING_MODEL_HISTORY_SQL = f"""
WITH ended AS (SELECT c.*, r.end_time FROM {_CANDIDATES} c JOIN (SELECT DISTINCT run_uuid, end_time FROM runs) r USING (run_uuid) WHERE r.end_time IS NOT NULL),
serving AS (
  SELECT i.end_time, e.run_uuid, e.run_name, e.mae FROM (SELECT DISTINCT end_time FROM ended) i JOIN ended e ON e.end_time <= i.end_time
  QUALIFY row_number() OVER (PARTITION BY i.end_time ORDER BY e.mae, e.start_time DESC, e.run_uuid) = 1),
changes AS (SELECT * FROM serving QUALIFY run_uuid IS DISTINCT FROM lag(run_uuid) OVER (ORDER BY end_time))
SELECT end_time AS served_from, lead(end_time) OVER (ORDER BY end_time) AS served_until, run_uuid, run_name, mae FROM changes"""

STATION_MODEL_CHOICE_SQL = "WITH RECURSIVE " + ",\n".join([LINES_CTE, _parsed("lines"), CLEAN_CTE, HOURLY_CTE, FILLED_CTE]) + """,
hours AS MATERIALIZED (
  SELECT *, n <= (total * 4) // 5 AS trains, (n - 1) // 24 AS day, hour(datetime) AS h, isodow(datetime) IN (6, 7) AS weekend
  FROM (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY datetime) AS n, count(*) OVER (PARTITION BY start_station_id) AS total FROM filled)
  WHERE total >= 48),
levels AS (
  SELECT start_station_id, h, day, CAST(w AS DOUBLE) AS w, CAST(ride_count AS DOUBLE) AS level, NULL::DOUBLE AS error, trains
  FROM hours, (VALUES (0.01), (0.02), (0.05), (0.1), (0.2), (0.5)) weights(w) WHERE day = 0
  UNION ALL
  SELECT l.start_station_id, l.h, i.day, l.w, l.w * i.ride_count + (1 - l.w) * l.level, i.ride_count - l.level, i.trains
  FROM levels l JOIN hours i ON i.start_station_id = l.start_station_id AND i.h = l.h AND i.day = l.day + 1),
smoothing AS (
  SELECT * FROM (SELECT start_station_id, w, avg(abs(error)) FILTER (WHERE NOT trains) AS mae,
                        round(avg(error * error) FILTER (WHERE trains), 6) AS train_error FROM levels GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY train_error, w) = 1),
means AS (
  SELECT start_station_id, trains, ride_count,
         avg(ride_count) FILTER (WHERE trains) OVER (PARTITION BY start_station_id, h) AS by_hour,
         avg(ride_count) FILTER (WHERE trains) OVER (PARTITION BY start_station_id, h, weekend) AS by_calendar FROM hours),
scores AS (
  SELECT start_station_id, count(*) FILTER (WHERE trains) AS train_hours, count(*) FILTER (WHERE NOT trains) AS test_hours,
         avg(abs(ride_count - by_hour)) FILTER (WHERE NOT trains) AS hour_mean_mae,
         avg(abs(ride_count - coalesce(by_calendar, by_hour))) FILTER (WHERE NOT trains) AS calendar_mean_mae FROM means GROUP BY 1)
SELECT s.*, w AS smoothing_weight, mae AS smoothing_mae,
       CASE WHEN round(hour_mean_mae, 6) <= least(round(calendar_mean_mae, 6), round(mae, 6)) THEN 'hour_mean'
            WHEN round(calendar_mean_mae, 6) <= round(mae, 6) THEN 'calendar_mean' ELSE 'smoothing' END AS best_model
FROM scores s JOIN smoothing USING (start_station_id)"""
