"""DuckDB SQL stating what the deterministic queries return.

Each constant is a complete query over the input tables registered as views
under their names (health_records, exports, subjects, score_requests,
uploads, upload_lines). The tests run it next to the Spark query and compare
the results; the SQL is written from the definitions, not from the Spark
plans, and uses a block-level formulation of the pruning plan.
"""

# Shared common table expressions --------------------------------------------

_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

SAMPLES_CTE = rf"""
parsed AS (
  SELECT subject_id, record_type, export_id, record_seq, record_id,
         CASE WHEN regexp_full_match(start_date, '{_TS}')
              THEN epoch(try_strptime(start_date, '%Y-%m-%d %H:%M:%S %z')) END AS ts_start,
         CASE WHEN regexp_full_match(end_date, '{_TS}')
              THEN epoch(try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z')) END AS ts_end,
         value AS value_raw, unit, source_name AS source, device
  FROM health_records
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY subject_id, record_type, source, ts_start, ts_end, value_raw
      ORDER BY export_id, record_seq) AS rn
  FROM parsed WHERE ts_start IS NOT NULL
),
samples AS (
  SELECT subject_id, record_type, export_id, record_seq, ts_start, ts_end,
         ts_end - ts_start AS duration_sec, value_raw,
         CASE WHEN regexp_full_match(regexp_replace(value_raw, '^\s+|\s+$', '', 'g'), '{_NUM}')
              THEN TRY_CAST(regexp_replace(value_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value_num,
         unit, source, device,
         CAST(timezone('Europe/Prague', to_timestamp(ts_start)) AS DATE) AS local_date,
         CAST(hour(timezone('Europe/Prague', to_timestamp(ts_start))) AS INTEGER) AS local_hour
  FROM ranked WHERE rn = 1
)"""

SEGMENTS_CTE = SAMPLES_CTE + r""",
segments AS (
  SELECT subject_id, export_id, record_seq, ts_start, ts_end, source,
         CASE WHEN value_raw IS NULL THEN 'unknown'
              WHEN contains(v, 'deep') OR v = '3' THEN 'deep'
              WHEN contains(v, 'rem') OR v = '4' THEN 'rem'
              WHEN contains(v, 'core') OR contains(v, 'unspecified') OR v IN ('1', '2') THEN 'core'
              WHEN ends_with(v, 'asleep') THEN 'legacy'
              WHEN contains(v, 'inbed') OR v = '0' THEN 'inbed'
              WHEN contains(v, 'awake') THEN 'awake'
              ELSE 'unknown' END AS stage,
         CASE WHEN local_hour < 12 THEN local_date - INTERVAL 1 DAY ELSE local_date END::DATE AS sleep_date
  FROM (SELECT *, lower(regexp_replace(value_raw, '^\s+|\s+$', '', 'g')) AS v FROM samples
        WHERE record_type = 'HKCategoryTypeIdentifierSleepAnalysis')
),
grouped AS (
  SELECT subject_id, sleep_date, ts_start, ts_end, unnest(CASE stage
      WHEN 'deep' THEN ['deep', 'asleep'] WHEN 'rem' THEN ['rem', 'asleep'] WHEN 'core' THEN ['core', 'asleep']
      WHEN 'legacy' THEN ['legacy'] WHEN 'inbed' THEN ['inbed'] WHEN 'awake' THEN ['awake']
      ELSE []::VARCHAR[] END) AS stage_group
  FROM segments WHERE ts_start IS NOT NULL AND ts_end IS NOT NULL AND ts_end >= ts_start
),
flagged AS (
  SELECT *, CASE WHEN ts_start > max(ts_end) OVER (PARTITION BY subject_id, sleep_date, stage_group
                 ORDER BY ts_start, ts_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 OR row_number() OVER (PARTITION BY subject_id, sleep_date, stage_group ORDER BY ts_start, ts_end) = 1
            THEN 1 ELSE 0 END AS opens
  FROM grouped
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY subject_id, sleep_date, stage_group ORDER BY ts_start, ts_end
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM flagged
),
islands AS (
  SELECT subject_id, sleep_date, stage_group, min(ts_start) AS island_start, max(ts_end) AS island_end,
         (max(ts_end) - min(ts_start)) / 60.0 AS minutes, count(*) AS n_segments
  FROM numbered GROUP BY subject_id, sleep_date, stage_group, island
),
group_minutes AS (
  SELECT subject_id, sleep_date,
         sum(minutes) FILTER (WHERE stage_group = 'asleep') AS asleep_min,
         count(*) FILTER (WHERE stage_group = 'asleep') AS asleep_n,
         sum(minutes) FILTER (WHERE stage_group = 'legacy') AS legacy_min,
         sum(minutes) FILTER (WHERE stage_group = 'deep') AS deep_min,
         sum(minutes) FILTER (WHERE stage_group = 'rem') AS rem_min
  FROM islands GROUP BY subject_id, sleep_date
),
nightly AS (
  SELECT s.subject_id, s.sleep_date,
         CASE WHEN coalesce(g.asleep_n, 0) > 0 THEN g.asleep_min ELSE coalesce(g.legacy_min, 0) END AS sleep_total_min,
         coalesce(g.deep_min, 0) AS sleep_deep_min, coalesce(g.rem_min, 0) AS sleep_rem_min,
         s.sleep_awakenings
  FROM (SELECT subject_id, sleep_date, count(*) FILTER (WHERE stage = 'awake') AS sleep_awakenings
        FROM segments GROUP BY subject_id, sleep_date) s
  LEFT JOIN group_minutes g USING (subject_id, sleep_date)
)"""

DAILY_PARTS_CTE = SEGMENTS_CTE + r""",
hr_daily AS (
  SELECT subject_id, local_date AS date,
         count(*) FILTER (WHERE local_hour >= 22 OR local_hour < 6) AS n_night,
         CASE WHEN count(*) FILTER (WHERE local_hour >= 22 OR local_hour < 6) >= 3
              THEN avg(CAST(value_num AS DECIMAL(24, 10))) FILTER (WHERE local_hour >= 22 OR local_hour < 6) END
              AS hr_night_avg
  FROM samples WHERE record_type = 'HKQuantityTypeIdentifierHeartRate' AND value_num IS NOT NULL AND value_num <= 220
  GROUP BY subject_id, local_date
),
hr_frozen AS (
  SELECT *, hr_night_avg IS NOT NULL
         AND coalesce(hr_night_avg = lag(hr_night_avg, 1) OVER w, false)
         AND coalesce(hr_night_avg = lag(hr_night_avg, 2) OVER w, false)
         AND coalesce(hr_night_avg = lag(hr_night_avg, 3) OVER w, false)
         AND coalesce(hr_night_avg = lag(hr_night_avg, 4) OVER w, false) AS frozen
  FROM hr_daily WINDOW w AS (PARTITION BY subject_id ORDER BY date)
),
step_rows AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, local_date ORDER BY export_id, record_seq) AS pos
  FROM samples WHERE record_type = 'HKQuantityTypeIdentifierStepCount' AND value_num IS NOT NULL
),
step_pref AS (
  SELECT subject_id, local_date, arg_min(source, pos) AS pref
  FROM step_rows WHERE contains(lower(source), 'watch') GROUP BY subject_id, local_date
),
steps_daily AS (
  SELECT r.subject_id, r.local_date AS date, sum(r.value_num) AS steps_total, p.pref AS source
  FROM step_rows r LEFT JOIN step_pref p USING (subject_id, local_date)
  WHERE p.pref IS NULL OR r.source = p.pref
  GROUP BY r.subject_id, r.local_date, p.pref
),
energy_daily AS (
  SELECT subject_id, local_date AS date, sum(value_num) AS active_kcal, count(*) AS n_samples
  FROM samples WHERE record_type = 'HKQuantityTypeIdentifierActiveEnergyBurned' AND value_num IS NOT NULL
  GROUP BY subject_id, local_date
),
assembled AS (
  SELECT n.subject_id, n.sleep_date AS date, n.sleep_total_min,
         CASE WHEN h.frozen THEN NULL ELSE h.hr_night_avg END AS hr_night_avg,
         s.steps_total, e.active_kcal, n.sleep_deep_min, n.sleep_rem_min,
         CASE WHEN n.sleep_date >= DATE '2022-12-01' THEN n.sleep_awakenings ELSE 0 END AS sleep_awakenings,
         CASE WHEN n.sleep_date >= DATE '2022-12-01' THEN 1 ELSE 0 END AS data_era,
         CAST(isodow(n.sleep_date) - 1 AS INTEGER) AS day_of_week,
         CAST(month(n.sleep_date) AS INTEGER) AS month
  FROM nightly n
  LEFT JOIN hr_frozen h ON h.subject_id = n.subject_id AND h.date = n.sleep_date
  LEFT JOIN steps_daily s ON s.subject_id = n.subject_id AND s.date = n.sleep_date
  LEFT JOIN energy_daily e ON e.subject_id = n.subject_id AND e.date = n.sleep_date
),
plausible AS (
  SELECT * FROM assembled WHERE sleep_total_min BETWEEN 180 AND 840 AND active_kcal > 0
),
steps_filled AS (
  SELECT * REPLACE (coalesce(steps_total, median(steps_total) OVER (PARTITION BY subject_id)) AS steps_total)
  FROM plausible
),
runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY subject_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, CASE WHEN (hr_night_avg IS NULL) IS DISTINCT FROM
                            (lag(hr_night_avg IS NULL) OVER (PARTITION BY subject_id ORDER BY date))
                       THEN 1 ELSE 0 END AS chg
        FROM steps_filled)
),
blocks AS (
  SELECT subject_id, run, min(date) AS first_date, max(date) AS last_date, count(*) AS length
  FROM runs WHERE hr_night_avg IS NULL GROUP BY subject_id, run
),
budgets AS (
  SELECT subject_id, greatest(0, least(count(*) FILTER (WHERE hr_night_avg IS NULL), count(*) - {min_days}))
         AS budget
  FROM steps_filled GROUP BY subject_id
),
ranked_blocks AS (
  SELECT b.*, u.budget,
         row_number() OVER (PARTITION BY b.subject_id ORDER BY length DESC, first_date) AS rank,
         coalesce(sum(length) OVER (PARTITION BY b.subject_id ORDER BY length DESC, first_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM blocks b JOIN budgets u USING (subject_id)
),
plan AS (
  SELECT *, greatest(0, least(length, budget - before)) AS take,
         floor((length - greatest(0, least(length, budget - before))) / 2) AS skip
  FROM ranked_blocks
),
block_rows AS (
  SELECT r.subject_id, r.date, p.first_date, p.length, p.take, p.skip,
         row_number() OVER (PARTITION BY r.subject_id, r.run ORDER BY r.date) - 1 AS pos
  FROM runs r JOIN plan p ON p.subject_id = r.subject_id AND p.run = r.run
  WHERE r.hr_night_avg IS NULL
),
removed AS (
  SELECT subject_id, date, first_date FROM block_rows WHERE take > 0 AND pos >= skip AND pos < skip + take
),
pruned AS (
  SELECT s.* FROM steps_filled s ANTI JOIN removed r USING (subject_id, date)
),
hr_filled AS (
  SELECT * REPLACE (coalesce(hr_night_avg, median(hr_night_avg) OVER (PARTITION BY subject_id)) AS hr_night_avg),
         hr_night_avg IS NULL AS hr_imputed
  FROM pruned
),
scored AS (
  SELECT *, CASE WHEN sleep_total_min IS NULL OR hr_night_avg IS NULL THEN NULL ELSE round_even(least(100.0, greatest(0.0,
      CASE WHEN data_era = 0 THEN
        greatest(0.0, 55.0 - abs(sleep_total_min / 60.0 - 7.5) * 15.0)
        + greatest(0.0, 45.0 - greatest(0.0, hr_night_avg - 55.0) * 1.5)
      ELSE
        greatest(0.0, 35.0 - abs(sleep_total_min / 60.0 - 7.5) * 10.0)
        + greatest(0.0, 20.0 - greatest(0.0, hr_night_avg - 55.0) * 0.7)
        + CASE WHEN sleep_total_min > 0 THEN least(20.0, sleep_deep_min / sleep_total_min * 100.0) ELSE 0 END
        + CASE WHEN sleep_total_min > 0 THEN least(15.0, sleep_rem_min / sleep_total_min * 75.0) ELSE 0 END
        + greatest(0.0, 10.0 - sleep_awakenings * 1.2)
      END)), 2) END AS sleep_score
  FROM hr_filled
),
daily AS (
  SELECT subject_id, date, sleep_score, sleep_total_min, hr_night_avg, steps_total, active_kcal,
         sleep_deep_min, sleep_rem_min, sleep_awakenings, data_era, day_of_week, month
  FROM scored
)"""


def _daily_cte(min_days: int = 1500) -> str:
    return DAILY_PARTS_CTE.replace("{min_days}", str(min_days))


# Record-level queries -------------------------------------------------------

RECORD_TIMES_SQL = rf"""
WITH one AS (SELECT * FROM health_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
t AS (
  SELECT record_id,
         CASE WHEN regexp_full_match(start_date, '{_TS}')
              THEN epoch(try_strptime(start_date, '%Y-%m-%d %H:%M:%S %z')) END AS ts_start,
         CASE WHEN regexp_full_match(end_date, '{_TS}')
              THEN epoch(try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z')) END AS ts_end
  FROM one
)
SELECT record_id, ts_start, ts_end, timezone('Europe/Prague', to_timestamp(ts_start)) AS local_start,
       CAST(timezone('Europe/Prague', to_timestamp(ts_start)) AS DATE) AS local_date,
       CAST(hour(timezone('Europe/Prague', to_timestamp(ts_start))) AS INTEGER) AS local_hour,
       ts_start IS NOT NULL AS start_valid
FROM t
"""

INVALID_RECORDS_SQL = rf"""
WITH one AS (SELECT * FROM health_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
t AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '{_TS}')
                 THEN epoch(try_strptime(start_date, '%Y-%m-%d %H:%M:%S %z')) END AS s,
            CASE WHEN regexp_full_match(end_date, '{_TS}')
                 THEN epoch(try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z')) END AS e
  FROM one
)
SELECT record_id, subject_id, export_id, record_type, start_date, end_date,
       CASE WHEN s IS NULL THEN 'bad_start'
            WHEN end_date IS NOT NULL AND e IS NULL THEN 'bad_end'
            ELSE 'end_before_start' END AS reason
FROM t WHERE s IS NULL OR (end_date IS NOT NULL AND e IS NULL) OR e < s
"""

EXTRACT_SAMPLES_SQL = "WITH " + SAMPLES_CTE + "\nSELECT * FROM samples"

SLEEP_SEGMENTS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT subject_id, export_id, record_seq, ts_start, ts_end, stage, sleep_date, source FROM segments"""

SLEEP_INTERVAL_ISLANDS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT * FROM islands WHERE stage_group <> 'core'"""

NIGHTLY_SLEEP_SQL = "WITH " + SEGMENTS_CTE + "\nSELECT * FROM nightly"

DAILY_STEPS_SQL = "WITH " + _daily_cte() + "\nSELECT subject_id, date, steps_total, source FROM steps_daily"

DAILY_ACTIVE_ENERGY_SQL = "WITH " + _daily_cte() + "\nSELECT * FROM energy_daily"

NIGHT_HEART_RATE_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, date, n_night, CAST(hr_night_avg AS DOUBLE) AS hr_night_avg FROM hr_daily"""

FROZEN_HEART_RATE_DAYS_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, date, CAST(hr_night_avg AS DOUBLE) AS hr_night_avg FROM hr_frozen WHERE frozen"""

ASSEMBLE_DAILY_SQL = "WITH " + _daily_cte() + "\nSELECT * FROM assembled"

MISSING_HR_BLOCKS_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, first_date, last_date, length, CAST(rank AS INTEGER) AS rank FROM ranked_blocks"""

def hr_pruning_plan_sql(min_days: int = 1500) -> str:
    return "WITH " + _daily_cte(min_days) + """
SELECT p.subject_id, p.first_date, p.length, p.take, min(r.date) AS removed_first, max(r.date) AS removed_last
FROM plan p JOIN removed r ON r.subject_id = p.subject_id AND r.first_date = p.first_date
WHERE p.take > 0 GROUP BY p.subject_id, p.first_date, p.length, p.take"""


def build_daily_table_sql(min_days: int = 1500) -> str:
    return "WITH " + _daily_cte(min_days) + "\nSELECT * FROM daily"


HR_PRUNING_PLAN_SQL = hr_pruning_plan_sql()

HR_IMPUTATION_COUNTS_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, count(*) AS n_days, count(*) FILTER (WHERE hr_night_avg IS NULL) AS n_imputed,
       median(hr_night_avg) AS fill_value
FROM pruned GROUP BY subject_id"""

BUILD_DAILY_TABLE_SQL = build_daily_table_sql()

NIGHT_SCORES_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, date, data_era, sleep_score FROM (
  SELECT a.subject_id, a.date, a.data_era,
    CASE WHEN a.sleep_total_min IS NULL OR a.hr_night_avg IS NULL THEN NULL ELSE round_even(least(100.0, greatest(0.0,
      CASE WHEN a.data_era = 0 THEN
        greatest(0.0, 55.0 - abs(a.sleep_total_min / 60.0 - 7.5) * 15.0)
        + greatest(0.0, 45.0 - greatest(0.0, a.hr_night_avg - 55.0) * 1.5)
      ELSE
        greatest(0.0, 35.0 - abs(a.sleep_total_min / 60.0 - 7.5) * 10.0)
        + greatest(0.0, 20.0 - greatest(0.0, a.hr_night_avg - 55.0) * 0.7)
        + CASE WHEN a.sleep_total_min > 0 THEN least(20.0, a.sleep_deep_min / a.sleep_total_min * 100.0) ELSE 0 END
        + CASE WHEN a.sleep_total_min > 0 THEN least(15.0, a.sleep_rem_min / a.sleep_total_min * 75.0) ELSE 0 END
        + greatest(0.0, 10.0 - a.sleep_awakenings * 1.2)
      END)), 2) END AS sleep_score
  FROM assembled a)"""

SUBJECT_MEDIANS_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, median(sleep_score) AS sleep_score, median(sleep_total_min) AS sleep_total_min,
       median(hr_night_avg) AS hr_night_avg, median(steps_total) AS steps_total, median(active_kcal) AS active_kcal
FROM daily GROUP BY subject_id"""

WEEKDAY_PROFILE_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, day_of_week, count(*) AS n_days, avg(sleep_score) AS mean_score,
       avg(sleep_total_min) AS mean_sleep_min, avg(hr_night_avg) AS mean_hr, avg(steps_total) AS mean_steps
FROM daily GROUP BY subject_id, day_of_week"""

GOOD_NIGHT_LABELS_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, date, sleep_score, boundary,
       CAST(coalesce(sleep_score > boundary, false) AS INTEGER) AS good_night
FROM (SELECT *, median(sleep_score) OVER (PARTITION BY subject_id) AS boundary FROM daily)"""

SCORE_TIMELINE_SQL = "WITH " + _daily_cte() + "\nSELECT subject_id, date, sleep_score, data_era FROM daily"

SLEEP_STAGE_CODES_SQL = r"""
SELECT value AS value_raw,
       CASE WHEN value IS NULL THEN 'unknown'
            WHEN contains(v, 'deep') OR v = '3' THEN 'deep'
            WHEN contains(v, 'rem') OR v = '4' THEN 'rem'
            WHEN contains(v, 'core') OR contains(v, 'unspecified') OR v IN ('1', '2') THEN 'core'
            WHEN ends_with(v, 'asleep') THEN 'legacy'
            WHEN contains(v, 'inbed') OR v = '0' THEN 'inbed'
            WHEN contains(v, 'awake') THEN 'awake'
            ELSE 'unknown' END AS stage,
       count(DISTINCT record_id) AS n_records
FROM (SELECT *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS v FROM health_records
      WHERE record_type = 'HKCategoryTypeIdentifierSleepAnalysis')
GROUP BY value, v
"""

REQUESTS_CTE = r"""one AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
j AS (SELECT request_id, subject_id,
             coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok,
             CASE WHEN json_valid(body) THEN body END AS b FROM one),
kv AS (
  SELECT j.request_id, e.key, e.type,
         CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN e.value::DOUBLE
              WHEN e.type = 'VARCHAR'
                   AND regexp_full_match(regexp_replace(json_extract_string(e.value, '$'), '^\s+|\s+$', '', 'g'),
                                         '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN regexp_replace(json_extract_string(e.value, '$'), '^\s+|\s+$', '', 'g')::DOUBLE END AS num,
         CASE WHEN e.type IN ('BIGINT', 'UBIGINT') THEN e.value::DOUBLE
              WHEN e.type = 'DOUBLE' AND e.value::DOUBLE = floor(e.value::DOUBLE) THEN e.value::DOUBLE
              WHEN e.type = 'VARCHAR'
                   AND regexp_full_match(regexp_replace(json_extract_string(e.value, '$'), '^\s+|\s+$', '', 'g'), '[+-]?\d+')
                THEN regexp_replace(json_extract_string(e.value, '$'), '^\s+|\s+$', '', 'g')::DOUBLE END AS whole
  FROM j, json_each(j.b) e
  WHERE j.ok
  QUALIFY row_number() OVER (PARTITION BY j.request_id, e.key ORDER BY e.id DESC) = 1
),
g AS (
  SELECT j.request_id, j.subject_id, j.ok,
         [max(num) FILTER (WHERE key = 'hr1'), max(num) FILTER (WHERE key = 'hr2'),
          max(num) FILTER (WHERE key = 'hr3'), max(num) FILTER (WHERE key = 'hr4'),
          max(num) FILTER (WHERE key = 'hr5'), max(num) FILTER (WHERE key = 'hr6'),
          max(num) FILTER (WHERE key = 'hr7')] AS hrs,
         CASE WHEN count(kv.key) FILTER (WHERE key = 'steps') = 0 THEN 0.0 ELSE max(num) FILTER (WHERE key = 'steps') END AS steps,
         CASE WHEN count(kv.key) FILTER (WHERE key = 'kcal') = 0 THEN 0.0 ELSE max(num) FILTER (WHERE key = 'kcal') END AS kcal,
         [coalesce(bool_or(type = 'NULL') FILTER (WHERE key = 'steps'), false),
          coalesce(bool_or(type = 'NULL') FILTER (WHERE key = 'kcal'), false)] AS nulls,
         max(whole) FILTER (WHERE key = 'dow') AS dow
  FROM j LEFT JOIN kv USING (request_id)
  GROUP BY j.request_id, j.subject_id, j.ok
),
validated AS (
SELECT request_id, subject_id,
       CASE WHEN NOT ok OR list_count(hrs) < 7 OR dow IS NULL OR nulls[1] OR nulls[2] THEN 'invalid_input'
            WHEN list_bool_or(list_transform(hrs, lambda x: x < 30 OR x > 130)) THEN 'hr_out_of_range'
            WHEN steps < 0 OR steps > 80000 THEN 'steps_out_of_range'
            WHEN kcal < 0 OR kcal > 5000 THEN 'kcal_out_of_range' END AS error_code,
       CASE WHEN NOT ok OR list_count(hrs) < 7 OR dow IS NULL OR nulls[1] OR nulls[2] THEN NULL
            WHEN list_bool_or(list_transform(hrs, lambda x: x < 30 OR x > 130))
              THEN 'hr' || list_position(list_transform(hrs, lambda x: x < 30 OR x > 130), true)
            WHEN steps < 0 OR steps > 80000 THEN 'steps'
            WHEN kcal < 0 OR kcal > 5000 THEN 'kcal' END AS error_field
FROM g
)"""

VALIDATE_REQUESTS_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, subject_id, error_code, error_field FROM validated"""

REQUEST_FEATURES_SQL = "WITH " + REQUESTS_CTE + """
SELECT g.request_id, g.hrs[1] AS prev1_hr, g.hrs[2] AS prev2_hr, g.hrs[3] AS prev3_hr, g.hrs[4] AS prev4_hr,
       g.hrs[5] AS prev5_hr, g.hrs[6] AS prev6_hr, g.hrs[7] AS prev7_hr,
       list_sum(g.hrs) / 7.0 AS rolling7_hr, (g.hrs[1] + g.hrs[2] + g.hrs[3]) / 3.0 AS rolling3_hr,
       sin(2 * pi() * g.dow / 7.0) AS dow_sin, cos(2 * pi() * g.dow / 7.0) AS dow_cos,
       CAST(g.dow >= 5 AS INTEGER) AS is_weekend, g.steps AS steps_today, g.kcal AS kcal_today
FROM g JOIN validated v USING (request_id) WHERE v.error_code IS NULL"""

REQUEST_ERROR_SUMMARY_SQL = "WITH " + REQUESTS_CTE + """,
first_seen AS (SELECT request_id, min(received_at) AS t FROM score_requests GROUP BY request_id)
SELECT v.subject_id, CAST(timezone('UTC', f.t) AS DATE) AS day, coalesce(v.error_code, 'ok') AS outcome,
       count(*) AS n_requests
FROM validated v JOIN first_seen f USING (request_id)
GROUP BY v.subject_id, CAST(timezone('UTC', f.t) AS DATE), coalesce(v.error_code, 'ok')"""


# More daily-table queries ------------------------------------------------------

EXCLUDED_DAYS_SQL = "WITH " + _daily_cte() + """
SELECT a.subject_id, a.date,
       CASE WHEN a.sleep_total_min < 180 THEN 'short_sleep' WHEN a.sleep_total_min > 840 THEN 'long_sleep'
            WHEN a.active_kcal IS NULL OR a.active_kcal <= 0 THEN 'no_energy' ELSE 'pruned_missing_hr' END AS reason,
       a.sleep_total_min, a.active_kcal
FROM assembled a ANTI JOIN daily d USING (subject_id, date)"""

MONTHLY_SLEEP_TRENDS_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS n_days,
       avg(sleep_score) AS mean_score, avg(sleep_total_min) AS mean_sleep_min, avg(hr_night_avg) AS mean_hr,
       avg(steps_total) AS mean_steps, avg(active_kcal) AS mean_kcal,
       avg(CASE WHEN sleep_score > med THEN 1.0 ELSE 0.0 END) AS good_share
FROM (SELECT *, median(sleep_score) OVER (PARTITION BY subject_id) AS med FROM daily)
GROUP BY subject_id, date_trunc('month', date)"""

COHORT_SLEEP_SUMMARY_SQL = "WITH " + _daily_cte() + r"""
SELECT coalesce(lower(regexp_replace(s.cohort, '^\s+|\s+$', '', 'g')), 'unknown') AS cohort, d.data_era, count(DISTINCT d.subject_id) AS n_subjects,
       count(*) AS n_days, avg(d.sleep_score) AS mean_score, avg(d.sleep_total_min) AS mean_sleep_min,
       avg(d.hr_night_avg) AS mean_hr
FROM daily d LEFT JOIN subjects s USING (subject_id)
GROUP BY coalesce(lower(regexp_replace(s.cohort, '^\s+|\s+$', '', 'g')), 'unknown'), d.data_era"""

CONSTANT_RUN_DAYS_SQL = "WITH " + _daily_cte() + """,
c AS (SELECT *, CASE WHEN hr_night_avg = lag(hr_night_avg) OVER (PARTITION BY subject_id ORDER BY date)
                      THEN 0 ELSE 1 END AS opens FROM daily),
r AS (SELECT *, sum(opens) OVER (PARTITION BY subject_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM c),
l AS (SELECT subject_id, run, count(*) AS len FROM r GROUP BY subject_id, run)
SELECT subject_id, sum(len)::BIGINT AS n_rows, count(*) FILTER (WHERE len >= 5) AS n_runs_5plus,
       coalesce(sum(len) FILTER (WHERE len >= 5), 0)::BIGINT AS rows_in_runs_5plus
FROM l GROUP BY subject_id"""

ROLLING_HEART_RATE_TREND_SQL = "WITH " + _daily_cte() + """
SELECT subject_id, date, hr_night_avg, rolling3_hr, rolling7_hr, hr_night_avg - rolling7_hr AS delta7 FROM (
  SELECT subject_id, date, hr_night_avg,
         CASE WHEN count(hr_night_avg) OVER w3 = 3 THEN avg(hr_night_avg) OVER w3 END AS rolling3_hr,
         CASE WHEN count(hr_night_avg) OVER w7 = 7 THEN avg(hr_night_avg) OVER w7 END AS rolling7_hr
  FROM daily
  WINDOW w3 AS (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

_FEATURES_CTE = """,
labelled AS (
  SELECT *, CAST(coalesce(sleep_score > median(sleep_score) OVER (PARTITION BY subject_id), false) AS INTEGER)
         AS good_night FROM daily
),
feats AS (
  SELECT subject_id, date, good_night,
         lag(hr_night_avg, 1) OVER w AS prev1_hr, lag(hr_night_avg, 2) OVER w AS prev2_hr,
         lag(hr_night_avg, 3) OVER w AS prev3_hr, lag(hr_night_avg, 4) OVER w AS prev4_hr,
         lag(hr_night_avg, 5) OVER w AS prev5_hr, lag(hr_night_avg, 6) OVER w AS prev6_hr,
         lag(hr_night_avg, 7) OVER w AS prev7_hr,
         CASE WHEN count(hr_night_avg) OVER w7 = 7 THEN avg(hr_night_avg) OVER w7 END AS rolling7_hr,
         CASE WHEN count(hr_night_avg) OVER w3 = 3 THEN avg(hr_night_avg) OVER w3 END AS rolling3_hr,
         sin(2 * pi() * day_of_week / 7.0) AS dow_sin, cos(2 * pi() * day_of_week / 7.0) AS dow_cos,
         CAST(day_of_week >= 5 AS INTEGER) AS is_weekend, steps_total AS steps_today, active_kcal AS kcal_today
  FROM labelled
  WINDOW w AS (PARTITION BY subject_id ORDER BY date),
         w3 AS (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
complete AS (
  SELECT * FROM feats WHERE COLUMNS(*) IS NOT NULL
)"""

TRAINING_FEATURES_SQL = "WITH " + _daily_cte() + _FEATURES_CTE + "\nSELECT * FROM complete"

CHRONOLOGICAL_SPLITS_SQL = "WITH " + _daily_cte() + _FEATURES_CTE + """
SELECT subject_id, date,
       CASE WHEN train <= 60 THEN 'excluded' WHEN i >= train THEN 'test'
            WHEN i >= train - greatest(60, floor(train * 0.2)) THEN 'validation' ELSE 'fit' END AS split
FROM (SELECT subject_id, date, row_number() OVER (PARTITION BY subject_id ORDER BY date) - 1 AS i,
             floor(count(*) OVER (PARTITION BY subject_id) * 0.8) AS train FROM complete)"""

NIGHT_HEART_RATE_BY_SLEEP_DATE_SQL = "WITH " + SAMPLES_CTE + """
SELECT subject_id, sleep_date,
       count(*) FILTER (WHERE local_hour >= 22 OR local_hour < 6) AS n_night,
       CASE WHEN count(*) FILTER (WHERE local_hour >= 22 OR local_hour < 6) >= 3
            THEN CAST(avg(CAST(value_num AS DECIMAL(24, 10))) FILTER (WHERE local_hour >= 22 OR local_hour < 6) AS DOUBLE)
       END AS hr_night_avg
FROM (SELECT *, CASE WHEN local_hour < 12 THEN local_date - INTERVAL 1 DAY ELSE local_date END::DATE AS sleep_date
      FROM samples WHERE record_type = 'HKQuantityTypeIdentifierHeartRate' AND value_num IS NOT NULL AND value_num <= 220)
GROUP BY subject_id, sleep_date"""

NIGHTLY_SLEEP_DETAIL_SQL = "WITH " + SEGMENTS_CTE + """,
g AS (
  SELECT subject_id, sleep_date,
         coalesce(sum(minutes) FILTER (WHERE stage_group = 'core'), 0) AS core_only,
         count(*) FILTER (WHERE stage_group = 'core') AS core_n,
         coalesce(sum(minutes) FILTER (WHERE stage_group = 'legacy'), 0) AS legacy_min,
         coalesce(sum(minutes) FILTER (WHERE stage_group = 'awake'), 0) AS awake_min,
         coalesce(sum(minutes) FILTER (WHERE stage_group = 'inbed'), 0) AS inbed_min
  FROM islands GROUP BY subject_id, sleep_date
)
SELECT n.subject_id, n.sleep_date, n.sleep_total_min,
       CASE WHEN n.sleep_deep_min + n.sleep_rem_min > 0
            THEN greatest(0, n.sleep_total_min - n.sleep_deep_min - n.sleep_rem_min)
            WHEN coalesce(g.core_n, 0) > 0 THEN g.core_only ELSE coalesce(g.legacy_min, 0) END AS core_min,
       coalesce(g.awake_min, 0) AS awake_min, coalesce(g.inbed_min, 0) AS inbed_min,
       n.sleep_total_min + coalesce(g.awake_min, 0)
         + CASE WHEN coalesce(g.inbed_min, 0) > 3 * n.sleep_total_min AND n.sleep_total_min > 0
                THEN 0 ELSE coalesce(g.inbed_min, 0) END AS time_in_bed_min
FROM nightly n LEFT JOIN g USING (subject_id, sleep_date)"""

# Record inventories -------------------------------------------------------------

RECORD_TYPE_COUNTS_SQL = "WITH " + SAMPLES_CTE + rf""",
bad AS (
  SELECT subject_id, record_type, count(*) AS n_invalid FROM (
    SELECT *, CASE WHEN regexp_full_match(start_date, '{_TS}')
                   THEN epoch(try_strptime(start_date, '%Y-%m-%d %H:%M:%S %z')) END AS s,
              CASE WHEN regexp_full_match(end_date, '{_TS}')
                   THEN epoch(try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z')) END AS e
    FROM health_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
  WHERE s IS NULL OR (end_date IS NOT NULL AND e IS NULL) OR e < s
  GROUP BY subject_id, record_type
),
smp AS (SELECT subject_id, record_type, count(*) AS n_samples, min(local_date) AS first_date,
               max(local_date) AS last_date FROM samples GROUP BY subject_id, record_type)
SELECT r.subject_id, r.record_type, r.n_rows, r.n_records, coalesce(s.n_samples, 0) AS n_samples,
       coalesce(b.n_invalid, 0) AS n_invalid, s.first_date, s.last_date
FROM (SELECT subject_id, record_type, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
      FROM health_records GROUP BY subject_id, record_type) r
LEFT JOIN smp s USING (subject_id, record_type) LEFT JOIN bad b USING (subject_id, record_type)"""

CROSS_EXPORT_DUPLICATES_SQL = "WITH " + SAMPLES_CTE + """
SELECT subject_id, record_type, source, ts_start, ts_end, value_raw, count(DISTINCT export_id) AS n_exports,
       count(DISTINCT record_id) AS n_records, min(export_id) AS first_export_id, max(export_id) AS last_export_id
FROM parsed WHERE ts_start IS NOT NULL
GROUP BY subject_id, record_type, source, ts_start, ts_end, value_raw
HAVING count(DISTINCT export_id) >= 2"""

LATE_SYNCED_RECORDS_SQL = rf"""
WITH one AS (SELECT * FROM health_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
t AS (
  SELECT export_id, subject_id,
         CASE WHEN regexp_full_match(creation_date, '{_TS}')
              THEN epoch(try_strptime(creation_date, '%Y-%m-%d %H:%M:%S %z')) END
       - CASE WHEN regexp_full_match(end_date, '{_TS}')
              THEN epoch(try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z')) END AS lag_sec
  FROM one
)
SELECT export_id, subject_id, count(*) AS n_records, count(*) FILTER (WHERE lag_sec > 86400) AS n_late,
       max(lag_sec) AS max_lag_sec, count(*) FILTER (WHERE lag_sec > 86400) / count(*) AS late_share
FROM t WHERE lag_sec IS NOT NULL GROUP BY export_id, subject_id
"""

SOURCE_INVENTORY_SQL = "WITH " + SAMPLES_CTE + """
SELECT subject_id, source, count(*) AS n_samples, count(DISTINCT local_date) AS n_days, min(local_date) AS first_date,
       max(local_date) AS last_date, list_sort(list_distinct(list(record_type))) AS record_types,
       coalesce(contains(lower(source), 'watch'), false) AS is_watch
FROM samples GROUP BY subject_id, source"""

DAILY_CORRELATIONS_SQL = "WITH " + _daily_cte() + """,
long AS (
  SELECT subject_id, date, unnest(['sleep_score', 'sleep_total_min', 'hr_night_avg', 'steps_total', 'active_kcal',
                                   'sleep_deep_min', 'sleep_rem_min', 'sleep_awakenings', 'data_era']) AS m,
         unnest([sleep_score, sleep_total_min, hr_night_avg, steps_total, active_kcal, sleep_deep_min,
                 sleep_rem_min, CAST(sleep_awakenings AS DOUBLE), CAST(data_era AS DOUBLE)]) AS v
  FROM daily
),
pairs AS (
  SELECT a.subject_id, a.m AS measure_a, b.m AS measure_b, a.v AS x, b.v AS y
  FROM long a JOIN long b ON a.subject_id = b.subject_id AND a.date = b.date
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
all_pairs AS (
  SELECT DISTINCT l1.subject_id, l1.m AS measure_a, l2.m AS measure_b
  FROM long l1 JOIN long l2 ON l1.subject_id = l2.subject_id AND l1.date = l2.date
)
SELECT p.subject_id, p.measure_a, p.measure_b,
       CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN CASE WHEN p.measure_a = p.measure_b THEN 1.0 ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END
       END AS correlation
FROM all_pairs p LEFT JOIN pairs q USING (subject_id, measure_a, measure_b)
GROUP BY p.subject_id, p.measure_a, p.measure_b"""

BED_AND_WAKE_TIMES_SQL = "WITH " + SEGMENTS_CTE + """,
per AS (
  SELECT subject_id, sleep_date, stage_group, min(island_start) AS s, max(island_end) AS e, count(*) AS n
  FROM islands WHERE stage_group IN ('asleep', 'legacy') GROUP BY subject_id, sleep_date, stage_group
)
SELECT subject_id, sleep_date, timezone('Europe/Prague', to_timestamp(s)) AS onset,
       timezone('Europe/Prague', to_timestamp(e)) AS wake, (e - s) / 60.0 AS span_min, n AS n_islands
FROM per p
WHERE stage_group = 'asleep' OR NOT EXISTS (
  SELECT 1 FROM per q WHERE q.subject_id = p.subject_id AND q.sleep_date = p.sleep_date AND q.stage_group = 'asleep')"""


EXPORT_COVERAGE_SQL = "WITH " + SAMPLES_CTE + """,
rec AS (
  SELECT *, CAST(timezone('Europe/Prague', to_timestamp(ts_start)) AS DATE) AS d
  FROM parsed WHERE ts_start IS NOT NULL QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY export_id) = 1
),
ex AS (
  SELECT export_id, subject_id, exported_at,
         lag(export_id) OVER (PARTITION BY subject_id ORDER BY exported_at, export_id) AS prev
  FROM exports
),
keys AS (SELECT DISTINCT export_id, subject_id, record_type, source, ts_start, ts_end, value_raw FROM rec),
flagged AS (
  SELECT r.export_id, r.d, k.export_id IS NOT NULL AS overlap,
         row(r.record_type, r.source, r.ts_start, r.ts_end, r.value_raw) AS measurement
  FROM rec r JOIN ex e ON e.export_id = r.export_id
  LEFT JOIN keys k ON k.export_id = e.prev AND k.subject_id = r.subject_id AND k.record_type = r.record_type
       AND k.source = r.source AND k.ts_start = r.ts_start AND k.ts_end IS NOT DISTINCT FROM r.ts_end
       AND k.value_raw IS NOT DISTINCT FROM r.value_raw
)
SELECT f.export_id, e.subject_id, e.exported_at, min(f.d) AS first_date, max(f.d) AS last_date,
       count(*) AS n_records, count(DISTINCT f.measurement) FILTER (WHERE f.overlap) AS overlap_records
FROM flagged f JOIN ex e USING (export_id)
GROUP BY f.export_id, e.subject_id, e.exported_at"""


DAILY_BUILD_SUMMARY_SQL = "WITH " + _daily_cte() + """,
seg_n AS (SELECT subject_id, count(*) AS raw_sleep_segments FROM segments GROUP BY subject_id),
night_n AS (SELECT subject_id, count(*) AS aggregated_days FROM nightly GROUP BY subject_id),
clean_n AS (SELECT subject_id, count(*) AS clean_days, count(*) FILTER (WHERE data_era = 0) AS era0_days,
                   count(*) FILTER (WHERE data_era = 1) AS era1_days, count(*) FILTER (WHERE hr_imputed) AS imputed_days
            FROM hr_filled GROUP BY subject_id),
miss_n AS (SELECT subject_id, count(*) FILTER (WHERE hr_night_avg IS NULL) AS missing_hr_days FROM plausible GROUP BY subject_id)
SELECT s.subject_id, s.raw_sleep_segments, coalesce(n.aggregated_days, 0) AS aggregated_days,
       coalesce(c.clean_days, 0) AS clean_days, coalesce(c.era0_days, 0) AS era0_days,
       coalesce(c.era1_days, 0) AS era1_days, coalesce(m.missing_hr_days, 0) AS missing_hr_days,
       coalesce(b.budget, 0) AS removable_days, coalesce(c.imputed_days, 0) AS imputed_days,
       100.0 * coalesce(c.imputed_days, 0) / nullif(c.clean_days, 0) AS imputed_pct, 14 AS n_features
FROM seg_n s LEFT JOIN night_n n USING (subject_id) LEFT JOIN clean_n c USING (subject_id)
LEFT JOIN miss_n m USING (subject_id) LEFT JOIN budgets b USING (subject_id)"""


SLEEP_REGULARITY_SQL = """
SELECT subject_id, week_start, count(*) AS n_nights,
       avg(onset_min) AS mean_onset_min, stddev_samp(onset_min) AS sd_onset_min,
       avg(wake_min) AS mean_wake_min, stddev_samp(wake_min) AS sd_wake_min,
       avg(span_min) AS mean_span_min, stddev_samp(span_min) AS sd_span_min
FROM (
  SELECT subject_id, CAST(date_trunc('week', sleep_date) AS DATE) AS week_start,
         (epoch(onset) - epoch(sleep_date + INTERVAL 12 HOUR)) / 60.0 AS onset_min,
         (epoch(wake) - epoch(sleep_date + INTERVAL 12 HOUR)) / 60.0 AS wake_min, span_min
  FROM (""" + BED_AND_WAKE_TIMES_SQL + """) bw
)
GROUP BY subject_id, week_start"""


def _field_regex(d: str) -> str:
    return '(?:^|' + d + ')("(?:[^"]|"")*"|[^' + d + ']*)'


CSV_DIALECTS_SQL = rf"""
WITH clean AS (
  SELECT upload_id, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{{FEFF}}', '') AS line
  FROM upload_lines
),
hdr AS (
  SELECT upload_id,
         CASE WHEN len(regexp_extract_all(line, '{_field_regex(",")}', 1)) >= 3 THEN ','
              WHEN len(regexp_extract_all(line, '{_field_regex(";")}', 1)) >= 3 THEN ';'
              WHEN len(regexp_extract_all(line, '{_field_regex(chr(9))}', 1)) >= 3 THEN chr(9) END AS d,
         line AS header
  FROM clean WHERE line_no = 0
),
named AS (
  SELECT upload_id, d,
         list_transform(regexp_extract_all(header, '(?:^|' || d || ')("(?:[^"]|"")*"|[^' || d || ']*)', 1),
                        lambda x: CASE WHEN regexp_full_match(x, '".*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS names
  FROM hdr WHERE d IS NOT NULL
),
lowered AS (
  SELECT *, list_transform(names, lambda x: lower(trim(x))) AS low FROM named
),
roled AS (
  SELECT *, list_transform(low, lambda x, i: CASE WHEN contains(x, 'start') THEN 'ts_start'
                                 WHEN i = list_position(list_transform(low, lambda y: NOT contains(y, 'start') AND contains(y, 'end')), true) THEN 'ts_end'
                                 WHEN contains(x, 'duration') THEN 'duration_sec'
                                 WHEN x = 'value' THEN 'value'
                                 WHEN contains(x, 'source') THEN 'source' END) AS roles
  FROM lowered
),
pos AS (
  SELECT upload_id, d, names, len(names) AS n_header,
         coalesce(list_position(roles, 'ts_start'), 0) AS p_start, coalesce(list_position(roles, 'ts_end'), 0) AS p_end,
         coalesce(list_position(roles, 'duration_sec'), 0) AS p_dur, coalesce(list_position(roles, 'value'), 0) AS p_val,
         coalesce(list_position(roles, 'source'), 0) AS p_src
  FROM roled
),
data AS (
  SELECT c.upload_id, c.line_no, regexp_extract_all(c.line, '(?:^|' || p.d || ')("(?:[^"]|"")*"|[^' || p.d || ']*)', 1) AS f,
         c.line, p.n_header, p.p_start, p.p_end, p.p_dur, p.p_val, p.p_src
  FROM clean c JOIN pos p USING (upload_id) WHERE c.line_no > 0
),
loaded AS (
  SELECT upload_id, count(*) AS n_rows FROM data
  WHERE line <> '' AND len(f) >= n_header AND p_start > 0
    AND regexp_full_match(regexp_replace(
          CASE WHEN regexp_full_match(f[p_start], '".*"') THEN replace(f[p_start][2:-2], '""', '"') ELSE f[p_start] END,
          '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  GROUP BY upload_id
),
counted AS (SELECT upload_id, count(*) FILTER (WHERE line_no > 0) AS n_lines FROM clean GROUP BY upload_id)
SELECT u.upload_id,
       CASE h.d WHEN ',' THEN 'comma' WHEN ';' THEN 'semicolon' WHEN chr(9) THEN 'tab' END AS delimiter,
       CASE WHEN p.p_start > 0 THEN p.names[p.p_start] END AS ts_start_col,
       CASE WHEN p.p_end > 0 THEN p.names[p.p_end] END AS ts_end_col,
       CASE WHEN p.p_dur > 0 THEN p.names[p.p_dur] END AS duration_col,
       CASE WHEN p.p_val > 0 THEN p.names[p.p_val] END AS value_col,
       CASE WHEN p.p_src > 0 THEN p.names[p.p_src] END AS source_col,
       coalesce(c.n_lines, 0) AS n_lines, coalesce(l.n_rows, 0) AS n_rows,
       coalesce(c.n_lines, 0) - coalesce(l.n_rows, 0) AS n_rejected
FROM uploads u LEFT JOIN hdr h USING (upload_id) LEFT JOIN pos p USING (upload_id)
LEFT JOIN counted c USING (upload_id) LEFT JOIN loaded l USING (upload_id)
"""


_CSV_CTE = CSV_DIALECTS_SQL.split("loaded AS (")[0]


def _csv_field(p: str) -> str:
    return (f"CASE WHEN {p} > 0 THEN CASE WHEN regexp_full_match(f[{p}], '\".*\"') "
            f"THEN replace(f[{p}][2:-2], '\"\"', '\"') ELSE f[{p}] END END")


def _csv_number(p: str) -> str:
    t = f"regexp_replace({_csv_field(p)}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END"


LOAD_CSV_UPLOADS_SQL = _CSV_CTE + f"""parsed AS (
  SELECT upload_id, CAST(line_no AS BIGINT) AS record_seq, {_csv_number("p_start")} AS ts_start,
         {_csv_number("p_end")} AS ts_end, {_csv_number("p_dur")} AS duration_sec,
         {_csv_field("p_val")} AS value_raw, {_csv_number("p_val")} AS value_num, {_csv_field("p_src")} AS source
  FROM data WHERE line <> '' AND len(f) >= n_header
)
SELECT p.upload_id, u.subject_id, u.record_type, p.record_seq, p.ts_start, p.ts_end, p.duration_sec,
       p.value_raw, p.value_num, p.source
FROM parsed p JOIN uploads u USING (upload_id) WHERE p.ts_start IS NOT NULL"""


PARSE_REQUESTS_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, ok AS parse_ok,
       CASE WHEN ok THEN hrs[1] END AS hr1, CASE WHEN ok THEN hrs[2] END AS hr2, CASE WHEN ok THEN hrs[3] END AS hr3,
       CASE WHEN ok THEN hrs[4] END AS hr4, CASE WHEN ok THEN hrs[5] END AS hr5, CASE WHEN ok THEN hrs[6] END AS hr6,
       CASE WHEN ok THEN hrs[7] END AS hr7, CASE WHEN ok THEN steps END AS steps, CASE WHEN ok THEN kcal END AS kcal,
       CASE WHEN ok THEN CAST(dow AS INTEGER) END AS dow,
       CASE WHEN ok THEN CAST(7 - list_count(hrs) AS INTEGER) END AS hr_missing
FROM g"""


ORACLES = {
    "record_times": RECORD_TIMES_SQL,
    "invalid_records": INVALID_RECORDS_SQL,
    "extract_samples": EXTRACT_SAMPLES_SQL,
    "sleep_stage_codes": SLEEP_STAGE_CODES_SQL,
    "sleep_segments": SLEEP_SEGMENTS_SQL,
    "sleep_interval_islands": SLEEP_INTERVAL_ISLANDS_SQL,
    "nightly_sleep": NIGHTLY_SLEEP_SQL,
    "daily_steps": DAILY_STEPS_SQL,
    "daily_active_energy": DAILY_ACTIVE_ENERGY_SQL,
    "night_heart_rate": NIGHT_HEART_RATE_SQL,
    "frozen_heart_rate_days": FROZEN_HEART_RATE_DAYS_SQL,
    "assemble_daily": ASSEMBLE_DAILY_SQL,
    "night_scores": NIGHT_SCORES_SQL,
    "missing_hr_blocks": MISSING_HR_BLOCKS_SQL,
    "hr_pruning_plan": HR_PRUNING_PLAN_SQL,
    "hr_imputation_counts": HR_IMPUTATION_COUNTS_SQL,
    "subject_medians": SUBJECT_MEDIANS_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "good_night_labels": GOOD_NIGHT_LABELS_SQL,
    "score_timeline": SCORE_TIMELINE_SQL,
    "excluded_days": EXCLUDED_DAYS_SQL,
    "monthly_sleep_trends": MONTHLY_SLEEP_TRENDS_SQL,
    "cohort_sleep_summary": COHORT_SLEEP_SUMMARY_SQL,
    "constant_run_days": CONSTANT_RUN_DAYS_SQL,
    "rolling_heart_rate_trend": ROLLING_HEART_RATE_TREND_SQL,
    "training_features": TRAINING_FEATURES_SQL,
    "chronological_splits": CHRONOLOGICAL_SPLITS_SQL,
    "night_heart_rate_by_sleep_date": NIGHT_HEART_RATE_BY_SLEEP_DATE_SQL,
    "nightly_sleep_detail": NIGHTLY_SLEEP_DETAIL_SQL,
    "record_type_counts": RECORD_TYPE_COUNTS_SQL,
    "cross_export_duplicates": CROSS_EXPORT_DUPLICATES_SQL,
    "late_synced_records": LATE_SYNCED_RECORDS_SQL,
    "source_inventory": SOURCE_INVENTORY_SQL,
    "daily_correlations": DAILY_CORRELATIONS_SQL,
    "bed_and_wake_times": BED_AND_WAKE_TIMES_SQL,
    "export_coverage": EXPORT_COVERAGE_SQL,
    "daily_build_summary": DAILY_BUILD_SUMMARY_SQL,
    "sleep_regularity": SLEEP_REGULARITY_SQL,
    "csv_dialects": CSV_DIALECTS_SQL,
    "load_csv_uploads": LOAD_CSV_UPLOADS_SQL,
}
