"""DuckDB SQL stating what the core jobs return, over tables registered as views by their names.

These are independent restatements of the cleaning, staging, join and
report rules, used by the tests to check the Spark jobs. Each constant is
named for what it computes.
"""

from __future__ import annotations

from crashlake.layout import CRASH_FIELDS, PEOPLE_FIELDS

_NUMERIC = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
_US = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) (AM|PM)"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_NUMERIC}') THEN try_cast(trim({col}) AS DOUBLE) END"


def _label(col: str) -> str:
    return f"coalesce(nullif({col}, ''), 'No Data')"


_US_PARTS = f"regexp_extract(crash_date, '^{_US}$', ['mo','d','y','h','mi','s','ap'])"

# Staged people: every row of files whose crash dates all parse strictly, date parsed.
PEOPLE_STAGING_SQL_CTE = f"""
parsed_people AS (
  SELECT *, {_US_PARTS} AS g FROM person_export
),
dated_people AS (
  SELECT * EXCLUDE (g),
    CASE WHEN crash_date IS NOT NULL AND regexp_full_match(crash_date, '{_US}')
           AND try_cast(g.h AS INT) BETWEEN 1 AND 12 AND try_cast(g.mi AS INT) <= 59 AND try_cast(g.s AS INT) <= 59
           AND try_cast(g.y || '-' || lpad(g.mo, 2, '0') || '-' || lpad(g.d, 2, '0') AS DATE) IS NOT NULL
         THEN make_timestamp(try_cast(g.y AS BIGINT), try_cast(g.mo AS BIGINT), try_cast(g.d AS BIGINT),
                             try_cast(g.h AS BIGINT) % 12 + CASE WHEN g.ap = 'PM' THEN 12 ELSE 0 END,
                             try_cast(g.mi AS BIGINT), try_cast(g.s AS DOUBLE))
    END AS ts
  FROM parsed_people
),
people_staging AS (
  SELECT * EXCLUDE (crash_date, ts), ts AS crash_date FROM dated_people
  WHERE source_file NOT IN (SELECT source_file FROM dated_people WHERE ts IS NULL)
)"""

CLEAN_CRASHES_SQL_CTE = f"""
clean_crashes AS (
  SELECT crash_record_id,
    CASE WHEN regexp_full_match(crash_date, '{_ISO}') THEN try_cast(replace(crash_date, 'T', ' ') AS TIMESTAMP) END
      AS crash_date,
    coalesce(try_cast(trunc({_num('crash_hour')}) AS INTEGER), -1) AS crash_hour,
    {_label('weather_condition')} AS weather_condition,
    {_label('lighting_condition')} AS lighting_condition,
    {_label('prim_contributory_cause')} AS prim_contributory_cause,
    {_label('location')} AS location,
    coalesce({_num('latitude')}, -1.0) AS latitude,
    coalesce({_num('longitude')}, -1.0) AS longitude
  FROM crash_staging WHERE crash_date >= '2024-01-01T00:00:00'
)"""

CLEAN_PEOPLE_SQL_CTE = f"""
clean_people AS (
  SELECT nullif(crash_record_id, '') AS crash_record_id,
    coalesce({_num('age')}, -1.0) AS age,
    {_label('sex')} AS sex,
    {_label('injury_classification')} AS injury_classification,
    {_label('safety_equipment')} AS safety_equipment,
    {_label('airbag_deployed')} AS airbag_deployed,
    {_label('driver_action')} AS driver_action,
    {_label('physical_condition')} AS physical_condition,
    {_label('cell_phone_use')} AS cell_phone_use
  FROM people_staging WHERE crash_date >= TIMESTAMP '2024-01-01 00:00:00'
)"""

FACT_SQL_CTE = """
fact AS (
  SELECT c.*, p.age, p.sex, p.injury_classification, p.safety_equipment, p.airbag_deployed,
         p.driver_action, p.physical_condition, p.cell_phone_use
  FROM clean_crashes c LEFT JOIN clean_people p ON c.crash_record_id = p.crash_record_id
)"""

_WITH_FACT = "WITH " + ",".join([PEOPLE_STAGING_SQL_CTE, CLEAN_CRASHES_SQL_CTE, CLEAN_PEOPLE_SQL_CTE, FACT_SQL_CTE])

CLEAN_CRASHES_SQL = "WITH " + CLEAN_CRASHES_SQL_CTE + " SELECT * FROM clean_crashes"
INGEST_PEOPLE_EXPORT_SQL = (
    "WITH " + PEOPLE_STAGING_SQL_CTE + """
SELECT source_file, line_no, person_id, person_type, crash_record_id, vehicle_id, crash_date, seat_no,
       city, state, zipcode, sex, age, drivers_license_state, drivers_license_class, safety_equipment,
       airbag_deployed, ejection, injury_classification, hospital, ems_agency, driver_action,
       driver_vision, physical_condition, pedpedal_action, bac_result, bac_result_value, cell_phone_use
FROM people_staging"""
)
CLEAN_PEOPLE_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + "," + CLEAN_PEOPLE_SQL_CTE + " SELECT * FROM clean_people"
FACT_TABLE_SQL = _WITH_FACT + " SELECT * FROM fact"

REPORT_BY_HOUR_SQL = _WITH_FACT + """
SELECT coalesce(crash_hour, -1) AS crash_hour, count(*)::BIGINT AS num_crashes FROM fact GROUP BY 1 ORDER BY 1"""

REPORT_BY_HOUR_DISTINCT_CRASHES_SQL = _WITH_FACT + """
SELECT coalesce(crash_hour, -1) AS crash_hour, count(DISTINCT crash_record_id)::BIGINT AS num_crashes,
       count(*)::BIGINT AS num_rows FROM fact GROUP BY 1 ORDER BY 1"""

REPORT_BY_WEEKDAY_HOUR_SQL = _WITH_FACT + """
SELECT CAST(dayofweek(crash_date) + 1 AS INTEGER) AS day_of_week, coalesce(crash_hour, -1) AS crash_hour,
       count(*)::BIGINT AS num_rows FROM fact GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"""

INJURY_SEVERITY_BY_CAUSE_SQL = _WITH_FACT + """
SELECT prim_contributory_cause, count(*)::BIGINT AS people,
       count(*) FILTER (WHERE injury_classification IN ('FATAL', 'INCAPACITATING INJURY'))::BIGINT AS severe,
       count(*) FILTER (WHERE injury_classification IN ('FATAL', 'INCAPACITATING INJURY')) / count(*) AS severe_share
FROM fact WHERE injury_classification IS NOT NULL GROUP BY 1 ORDER BY 4 DESC, 2 DESC, 1"""

REPORT_PERSON_TYPE_INJURY_SQL = "WITH " + ",".join([PEOPLE_STAGING_SQL_CTE, CLEAN_CRASHES_SQL_CTE]) + """
, typed_people AS (
  SELECT nullif(crash_record_id, '') AS crash_record_id,
         coalesce(nullif(injury_classification, ''), 'No Data') AS injury_classification,
         coalesce(nullif(person_type, ''), 'No Data') AS person_type
  FROM people_staging WHERE crash_date >= TIMESTAMP '2024-01-01 00:00:00'
)
SELECT p.person_type, p.injury_classification, count(*)::BIGINT AS cases
FROM clean_crashes c JOIN typed_people p ON c.crash_record_id = p.crash_record_id
GROUP BY 1, 2 ORDER BY 1, 2"""

REPORT_AGE_SEX_INJURY_SQL = _WITH_FACT + """
SELECT age, sex, injury_classification, count(*)::BIGINT AS cases FROM fact
WHERE injury_classification IS NOT NULL AND sex IN ('M', 'F') AND age IS NOT NULL AND age <> -1
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

AGE_VALUES_BY_SEX_SQL = _WITH_FACT + """
SELECT DISTINCT sex, age FROM fact
WHERE injury_classification IS NOT NULL AND sex IN ('M', 'F') AND age IS NOT NULL AND age <> -1
ORDER BY 1, 2"""

REPORT_SAFETY_SQL = _WITH_FACT + """
SELECT safety_equipment, airbag_deployed, injury_classification, count(*)::BIGINT AS cases FROM fact
WHERE injury_classification IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

REPORT_SAFETY_STACKED_SQL = _WITH_FACT + """
SELECT safety_equipment, airbag_deployed, count(*)::BIGINT AS cases FROM fact
WHERE injury_classification IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

REPORT_ENVIRONMENT_SQL = _WITH_FACT + """
SELECT weather_condition, lighting_condition, count(*)::BIGINT AS num_crashes FROM fact GROUP BY 1, 2 ORDER BY 1, 2"""

REPORT_CAUSES_SQL = _WITH_FACT + """
SELECT prim_contributory_cause, driver_action, physical_condition, count(*)::BIGINT AS num_cases FROM fact
GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST"""

_CAUSES_CTE = """, causes AS (
  SELECT prim_contributory_cause, driver_action, physical_condition, count(*) AS num_cases FROM fact GROUP BY 1, 2, 3
)"""

REPORT_CAUSE_FREQUENCY_SQL = _WITH_FACT + _CAUSES_CTE + """
SELECT prim_contributory_cause, count(*)::BIGINT AS num_combinations, sum(num_cases)::BIGINT AS num_cases
FROM causes WHERE prim_contributory_cause IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"""

REPORT_ACTION_CONDITION_PIVOT_SQL = _WITH_FACT + _CAUSES_CTE + """,
known AS (SELECT * FROM causes WHERE driver_action IS NOT NULL AND physical_condition IS NOT NULL),
a AS (SELECT DISTINCT driver_action FROM known),
b AS (SELECT DISTINCT physical_condition FROM known)
SELECT a.driver_action, b.physical_condition, coalesce(sum(k.num_cases), 0)::BIGINT AS num_cases
FROM a CROSS JOIN b LEFT JOIN known k
  ON k.driver_action = a.driver_action AND k.physical_condition = b.physical_condition
GROUP BY 1, 2 ORDER BY 1, 2"""

REPORT_CELL_PHONE_SQL = _WITH_FACT + """
SELECT coalesce(cell_phone_use, 'Unknown') AS cell_phone_use, count(*)::BIGINT AS num_cases FROM fact
GROUP BY cell_phone_use ORDER BY cell_phone_use IS NULL, cell_phone_use"""

REPORT_GEO_POINTS_SQL = _WITH_FACT + " SELECT latitude, longitude, location FROM fact"

REPORT_GEO_WEIGHTED_SQL = _WITH_FACT + """
SELECT latitude, longitude, location, count(*)::BIGINT AS num_rows FROM fact GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

TOP_LOCATIONS_SQL = _WITH_FACT + """, g AS (
  SELECT latitude, longitude, location, count(*)::BIGINT AS num_rows FROM fact GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY num_rows DESC, latitude, longitude, location) AS INTEGER) AS rank,
       latitude, longitude, location, num_rows
FROM g ORDER BY num_rows DESC, latitude, longitude, location LIMIT 20"""

REPORT_TOTALS_CHECK_SQL = _WITH_FACT + """
SELECT count(*)::BIGINT AS fact_rows, count(*)::BIGINT AS by_hour, count(*)::BIGINT AS environment,
       count(*)::BIGINT AS causes, count(*)::BIGINT AS cell_phone, count(*)::BIGINT AS geo FROM fact"""

AGE_QUARTILES_BY_INJURY_SQL = _WITH_FACT + """, known AS (
  SELECT injury_classification, age FROM fact WHERE injury_classification IS NOT NULL AND age >= 0
), ranked AS (
  SELECT injury_classification, age,
         row_number() OVER (PARTITION BY injury_classification ORDER BY age) AS k,
         count(*) OVER (PARTITION BY injury_classification) AS n
  FROM known
)
SELECT injury_classification, max(n)::BIGINT AS people,
       min(age) FILTER (WHERE k = ceil(0.25 * n)) AS p25,
       min(age) FILTER (WHERE k = ceil(0.5 * n)) AS p50,
       min(age) FILTER (WHERE k = ceil(0.75 * n)) AS p75
FROM ranked GROUP BY 1 ORDER BY 1"""

CRASHES_WITHOUT_PEOPLE_SQL = _WITH_FACT + """
SELECT crash_record_id, count(*)::BIGINT AS docs FROM clean_crashes c
WHERE crash_record_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_people p WHERE p.crash_record_id = c.crash_record_id)
GROUP BY 1"""

PEOPLE_WITHOUT_CRASH_SQL = _WITH_FACT + """
SELECT crash_record_id, count(*)::BIGINT AS num_people FROM clean_people p
WHERE NOT EXISTS (SELECT 1 FROM clean_crashes c WHERE c.crash_record_id = p.crash_record_id)
GROUP BY 1"""

PEOPLE_PER_CRASH_HISTOGRAM_SQL = _WITH_FACT + """, n AS (
  SELECT (SELECT count(*) FROM clean_people p WHERE p.crash_record_id = c.crash_record_id) AS people_count
  FROM clean_crashes c
)
SELECT people_count::BIGINT AS people_count, count(*)::BIGINT AS num_crash_rows FROM n GROUP BY 1 ORDER BY 1"""

CRASH_DATE_ANOMALIES_SQL = f"""
SELECT doc_id, crash_record_id, crash_date FROM crash_staging
WHERE crash_date >= '2024-01-01T00:00:00'
  AND NOT coalesce(regexp_full_match(crash_date, '{_ISO}')
                   AND try_cast(replace(crash_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)"""

PEOPLE_DATE_VIOLATIONS_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + """
SELECT source_file, line_no, person_id, crash_date FROM dated_people WHERE ts IS NULL"""

PEOPLE_FILE_AUDIT_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + """
SELECT source_file, count(*)::BIGINT AS rows, count(*) FILTER (WHERE ts IS NULL)::BIGINT AS bad_dates,
       count(*) FILTER (WHERE ts IS NULL) = 0 AS accepted,
       CASE WHEN count(*) FILTER (WHERE ts IS NULL) = 0 THEN count(*) ELSE 0 END::BIGINT AS staged_rows,
       CASE WHEN count(*) FILTER (WHERE ts IS NULL) = 0
            THEN count(*) FILTER (WHERE ts >= TIMESTAMP '2024-01-01 00:00:00') ELSE 0 END::BIGINT AS since_cutoff
FROM dated_people GROUP BY 1"""

PROFILE_STAGING_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + """
SELECT 'crashes' AS collection, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE crash_date >= '2024-01-01T00:00:00')::BIGINT AS rows_since_cutoff FROM crash_staging
UNION ALL
SELECT 'people', count(*)::BIGINT,
       count(*) FILTER (WHERE crash_date >= TIMESTAMP '2024-01-01 00:00:00')::BIGINT FROM people_staging"""

_EXPORT_FIRST = """
WITH bad_files AS (
  SELECT DISTINCT source_file FROM crash_export
  WHERE cells IS NULL OR len(cells) = 0 OR cells[1] IS NULL
), accepted AS (
  SELECT source_file, entry_pos, cells, cells[1] AS row_id FROM crash_export
  WHERE source_file NOT IN (SELECT source_file FROM bad_files)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY source_file, entry_pos) AS rn FROM accepted
), fresh AS (
  SELECT * FROM ranked WHERE rn = 1 AND row_id NOT IN (SELECT doc_id FROM crash_staging)
)"""

EXPORT_FILE_AUDIT_SQL = _EXPORT_FIRST + """, tagged AS (
  SELECT a.source_file, a.row_id IN (SELECT doc_id FROM crash_staging) AS staged,
         (a.source_file, a.entry_pos) IN (SELECT (source_file, entry_pos) FROM fresh) AS is_new
  FROM accepted a
)
SELECT e.source_file, count(*)::BIGINT AS entries,
       e.source_file NOT IN (SELECT source_file FROM bad_files) AS accepted,
       coalesce(max(t.new_docs), 0)::BIGINT AS new_docs,
       CASE WHEN e.source_file IN (SELECT source_file FROM bad_files) THEN 0
            ELSE count(*) - coalesce(max(t.new_docs), 0) - coalesce(max(t.already), 0) END::BIGINT AS repeats,
       coalesce(max(t.already), 0)::BIGINT AS already_staged
FROM crash_export e LEFT JOIN (
  SELECT source_file, count(*) FILTER (WHERE is_new) AS new_docs, count(*) FILTER (WHERE staged) AS already
  FROM tagged GROUP BY 1
) t USING (source_file)
GROUP BY e.source_file"""

_DOC_FIELDS = ", ".join(
    ["row_id AS doc_id"] + [f"cells[{i + 1}] AS {name}" for i, name in enumerate(CRASH_FIELDS)]
)
INGEST_CRASH_EXPORT_SQL = _EXPORT_FIRST + f" SELECT {_DOC_FIELDS} FROM fresh"
RESUME_CRASH_INGEST_SQL = (
    _EXPORT_FIRST + f" SELECT * FROM crash_staging UNION ALL SELECT {_DOC_FIELDS} FROM fresh"
)

# Crash staging after the export load: staging plus the first new entry per row_id.
RESUMED_STAGING_SQL_CTE = _EXPORT_FIRST[len("\nWITH "):] + f""",
resumed_staging AS (SELECT * FROM crash_staging UNION ALL SELECT {_DOC_FIELDS} FROM fresh)"""

FULL_RUN_FACT_SQL = (
    "WITH "
    + ",".join([
        RESUMED_STAGING_SQL_CTE,
        PEOPLE_STAGING_SQL_CTE,
        CLEAN_CRASHES_SQL_CTE.replace("FROM crash_staging WHERE", "FROM resumed_staging WHERE"),
        CLEAN_PEOPLE_SQL_CTE,
        FACT_SQL_CTE,
    ])
    + " SELECT * FROM fact"
)

CRASH_CONFLICTING_VERSIONS_SQL = f"""
WITH occurrences AS (
  SELECT row_id, [{", ".join(CRASH_FIELDS)}] AS version, true AS staged FROM crash_staging
  UNION ALL
  SELECT cells[1] AS row_id, [{", ".join(f"cells[{i + 1}]" for i in range(len(CRASH_FIELDS)))}] AS version,
         false AS staged
  FROM crash_export WHERE cells[1] IS NOT NULL
)
SELECT row_id, count(*)::BIGINT AS copies, count(DISTINCT version)::BIGINT AS versions, bool_or(staged) AS staged
FROM occurrences GROUP BY row_id HAVING count(*) >= 2"""

_PEOPLE_COLUMNS = ", ".join(PEOPLE_FIELDS)
REPEATED_PEOPLE_RECORDS_SQL = f"""
SELECT person_id, crash_record_id, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files,
       count(DISTINCT (source_file, line_no))::BIGINT AS lines
FROM person_export GROUP BY {_PEOPLE_COLUMNS} HAVING count(*) >= 2"""

_CRASH_TYPES = [("crash_record_id", "type"), ("crash_date", "type"), ("crash_hour", "type"),
                ("weather_condition", "type"), ("lighting_condition", "type"),
                ("prim_contributory_cause", "type"), ("location", "type"), ("latitude", "type"),
                ("longitude", "type")]
VALIDATE_CRASH_CONTRACT_SQL = "WITH " + CLEAN_CRASHES_SQL_CTE + " " + " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", '{r}' AS rule, 0::BIGINT AS violations" for c, r in _CRASH_TYPES]
    + ["SELECT 'crash_record_id', 'not_null', count(*) FILTER (WHERE crash_record_id IS NULL)::BIGINT "
       "FROM clean_crashes"]
)

_PEOPLE_TYPES = ["crash_record_id", "age", "sex", "injury_classification", "safety_equipment",
                 "airbag_deployed", "driver_action", "physical_condition", "cell_phone_use"]
VALIDATE_PEOPLE_CONTRACT_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + "," + CLEAN_PEOPLE_SQL_CTE + " " + " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", 'type' AS rule, 0::BIGINT AS violations" for c in _PEOPLE_TYPES]
    + ["SELECT 'crash_record_id', 'not_null', count(*) FILTER (WHERE crash_record_id IS NULL)::BIGINT "
       "FROM clean_people"]
)

PROFILE_OLDEST_NEWEST_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + """,
c AS (SELECT doc_id, crash_record_id, crash_date FROM crash_staging WHERE crash_date >= '2024-01-01T00:00:00'),
p AS (SELECT person_id, source_file, line_no, crash_record_id, crash_date FROM people_staging
      WHERE crash_date >= TIMESTAMP '2024-01-01 00:00:00'),
ends AS (
  (SELECT 'crashes' AS collection, 'oldest' AS "end", doc_id AS record_id, crash_record_id, crash_date
   FROM c ORDER BY crash_date, doc_id LIMIT 1)
  UNION ALL
  (SELECT 'crashes', 'newest', doc_id, crash_record_id, crash_date FROM c ORDER BY crash_date DESC, doc_id LIMIT 1)
  UNION ALL
  (SELECT 'people', 'oldest', person_id, crash_record_id, strftime(crash_date, '%Y-%m-%d %H:%M:%S') FROM p
   ORDER BY crash_date, person_id NULLS LAST, source_file, line_no LIMIT 1)
  UNION ALL
  (SELECT 'people', 'newest', person_id, crash_record_id, strftime(crash_date, '%Y-%m-%d %H:%M:%S') FROM p
   ORDER BY crash_date DESC, person_id NULLS LAST, source_file, line_no LIMIT 1)
)
SELECT * FROM ends"""

EXPORT_FACT_TABLE_TO_DATABASE_SQL = _WITH_FACT + """
SELECT crash_record_id, crash_date, crash_hour, weather_condition, lighting_condition, prim_contributory_cause,
       location, CAST(latitude AS DECIMAL(18,9)) AS latitude, CAST(longitude AS DECIMAL(18,9)) AS longitude,
       CAST(age AS DECIMAL(18,9)) AS age, sex, injury_classification, safety_equipment, airbag_deployed,
       driver_action, physical_condition, cell_phone_use
FROM fact"""

EXPORT_ARRIVAL_LAG_SQL = "WITH " + PEOPLE_STAGING_SQL_CTE + f""",
lags AS (
  SELECT 'crashes' AS kind,
         datediff('day',
                  CASE WHEN regexp_full_match(cells[11], '{_ISO}')
                       THEN CAST(try_cast(replace(cells[11], 'T', ' ') AS TIMESTAMP) AS DATE) END,
                  try_strptime(regexp_extract(source_file, '_(\\d{{8}})_', 1), '%Y%m%d')::DATE) AS lag_days
  FROM crash_export
  UNION ALL
  SELECT 'people', datediff('day', CAST(ts AS DATE),
                            try_strptime(regexp_extract(source_file, '_(\\d{{8}})_', 1), '%Y%m%d')::DATE)
  FROM dated_people
)
SELECT kind, CAST(lag_days AS INTEGER) AS lag_days, count(*)::BIGINT AS rows FROM lags
GROUP BY 1, 2 ORDER BY 1, 2"""

ENTRY_SHAPE_VIOLATIONS_SQL = """
SELECT source_file, entry_pos, CAST(len(cells) AS INTEGER) AS cells_count, cells[1] AS row_id
FROM crash_export WHERE cells IS NULL OR len(cells) <> 56"""

CRASH_RECORD_REISSUES_SQL = """
SELECT crash_record_id, count(*)::BIGINT AS docs, list_sort(list(doc_id)) AS row_ids FROM crash_staging
WHERE crash_record_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

ORACLE_SQL: dict[str, str] = {
    "clean_crashes": CLEAN_CRASHES_SQL,
    "clean_people": CLEAN_PEOPLE_SQL,
    "ingest_people_export": INGEST_PEOPLE_EXPORT_SQL,
    "build_fact_table": FACT_TABLE_SQL,
    "report_by_hour": REPORT_BY_HOUR_SQL,
    "report_by_hour_distinct_crashes": REPORT_BY_HOUR_DISTINCT_CRASHES_SQL,
    "report_by_weekday_hour": REPORT_BY_WEEKDAY_HOUR_SQL,
    "injury_severity_by_cause": INJURY_SEVERITY_BY_CAUSE_SQL,
    "report_person_type_injury": REPORT_PERSON_TYPE_INJURY_SQL,
    "report_age_sex_injury": REPORT_AGE_SEX_INJURY_SQL,
    "age_values_by_sex": AGE_VALUES_BY_SEX_SQL,
    "report_safety": REPORT_SAFETY_SQL,
    "report_safety_stacked": REPORT_SAFETY_STACKED_SQL,
    "report_environment": REPORT_ENVIRONMENT_SQL,
    "report_causes": REPORT_CAUSES_SQL,
    "report_cause_frequency": REPORT_CAUSE_FREQUENCY_SQL,
    "report_action_condition_pivot": REPORT_ACTION_CONDITION_PIVOT_SQL,
    "report_cell_phone": REPORT_CELL_PHONE_SQL,
    "report_geo_points": REPORT_GEO_POINTS_SQL,
    "report_geo_weighted": REPORT_GEO_WEIGHTED_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "report_totals_check": REPORT_TOTALS_CHECK_SQL,
    "age_quartiles_by_injury": AGE_QUARTILES_BY_INJURY_SQL,
    "crashes_without_people": CRASHES_WITHOUT_PEOPLE_SQL,
    "people_without_crash": PEOPLE_WITHOUT_CRASH_SQL,
    "people_per_crash_histogram": PEOPLE_PER_CRASH_HISTOGRAM_SQL,
    "crash_date_anomalies": CRASH_DATE_ANOMALIES_SQL,
    "people_file_audit": PEOPLE_FILE_AUDIT_SQL,
    "profile_staging": PROFILE_STAGING_SQL,
    "export_file_audit": EXPORT_FILE_AUDIT_SQL,
    "entry_shape_violations": ENTRY_SHAPE_VIOLATIONS_SQL,
    "export_arrival_lag": EXPORT_ARRIVAL_LAG_SQL,
    "people_date_violations": PEOPLE_DATE_VIOLATIONS_SQL,
    "ingest_crash_export": INGEST_CRASH_EXPORT_SQL,
    "resume_crash_ingest": RESUME_CRASH_INGEST_SQL,
    "crash_etl_full_run": FULL_RUN_FACT_SQL,
    "refresh_fact_table_incremental": FULL_RUN_FACT_SQL,
    "stream_fact_table": FULL_RUN_FACT_SQL,
    "stream_crash_ingest": RESUME_CRASH_INGEST_SQL,
    "stream_people_ingest": INGEST_PEOPLE_EXPORT_SQL,
    "stream_hourly_counts": REPORT_BY_HOUR_SQL,
    "crash_conflicting_versions": CRASH_CONFLICTING_VERSIONS_SQL,
    "repeated_people_records": REPEATED_PEOPLE_RECORDS_SQL,
    "validate_crash_contract": VALIDATE_CRASH_CONTRACT_SQL,
    "validate_people_contract": VALIDATE_PEOPLE_CONTRACT_SQL,
    "profile_oldest_newest": PROFILE_OLDEST_NEWEST_SQL,
    "export_fact_table_to_database": EXPORT_FACT_TABLE_TO_DATABASE_SQL,
    "crash_record_reissues": CRASH_RECORD_REISSUES_SQL,
}
