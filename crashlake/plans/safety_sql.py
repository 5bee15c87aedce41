"""DuckDB SQL stating what the jobs of :mod:`crashlake.plans.safety` and the stored SQL reports return."""

from __future__ import annotations

from crashlake.layout import CRASH_FIELDS
from crashlake.operators.condition_sets import CONDITIONS
from crashlake.operators.harm import REPORTED_FIELDS
from crashlake.plans.oracles import _WITH_FACT, PEOPLE_STAGING_SQL_CTE
from crashlake.plans.oracles import CLEAN_CRASHES_SQL_CTE as _CLEAN

_COLUMNS = ", ".join(CONDITIONS)
SEVERE_INJURY_CONDITION_SETS_SQL = _WITH_FACT + f""", people AS (
  SELECT {', '.join(f"nullif({c}, 'No Data') AS {c}" for c in CONDITIONS)},
         CAST(injury_classification IN ('FATAL', 'INCAPACITATING INJURY') AS INTEGER) AS severe
  FROM fact WHERE injury_classification IS NOT NULL AND injury_classification <> 'No Data'
), usual AS (SELECT count(*) AS n, sum(severe) AS severe FROM people)
SELECT {_COLUMNS}, count(*)::BIGINT AS num_people, sum(severe)::BIGINT AS num_severe,
       CASE WHEN any_value(u.severe) > 0 THEN (sum(people.severe) / count(*)) / any_value(u.severe / u.n) END AS lift
FROM people, usual u GROUP BY CUBE ({_COLUMNS})
HAVING 100 * count(*) >= any_value(u.n) AND coalesce({_COLUMNS}) IS NOT NULL
   AND {' AND '.join(f"(GROUPING({c}) = 1 OR {c} IS NOT NULL)" for c in CONDITIONS)}""".replace(
    "sum(severe)::", "sum(people.severe)::"
)

_ALL_CRASHES = _CLEAN.replace("WHERE crash_date >= '2024-01-01T00:00:00'", "")
SECONDARY_CRASH_PAIRS_SQL = f"WITH {_ALL_CRASHES}" + """, crashes AS (
  SELECT DISTINCT crash_record_id AS crash, crash_date AS at, latitude AS lat, longitude AS lon FROM clean_crashes
  WHERE crash_record_id <> '' AND crash_date IS NOT NULL AND latitude NOT IN (0, -1) AND longitude NOT IN (0, -1)
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
), pairs AS (
  SELECT a.crash AS first_crash, a.at AS first_date, b.crash AS later_crash, b.at AS later_date,
         2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
  FROM crashes a JOIN crashes b ON b.at > a.at AND b.at <= a.at + INTERVAL 2 HOURS AND a.crash <> b.crash
)
SELECT * FROM pairs WHERE distance_km <= 3"""

_FIELDS = ", ".join(CRASH_FIELDS)
_CELLS = ", ".join(f"cells[{k + 1}]" for k in range(len(CRASH_FIELDS)))
_CHANGED = ", ".join(f"CASE WHEN f[{k + 1}] IS DISTINCT FROM b[{k + 1}] THEN '{c}' END" for k, c in enumerate(CRASH_FIELDS))
CRASH_VERSION_HISTORY_SQL = f"""
WITH seen AS (
  SELECT doc_id, NULL AS source_file, NULL AS entry_pos, [{_FIELDS}] AS f FROM crash_staging
  UNION ALL
  SELECT cells[1], source_file, entry_pos, [{_CELLS}] FROM crash_export
  WHERE source_file NOT IN (
    SELECT source_file FROM crash_export WHERE cells IS NULL OR len(cells) = 0 OR cells[1] IS NULL)
), compared AS (
  SELECT *, lag(f) OVER w AS b, row_number() OVER w AS k FROM seen
  WINDOW w AS (PARTITION BY doc_id ORDER BY source_file NULLS FIRST, entry_pos)
)
SELECT doc_id, row_number() OVER w AS version, source_file, entry_pos,
       CASE WHEN k = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_fields,
       f AS field_values, lead(k) OVER w IS NULL AS is_current
FROM compared WHERE k = 1 OR f IS DISTINCT FROM b WINDOW w AS (PARTITION BY doc_id ORDER BY k)"""


def _reported(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,9}}') THEN CAST({field} AS BIGINT) END"


HIGH_INJURY_STREETS_SQL = f"""
WITH crashes AS (
  SELECT street_name, max(coalesce({_reported('injuries_fatal')}, 0)
                          + coalesce({_reported('injuries_incapacitating')}, 0)) AS harm
  FROM crash_staging WHERE street_name <> ''
  GROUP BY street_name, coalesce(nullif(crash_record_id, ''), 'doc ' || doc_id)
), streets AS (
  SELECT street_name, sum(harm) AS harm, count(*) FILTER (WHERE harm > 0) AS crashes FROM crashes GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER w AS k, sum(harm) OVER w AS running, sum(harm) OVER () AS total FROM streets
  WINDOW w AS (ORDER BY harm DESC, street_name)
)
SELECT street_name, k AS street_rank, harm::BIGINT AS severe_injuries, crashes AS severe_crashes, running / total AS cumulative_share
FROM ranked WHERE total > 0 AND 2 * (running - harm) < total"""

INJURY_COUNT_RECONCILIATION_SQL = f"WITH {PEOPLE_STAGING_SQL_CTE}, reports AS (" + " UNION ALL ".join(
    f"SELECT doc_id, '{name}' AS injury_class, crash_record_id, {_reported(field)} AS reported FROM crash_staging"
    for name, field in REPORTED_FIELDS.items()
) + """)
SELECT r.doc_id, r.injury_class, r.crash_record_id, any_value(r.reported) AS reported,
       count(DISTINCT p.person_id) FILTER (WHERE p.injury_classification = r.injury_class) AS counted
FROM reports r JOIN people_staging p ON p.crash_record_id = r.crash_record_id AND r.crash_record_id <> ''
GROUP BY r.doc_id, r.injury_class, r.crash_record_id HAVING counted IS DISTINCT FROM any_value(r.reported)"""

_SINCE = "crash_date >= TIMESTAMP '2024-01-01 00:00:00'"
_SEVERE = "injury_classification IN ('FATAL', 'INCAPACITATING INJURY')"

SAFETY_EQUIPMENT_EFFECT_SQL = f"WITH {PEOPLE_STAGING_SQL_CTE}" + f""", riders AS (
  SELECT crash_record_id AS crash, safety_equipment AS worn, CAST({_SEVERE} AS INTEGER) AS severe FROM people_staging
  WHERE {_SINCE} AND person_type IN ('DRIVER', 'PASSENGER')
    AND crash_record_id <> '' AND injury_classification <> '' AND safety_equipment <> ''
), counts AS (SELECT crash, worn, count(*)::DOUBLE AS n, sum(severe)::DOUBLE AS severe FROM riders GROUP BY ALL),
strata AS (
  SELECT w.worn, w.n AS n1, w.severe AS a, o.n AS n0, o.severe AS b, w.n + o.n AS n
  FROM counts w JOIN counts o ON w.crash = o.crash AND o.worn = 'NONE PRESENT' AND w.worn <> 'NONE PRESENT'
), sums AS (
  SELECT worn, count(*) AS crashes, sum(n1) AS people, sum(a) AS severe, sum(a * n0 / n) AS r, sum(b * n1 / n) AS s,
         sum((a * n1 * (n0 - b) + b * n0 * (n1 - a)) / n ** 2) AS spread
  FROM strata GROUP BY worn
)
SELECT worn AS safety_equipment, crashes AS num_crashes, people::BIGINT AS num_people, severe::BIGINT AS num_severe,
       CASE WHEN s <> 0 THEN r / s END AS risk_ratio, CASE WHEN r * s <> 0 THEN sqrt(spread / (r * s)) END AS log_error
FROM sums"""

PASSENGER_HARM_BY_DRIVER_SQL = f"WITH {PEOPLE_STAGING_SQL_CTE}" + f""", riding AS (
  SELECT *, row(crash_record_id, vehicle_id) AS vehicle FROM people_staging
  WHERE {_SINCE} AND crash_record_id <> '' AND vehicle_id <> ''
), drivers AS (
  SELECT DISTINCT vehicle, coalesce(nullif(driver_action, ''), 'No Data') AS driver_action,
         coalesce(nullif(physical_condition, ''), 'No Data') AS physical_condition,
         coalesce(nullif(cell_phone_use, ''), 'No Data') AS cell_phone_use
  FROM riding WHERE person_type = 'DRIVER'
)
SELECT d.driver_action, d.physical_condition, d.cell_phone_use, count(DISTINCT row(p.vehicle, p.person_id)) AS num_passengers,
       count(DISTINCT row(p.vehicle, p.person_id)) FILTER (WHERE p.{_SEVERE}) AS num_severe
FROM riding p LEFT JOIN drivers d ON p.vehicle = d.vehicle
WHERE p.person_type = 'PASSENGER' AND p.person_id IS NOT NULL GROUP BY 1, 2, 3"""

_NEW_DOCUMENTS = """new_documents AS (
  SELECT source_file, cells FROM crash_export
  WHERE source_file NOT IN (
      SELECT source_file FROM crash_export WHERE cells IS NULL OR len(cells) = 0 OR cells[1] IS NULL)
    AND cells[1] NOT IN (SELECT doc_id FROM crash_staging)
  QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY source_file, entry_pos) = 1
)"""

RECOVER_UNMATCHED_PEOPLE_SQL = f"WITH {PEOPLE_STAGING_SQL_CTE}, {_NEW_DOCUMENTS}" + """, keys AS (
  SELECT crash_record_id AS key FROM crash_staging WHERE crash_record_id <> ''
  UNION SELECT cells[9] FROM new_documents WHERE cells[9] <> ''
), people AS (SELECT *, crash_record_id IN (SELECT key FROM keys) AND crash_record_id <> '' AS matched FROM people_staging),
lost AS (SELECT DISTINCT source_file, line_no, person_id, crash_record_id, vehicle_id, crash_date FROM people WHERE matched IS NOT TRUE),
near_keys AS (
  SELECT lower(trim(key, ' ')) AS near, min(key) AS found FROM keys WHERE trim(key, ' ') <> '' GROUP BY 1 HAVING count(DISTINCT key) = 1
), vehicles AS (
  SELECT vehicle_id, crash_date, min(crash_record_id) AS found FROM people WHERE matched AND vehicle_id <> ''
  GROUP BY 1, 2 HAVING count(DISTINCT crash_record_id) = 1
)
SELECT l.source_file, l.line_no, l.person_id, coalesce(k.found, v.found) AS found_crash,
       CASE WHEN k.found IS NOT NULL THEN 'key' WHEN v.found IS NOT NULL THEN 'vehicle' END AS evidence
FROM lost l LEFT JOIN near_keys k ON lower(trim(l.crash_record_id, ' ')) = k.near
LEFT JOIN vehicles v ON l.vehicle_id = v.vehicle_id AND l.crash_date = v.crash_date"""

RESTORE_MISSING_COORDINATES_SQL = f"WITH {_ALL_CRASHES.replace('SELECT crash_record_id,', 'SELECT doc_id, street_name, street_direction, street_no,', 1)}" + """,
docs AS (
  SELECT doc_id, latitude AS lat, longitude AS lon,
         CASE WHEN street_name <> '' AND regexp_full_match(street_no, '[0-9]{1,9}') THEN street_no::BIGINT END AS number,
         street_name || '|' || coalesce('=' || street_direction, '') AS street,
         lat IN (0, -1) OR lon IN (0, -1) OR abs(lat) > 90 OR abs(lon) > 180 AS unplaced
  FROM clean_crashes
), points AS (
  SELECT street, number, avg(lat) AS lat, avg(lon) AS lon FROM docs WHERE NOT unplaced AND number IS NOT NULL GROUP BY 1, 2
), lower_points AS (
  SELECT d.doc_id, max_by(p, p.number) AS p FROM docs d JOIN points p ON d.street = p.street AND p.number <= d.number WHERE unplaced GROUP BY 1
), higher_points AS (
  SELECT d.doc_id, min_by(p, p.number) AS p FROM docs d JOIN points p ON d.street = p.street AND p.number >= d.number WHERE unplaced GROUP BY 1
), sides AS (
  SELECT d.doc_id, d.number AS n, coalesce(l.p, h.p) AS a, coalesce(h.p, l.p) AS b
  FROM docs d LEFT JOIN lower_points l USING (doc_id) LEFT JOIN higher_points h USING (doc_id) WHERE unplaced
)
SELECT doc_id, CASE WHEN a.number = b.number THEN a.lat ELSE a.lat + (b.lat - a.lat) * (n - a.number) / (b.number - a.number) END AS latitude,
       CASE WHEN a.number = b.number THEN a.lon ELSE a.lon + (b.lon - a.lon) * (n - a.number) / (b.number - a.number) END AS longitude,
       least(abs(n - a.number), abs(n - b.number)) AS number_gap
FROM sides"""

EXPECTED_CRASHES_BY_MONTH_SQL = f"WITH {_NEW_DOCUMENTS}" + """, dated AS (
  SELECT date_trunc('month', try_cast(replace(cells[11], 'T', ' ') AS TIMESTAMP))::DATE AS m,
         date_trunc('month', try_strptime(regexp_extract(source_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d'))::DATE AS arrived
  FROM new_documents
), late AS (SELECT m, date_diff('month', m, arrived) AS delay FROM dated WHERE arrived >= m),
months AS (
  SELECT m, count(*) AS n, date_diff('month', m, (SELECT max(m + to_months(delay::INTEGER)) FROM late)::DATE) AS age FROM late GROUP BY m
), reached AS (
  SELECT m, d, (SELECT count(*) FROM late l WHERE l.m = s.m AND l.delay <= s.d) AS c
  FROM (SELECT m, unnest(range(age + 1)) AS d FROM months) s
), growth AS (
  SELECT b.d, CASE WHEN sum(a.c) > 0 THEN sum(b.c) / sum(a.c) ELSE 1 END AS g
  FROM reached a JOIN reached b ON a.m = b.m AND b.d = a.d + 1 GROUP BY b.d
)
SELECT m AS crash_month, n AS num_arrived, n * coalesce(product(g), 1) AS num_expected, 1 / coalesce(product(g), 1) AS share_arrived
FROM months LEFT JOIN growth ON d > age GROUP BY m, n"""

SAFETY_SQL: dict[str, str] = {
    "severe_injury_condition_sets": SEVERE_INJURY_CONDITION_SETS_SQL,
    "secondary_crash_pairs": SECONDARY_CRASH_PAIRS_SQL,
    "crash_version_history": CRASH_VERSION_HISTORY_SQL,
    "high_injury_streets": HIGH_INJURY_STREETS_SQL,
    "injury_count_reconciliation": INJURY_COUNT_RECONCILIATION_SQL,
    "safety_equipment_effect": SAFETY_EQUIPMENT_EFFECT_SQL,
    "passenger_harm_by_driver": PASSENGER_HARM_BY_DRIVER_SQL,
    "recover_unmatched_people": RECOVER_UNMATCHED_PEOPLE_SQL,
    "restore_missing_coordinates": RESTORE_MISSING_COORDINATES_SQL,
    "expected_crashes_by_month": EXPECTED_CRASHES_BY_MONTH_SQL,
}
