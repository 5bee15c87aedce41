"""Field layouts, cutoffs and sentinels of the crash data model.

Every name and value here is part of the data model that downstream
reports and stored tables rely on, so they live in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 56 positional fields of a crash export entry, in position order (0 to 55).
CRASH_FIELDS: tuple[str, ...] = (
    "row_id", "guid", "meta1", "created_at", "meta2", "updated_at", "meta3", "meta4",
    "crash_record_id", "crash_date_est_i", "crash_date", "posted_speed_limit",
    "traffic_control_device", "device_condition", "weather_condition", "lighting_condition",
    "first_crash_type", "trafficway_type", "lane_cnt", "alignment", "roadway_surface_cond",
    "road_defect", "report_type", "crash_type", "intersection_related_i", "private_property_i",
    "hit_and_run_i", "damage", "date_police_notified", "prim_contributory_cause",
    "sec_contributory_cause", "street_no", "street_direction", "street_name", "beat_of_occurrence",
    "photos_taken_i", "statements_taken_i", "dooring_i", "work_zone_i", "work_zone_type",
    "workers_present_i", "num_units", "most_severe_injury", "injuries_total", "injuries_fatal",
    "injuries_incapacitating", "injuries_non_incapacitating", "injuries_reported_not_evident",
    "injuries_no_indication", "injuries_unknown", "crash_hour", "crash_day_of_week", "crash_month",
    "latitude", "longitude", "location",
)

# The 26 columns of a people export, in header order (lower-cased).
PEOPLE_FIELDS: tuple[str, ...] = (
    "person_id", "person_type", "crash_record_id", "vehicle_id", "crash_date", "seat_no",
    "city", "state", "zipcode", "sex", "age", "drivers_license_state", "drivers_license_class",
    "safety_equipment", "airbag_deployed", "ejection", "injury_classification", "hospital",
    "ems_agency", "driver_action", "driver_vision", "physical_condition", "pedpedal_action",
    "bac_result", "bac_result_value", "cell_phone_use",
)

# Staged crash documents: the staging key, then the 56 layout fields.
STAGED_CRASH_COLUMNS: tuple[str, ...] = ("doc_id",) + CRASH_FIELDS

# Default cutoffs: crashes compare their raw date text, people their parsed timestamp.
CRASH_CUTOFF_TEXT = "2024-01-01T00:00:00"
PEOPLE_CUTOFF = dt.datetime(2024, 1, 1, 0, 0, 0)

# Sentinels written by cleaning, and the label given to the no-person group.
NO_DATA = "No Data"
MISSING_NUMBER = -1
UNKNOWN_LABEL = "Unknown"

JOIN_KEY = "crash_record_id"

CRASH_LABEL_COLUMNS = ("weather_condition", "lighting_condition", "prim_contributory_cause", "location")
PEOPLE_LABEL_COLUMNS = (
    "sex", "injury_classification", "safety_equipment", "airbag_deployed",
    "driver_action", "physical_condition", "cell_phone_use",
)

CLEAN_CRASH_SCHEMA = T.StructType([
    T.StructField("crash_record_id", T.StringType()),
    T.StructField("crash_date", T.TimestampNTZType()),
    T.StructField("crash_hour", T.IntegerType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("lighting_condition", T.StringType()),
    T.StructField("prim_contributory_cause", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

CLEAN_PEOPLE_SCHEMA = T.StructType([
    T.StructField("crash_record_id", T.StringType()),
    T.StructField("age", T.DoubleType()),
    *[T.StructField(c, T.StringType()) for c in PEOPLE_LABEL_COLUMNS],
])

FACT_SCHEMA = T.StructType(
    list(CLEAN_CRASH_SCHEMA.fields)
    + [f for f in CLEAN_PEOPLE_SCHEMA.fields if f.name != JOIN_KEY]
)
FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)
PERSON_FACT_COLUMNS: tuple[str, ...] = tuple(
    f.name for f in CLEAN_PEOPLE_SCHEMA.fields if f.name != JOIN_KEY
)

# Storage types of the fact table: decimals for coordinates and age, text elsewhere.
STORED_DECIMAL = T.DecimalType(18, 9)
STORED_DECIMAL_COLUMNS = ("latitude", "longitude", "age")
STORED_FACT_SCHEMA = T.StructType([
    T.StructField(f.name, STORED_DECIMAL) if f.name in STORED_DECIMAL_COLUMNS else f for f in FACT_SCHEMA.fields
])

STAGED_PEOPLE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(c, T.TimestampNTZType() if c == "crash_date" else T.StringType())
        for c in PEOPLE_FIELDS
    ]
)
