"""The incident fact table: clean crashes LEFT JOIN clean people on crash_record_id."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crashlake.layout import CRASH_CUTOFF_TEXT, FACT_COLUMNS, JOIN_KEY, PEOPLE_CUTOFF
from crashlake.operators.cleaning import clean_crashes, clean_people
from crashlake.operators.quality import (
    ContractViolation,
    validate_crash_contract,
    validate_people_contract,
)
from crashlake.operators.relational import SplitFact
from crashlake.sinks.fact_store import LoadReport, replace_fact_table

log = logging.getLogger(__name__)


def split_fact(
    crash_staging: DataFrame,
    people_staging: DataFrame,
    crash_cutoff_text: str = CRASH_CUTOFF_TEXT,
    people_cutoff: dt.datetime = PEOPLE_CUTOFF,
) -> SplitFact:
    """The fact table as its two cleaned inputs; each side is filtered on its own date first."""
    return SplitFact(
        clean_crashes(crash_staging, crash_cutoff_text),
        clean_people(people_staging, people_cutoff),
        JOIN_KEY,
    )


def fact_rows(split: SplitFact) -> DataFrame:
    """The fact table's rows in their declared column order."""
    return split.rows().select(*FACT_COLUMNS)


@dataclass
class BuildResult:
    load: LoadReport
    people_null_keys: int
    crash_null_keys: int


def check_contracts(split: SplitFact) -> dict[str, int]:
    """NULL crash keys of the ``crash`` and the ``person`` side; a column of the wrong type is an error.

    Both checks run as concurrent jobs.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        crash_job = pool.submit(validate_crash_contract(split.crashes).collect)
        people_job = pool.submit(validate_people_contract(split.people).collect)
        crash_rows, people_rows = crash_job.result(), people_job.result()
    null_keys = {}
    for side, rows in (("crash", crash_rows), ("person", people_rows)):
        found = {(r["column"], r["rule"]): r["violations"] for r in rows}
        type_errors = {k: v for k, v in found.items() if k[1] == "type" and v}
        if type_errors:
            raise ContractViolation(f"clean {side} rows break their contract: {type_errors}")
        null_keys[side] = int(found.get((JOIN_KEY, "not_null"), 0))
        if null_keys[side]:
            log.warning("%d clean %s rows have no crash key and join with nothing", null_keys[side], side)
    return null_keys


def build_and_store(
    split: SplitFact, path: str, namespace: str | None = "incidents", table: str = "traffic_incidents"
) -> BuildResult:
    """Validate both sides, then replace the stored fact table.

    A column of the wrong type stops the build before anything is written.
    NULL crash keys are only reported: such a crash stays in the table without
    people, such a person is left out.
    """
    null_keys = check_contracts(split)
    load = replace_fact_table(fact_rows(split), path, namespace, table)
    log.info("fact table %s replaced at %s: %d rows written", load.table, load.path, load.rows_written)
    return BuildResult(load, null_keys["person"], null_keys["crash"])
