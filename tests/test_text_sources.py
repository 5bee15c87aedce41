"""Raw export texts: JSON crash envelopes and people CSV files, including broken ones.

Every file body below is made up for the test.
"""

from __future__ import annotations

import csv
import io
import json

import pytest

from crashlake.layout import PEOPLE_FIELDS
from crashlake.sources.people_csv import parse_people_csv_text

TEXT_SCHEMA = "file_name string, kind string, body string"


def _texts(spark, bodies):
    return spark.createDataFrame([(n, "x", b) for n, b in bodies.items()], TEXT_SCHEMA)


CRASH_BODIES = {
    "a_good.json": '{"meta": {"view": {"name": "x"}}, "data": [\n["r1", null, "2024-01-01T00:00:00"],\n'
                   '["r2", 25, 40.593872556, {"type": "Point", "coordinates": ["-80.1", "40.5"]}],\n'
                   '["r3", "a \\"quoted\\" \\u00e9 text"]\n]}',
    "b_truncated.json": '{"data": [["r1", "x"], ["r2", "y"',
    "c_empty_entry.json": '{"data": [["r1"], []]}',
    "d_null_row_id.json": '{"data": [["r1"], [null, "x"]]}',
    "e_null_entry.json": '{"data": [["r1"], null]}',
    "f_no_data.json": '{"meta": {}}',
    "g_data_not_arrays.json": '{"data": ["r1", ["r2"]]}',
    "h_top_level_array.json": '[["r1"]]',
    "i_trailing_text.json": '{"data": [["r1"]]} extra',
    "j_long_and_short.json": '{"data": [["r1"], ["r2", "a", "b", "c"]]}',
}


def _csv_expected(body):
    """The same file read by Python's csv module, as the expected records."""
    records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    header = [h.lower() for h in records[0]]
    out = []
    for no, rec in enumerate(records[1:], start=1):
        values = {h: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, h in enumerate(header)}
        out.append((no, *[values.get(c) for c in PEOPLE_FIELDS]))
    return out


def _people_body(rows, line_end="\n", final=True):
    header = ",".join(c.upper() for c in PEOPLE_FIELDS)
    text = line_end.join([header, *rows])
    return text + (line_end if final else "")


def test_people_csv_quotes_line_breaks_and_extra_cells(spark):
    n = len(PEOPLE_FIELDS)
    plain = ",".join(["P1", "DRIVER", "abc", "1", "01/01/2024 10:00:00 AM"] + [""] * (n - 5))
    quoted = ",".join(
        ["P2", "DRIVER", "abc", "1", "01/01/2024 10:00:00 AM", "", "CITY, WITH COMMA"]
        + [""] * 10 + ['"HOSPITAL ""A""\nSECOND LINE"', '"EMS, INC"'] + [""] * (n - 19)
    )
    quoted = quoted.replace("CITY, WITH COMMA", '"CITY, WITH COMMA"')
    short = "P3,PASSENGER,abc"
    extra = plain.replace("P1", "P4") + ",EXTRA1,EXTRA2"
    spaced = " P5 ,driver, abc "
    bodies = {
        "lf.csv": _people_body([plain, quoted, short, extra, spaced]),
        "crlf.csv": _people_body([plain, quoted, short], line_end="\r\n"),
        "no_final_newline.csv": _people_body([plain, short], final=False),
        "header_only.csv": _people_body([]),
    }
    parsed = parse_people_csv_text(_texts(spark, bodies))
    assert parsed.columns == ["source_file", "record_no", *PEOPLE_FIELDS]
    for name, body in bodies.items():
        got = sorted(tuple(r)[1:] for r in parsed.where(parsed.source_file == name).collect())
        assert got == sorted(_csv_expected(body)), name


def test_header_columns_matched_by_name(spark):
    body = "AGE,PERSON_ID,SEX\n34,P1,M\n"
    row = parse_people_csv_text(_texts(spark, {"reordered.csv": body})).first()
    assert (row["person_id"], row["age"], row["sex"], row["crash_date"]) == ("P1", "34", "M", None)


def _python_crash_entries(texts):
    """Entries of loadable crash bodies read with Python's json module (numbers as their literal text)."""
    out, rejected = [], {}
    for name, body in texts:
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
        except ValueError:
            rejected[name] = "malformed"
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, list) or any(e is not None and not isinstance(e, list) for e in data):
            rejected[name] = "malformed"
            continue
        if any(e is None or len(e) == 0 or e[0] is None for e in data):
            rejected[name] = "missing_row_id"
            continue
        for pos, entry in enumerate(data):
            cells = [c if c is None or isinstance(c, str) else json.dumps(c, separators=(",", ":")) for c in entry]
            out.append((name, pos, tuple(cells)))
    return out, rejected


def _json_cell(c):
    if c is None:
        return None
    try:
        v = json.loads(c)
    except ValueError:
        return c
    return json.dumps(v, sort_keys=True) if isinstance(v, (dict, list)) else c


def _normalised(rows):
    return sorted((n, p, tuple(_json_cell(c) for c in cells)) for n, p, cells in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_people_texts_match_python_csv(spark, data_root, scale):
    texts = spark.read.parquet(f"{data_root}/{scale}/export_texts.parquet").where("kind = 'people'")
    parsed = parse_people_csv_text(texts)
    for name, body in texts.select("file_name", "body").collect():
        got = sorted(tuple(r)[1:] for r in parsed.where(parsed.source_file == name).collect())
        assert got == sorted(_csv_expected(body)), name
