"""Notices found among prose, with their places and differences."""

from __future__ import annotations

from crashlake.llm import license_scan


def test_notices_and_prose(spark):
    # Made up for the test.
    long = license_scan.TEMPLATES["MIT"][1]
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose.", ["MIT"]),
        (2, "Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        (3, "x\nThis work is licensed under the GNU General Public License, version 2.\n\nLicensed under CC BY-NC 4.0.", ["GPL", "CC-BY-NC"]),
        (4, "Intro text here. Licensed under CC BY-SA 3.0. And on it goes with other words.", ["CC-BY-SA"]),
        (5, f"header\n{long[:200]}\n{long[201:]}\ntrailer of other words", ["MIT"]),
        (6, "Her driving license was renewed in May, and the dog had a license as well.", []),
        (7, "The council may license free software stalls at the market.", []),
        (8, None, []), (9, "", []),
    ]
    docs = spark.createDataFrame([r[:2] + ("old",) for r in rows], "id int, text string, licenses string")
    for found, (_, text, expected) in zip(license_scan.scan_licenses(docs).orderBy("id").collect(), rows):
        assert [x.license for x in found.licenses] == expected, found
        assert all(0 <= x.start < x.end <= len(text) + 20 for x in found.licenses)


def test_differences_are_listed(spark):
    docs = spark.createDataFrame([("Released under the terms of MIT License.",)], "text string")
    assert license_scan.scan_licenses(docs).first().licenses[0].differences


SCANNER = license_scan.LicenseScanner(license_scan.TEMPLATES)


def _found(text: str) -> list[tuple]:
    return [(x["license"], x["differences"]) for x in SCANNER.scan(text)]


def test_usual_short_notices():
    for text, expected in {
        "This project is licensed under the MIT License.": "MIT",
        "This software is released under the MIT license.": "MIT",
        "This project is licensed under the BSD 3-Clause License.": "BSD-3-Clause",
        "Released under the 2-clause BSD license.": "BSD-2-Clause",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL",
        "It is licensed under the GNU Affero General Public License.": "AGPL",
        "It is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    }.items():
        assert [name for name, _ in _found(text)] == [expected], text
    both = "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option."
    assert [name for name, _ in _found(both)] == ["Apache-2.0", "MIT"]
    assert _found("She studied under the MIT professor who had a license to fly.") == []
    assert _found("He read about the GNU General Public License in the news.") == []


def test_every_wording_is_found_and_compared_to_its_end():
    for name, texts in license_scan.TEMPLATES.items():
        for text in texts:
            assert _found(f"Copyright 2020\n\n{text}")[0] == (name, []), text[:80]
    mit = license_scan.TEMPLATES["MIT"][1]
    added = "The Software must not be used by airlines."  # made up for the test
    for changed in (mit.replace("THE SOFTWARE IS", f"{added}\n\nTHE SOFTWARE IS"), f"{mit.strip()} {added}"):
        [(name, differences)] = _found(changed)
        assert name == "MIT" and "must not be used by airlines" in " ".join(differences)


def test_every_notice_of_the_stored_documents(spark, sf01):
    docs = license_scan.scan_licenses(spark.read.parquet(f"{sf01}/documents.parquet"))
    lines = r"(?m)^(Released under the MIT|Licensed under (the Apache|CC BY)|This work is licensed under the GNU)"
    rows = docs.selectExpr(f"text rlike r'{lines}' AS planted", "size(licenses) > 0 AS found").collect()
    assert all(r.planted == r.found for r in rows) and any(r.planted for r in rows)


def test_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "text string")).collect() == []
