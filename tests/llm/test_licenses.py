"""License texts in made-up documents."""

from __future__ import annotations

from tillroll.llm.license_templates import BSD_GRANT, BSD_NAMES, BSD_WARRANTY, TEMPLATES, read_templates
from tillroll.llm.licenses import covered, find_licenses


def test_covered():
    assert covered([(0, 10), (5, 12), (20, 30), (21, 22)]) == 22


def test_licenses(spark):
    mit, apache = TEMPLATES["MIT"][1], TEMPLATES["Apache-2.0"][1]
    filler = "Plain words of no interest stand around it, again and again. " * 20
    rows = [
        (1, f"{filler}\n * {mit.upper()}\n{filler}"),
        (2, f"{filler}{apache.replace('may not use', 'may use')}"),
        (3, "Released under the MIT  license"),
        (4, f"{mit[:120]} {filler}"),
        (5, filler + "The license of this work is unknown."),
        (6, None),
        (7, ""),
        (None, "Licensed under CC BY-NC 4.0."),
        (8, f"{TEMPLATES['BSD-3-Clause'][0]} {filler} Released under the MIT License."),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, license int")
    found = find_licenses(docs).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (3, "MIT"), (None, "CC-BY-NC-4.0"), (8, "BSD-3-Clause"), (8, "MIT")}
    whole = next(r for r in found if r.doc_id == 1)
    assert whole.coverage == 1 and rows[0][1].encode()[whole.begin : whole.end + 1].decode() == mit.upper()
    assert next(r for r in found if r.doc_id == 2).edits > 0
    assert find_licenses(docs.limit(0)).count() == 0


def test_close_licenses_are_told_apart(spark, tmp_path):
    filler = "Plain words of no interest stand around it, again and again. " * 9
    gnu = ("This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n"
           " * the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    regents = BSD_NAMES.replace("the copyright holder", "the University")
    texts = {
        "GPL-2.0": gnu.format("General Public License", 2),
        "GPL-3.0": gnu.format("General Public License", 3),
        "LGPL-2.1": gnu.format("Lesser General Public License", 2.1),
        "AGPL-3.0": gnu.format("Affero General Public License", 3),
        "CC-BY-3.0": "Licensed under CC BY 3.0",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-ND-4.0": "licensed under CC-BY-ND 4.0",
        "Apache-1.1": "Licensed under the Apache License, Version 1.1",
        "Apache-2.0": "licensed under the Apache license, version 2.0",
        "BSD-2-Clause": f"{BSD_GRANT.replace('Redistributions', '* Redistributions')}\n\n{BSD_WARRANTY}",
        "BSD-3-Clause": f"{BSD_GRANT.replace('Redistributions', '1. Redistributions')} 3. {regents} {BSD_WARRANTY}",
        "ISC": TEMPLATES["ISC"][1],
        "Apache-1.1 in full": TEMPLATES["Apache-1.1"][1].replace("COPYRIGHT HOLDERS AND", "APACHE SOFTWARE FOUNDATION AND"),
        "MIT": TEMPLATES["MIT"][1],
        "MPL-2.0": TEMPLATES["MPL-2.0"][0],
    }
    rows = [(name, f"{filler}{text} {filler}") for name, text in texts.items()]
    rows.append(("none", gnu.format("General Public License", 1) + " Licensed under CC BY 1.0"))
    rows.append(("all", filler.join([*texts.values(), texts["MIT"]])))
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found: dict[str, list[str]] = {}
    for r in find_licenses(docs).orderBy("doc_id", "begin").collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {**{name: [name.split()[0]] for name in texts}, "all": [*(name.split()[0] for name in texts), "MIT"]}
    (tmp_path / "House-1.0.txt").write_text("You may read this house text on Sundays and on holidays only, never at night.")
    own = find_licenses(spark.createDataFrame([(1, f"{filler} you may read this house text on Sundays and on holidays only; never at night")], "doc_id int, text string"), read_templates(str(tmp_path)))
    assert [r.license for r in own.collect()] == ["House-1.0"]
