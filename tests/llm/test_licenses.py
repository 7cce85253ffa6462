from __future__ import annotations

from pkgutil import get_data

import pytest

from clickcart.llm import licenses

MIT = "Some code.\nReleased under the MIT License.\nMore."
GPL = "This work is licensed under the GNU General Public License, version 3."


def test_own_and_inherited_licenses(spark):
    files = spark.createDataFrame([
        (1, "LICENSE", MIT), (2, "src/deep/er/a.py", "x = 1"), (3, "src/deep/COPYING.txt", GPL),
        (4, "src/b.py", "y = 2"), (5, "src/deep/c.py", "# Licensed under the Apache License, Version 2.0.\nz"),
        (6, None, "text"), (7, "src/deep", None), (8, "srcs/d.py", ""), (8, "srcs/d.py", ""),
        (9, "src/e.py", "The licence fee is due on Monday for all of the members who use the pool."),
    ], "doc_id bigint, path string, text string")
    rows = {r.doc_id: r for r in licenses.with_licenses(files).collect()}
    assert {i: r.license for i, r in rows.items()} == {
        1: "MIT", 2: "GPL-3.0", 3: "GPL-3.0", 4: "MIT", 5: "Apache-2.0", 6: None, 7: "MIT", 8: "MIT", 9: "MIT"}
    assert rows[2].inherited_from == "src/deep" and rows[4].inherited_from == "" and rows[5].inherited_from is None
    assert licenses.with_licenses(files).count() == 10
    assert licenses.with_licenses(files.limit(0)).count() == 0


def test_every_template_is_closest_to_itself():
    notices = licenses.Notices(1_000, {"license": 40, "the": 900, "under": 500})
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert notices.best(f"Heading\n{text}\nbody text")[0] == name
            assert notices.best(text.replace(". ", ".\n").replace(" of ", "\nof "))[0] == name


@pytest.mark.parametrize("name", licenses.WHOLE_TEXTS)
def test_whole_licences_are_recognised(name):
    text = get_data("clickcart.llm", f"license_texts/{name}.txt").decode()
    notices = licenses.Notices(1_000, {"license": 40, "the": 900, "under": 500})
    assert notices.best("Copyright (c) 2020 The Authors\n" + text)[0] == name
    if name.startswith(("BSD", "MIT")):  # as the comment at the top of a long file
        assert notices.best("# " + text.replace("\n", "\n# ") + "\nx = 1" * 500)[0] == name


def test_unrecognised_notices_inherit_nothing(spark):
    files = spark.createDataFrame([
        (1, "LICENSE", MIT), (2, "a.py", "# Licensed under the BSD License\nx = 1"), (3, "own/LICENSE", "Licensed under the Pool Rules."),
        (4, "own/b.py", "y = 2"), (5, "c.py", "# Licensed under the terms in the LICENSE file.\nz"), (6, "d.c", "// SPDX-License-Identifier: EUPL-1.2"),
    ], "doc_id bigint, path string, text string")
    rows = {r.doc_id: (r.license, r.inherited_from) for r in licenses.with_licenses(files).collect()}
    assert rows == {1: ("MIT", None), 2: (None, None), 3: (None, None), 4: (None, None), 5: ("MIT", ""), 6: ("EUPL-1.2", None)}
