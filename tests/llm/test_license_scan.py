"""Licence scan on built texts."""

from __future__ import annotations

import textwrap

from complaintlens.llm.license_rules import RULES, SENTENCES
from complaintlens.llm.license_scan import match_rules, scan

WORDING = dict(SENTENCES)


def test_licences_are_found_in_wrapped_commented_and_single_line_texts(spark):
    apache = ". ".join(WORDING[f"apache2-{x}"] for x in ("grant", "copy", "warranty", "terms")) + "."
    commented = "\n".join(f" * {line}" for line in textwrap.wrap("Some file. " + apache + " Code follows.", 60))
    mit = WORDING["mit-grant"] + ".\n\n" + WORDING["mit-warranty"] + "."
    rows = [
        (1, commented),
        (2, "Prose without a stop\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."),
        (3, "COPYRIGHT 2020 A. B.\n\n" + mit.upper()),
        (4, WORDING["mit-warranty"] + "."),
        (5, "We licensed the film under the Apache."),
        (6, None),
        (6, ""),
        (None, "This work is licensed under the GNU General Public License, version 3."),
    ]
    got = scan(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licenses string")).collect()
    assert [(r.doc_id, r.licenses, r.unmatched) for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id))] == [
        (1, ["Apache-2.0"], []),
        (2, ["MIT", "CC-BY-NC-4.0"], []),
        (3, ["MIT"], []),
        (4, [], ["mit-warranty"]),
        (5, [], []),
        (6, [], []),
        (6, [], []),
        (None, ["GPL-3.0-only"], []),
    ]
    assert next(r.sentences for r in got if r.doc_id == 1) == ["apache2-grant", "apache2-copy", "apache2-warranty", "apache2-terms"]


# The notices as they stand in source files, below a made-up copyright line.
NOTICES = {
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "BSD-3-Clause": """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
""",
    "GPL-2.0-or-later": """
This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
""",
    "LGPL-2.1-or-later": """
This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details.
""",
}
NOTICES["BSD-2-Clause"] = NOTICES["BSD-3-Clause"].replace(NOTICES["BSD-3-Clause"].split("\n\n")[3], "")
NOTICES["GPL-3.0-or-later"] = NOTICES["GPL-2.0-or-later"].replace("software;", "software:").replace("Foundation; either version 2", "Foundation, either version 3")
NOTICES["AGPL-3.0-or-later"] = NOTICES["GPL-3.0-or-later"].replace("GNU General", "GNU Affero General")


def test_notices_are_found_below_a_copyright_line(spark):
    copyright = "Copyright (c) 2020 Someone"
    forms = [lambda x: x, lambda x: x.replace("\n", "\n * "), lambda x: " ".join(x.split())]
    rows = [(name, f(copyright + "\n" + notice)) for name, notice in NOTICES.items() for f in forms]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.unmatched) for r in scan(docs).collect()}
    assert got == {i: ([name], []) for i, (name, _) in enumerate(rows)}


def test_short_statements_begin_a_sentence_and_a_later_version_is_told_apart(spark):
    rows = [(1, "It is not licensed under the MIT License."), (2, "This work is licensed under the GNU General Public License, version 2 or later.")]
    got = {r.doc_id: r.licenses for r in scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: ["GPL-2.0-or-later"]}


def test_longest_rule_wins():
    assert match_rules(["gpl3-later", "gpl-warranty", "name MIT", "gpl-warranty"], RULES) == (["GPL-3.0-or-later", "MIT"], ["gpl-warranty"])


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_statements_and_tags(spark):
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Distributed under the MIT License. See LICENSE for more.": ["MIT"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1-only"],
        "name: tool\nLicense: MIT\nAuthor: A. B.": ["MIT"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "The code is released under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This library is available under the Eclipse Public License 2.0.": ["EPL-2.0"],
        "This software is distributed under the zlib license": ["Zlib"],
        "This work is licensed under CC0 1.0 Universal.": ["CC0-1.0"],
        "This project is not licensed under the MIT License.": [],
        "We asked whether this project is licensed under the MIT License.": [],
        "The licence was revoked by MIT.": [],
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    assert {t: r.licenses for t, r in zip(expected, scan(rows).orderBy("doc_id").collect())} == expected
