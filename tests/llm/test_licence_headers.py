"""Official licence headers, plain and in the comments of several languages."""

from __future__ import annotations

import pytest

from tidypanel.llm import licences

GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
HEADERS = {
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-3.0-or-later": GPL.format(":", ",", 3),
    "GPL-2.0-or-later": GPL.format(";", ";", 2),
    "ISC": """Copyright (c) 2020 The Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer;
* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution; and
* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.""",
}


@pytest.mark.parametrize("first, mark, last", [("", "", ""), ("/*\n", " * ", "\n */\nint x;"), ("", "# ", "\nx = 1"), ("", "// ", "\nint x;")])
def test_official_headers_are_recognised(spark, first, mark, last):
    rows = [(name, first + "\n".join((mark + line).rstrip() for line in text.split("\n")) + last) for name, text in HEADERS.items()]
    table = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r.doc_id: r for r in licences.recognise_licences(table).collect()}
    assert {name: [x.licence for x in r.licences] for name, r in found.items()} == {name: [name] for name in HEADERS}
    assert found["GPL-2.0-or-later"].sentence_ids[-2:] == ["gpl_hope", "gpl_implied"]
