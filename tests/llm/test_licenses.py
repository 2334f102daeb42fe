"""Licence templates and phrases on small made-up notices."""

from __future__ import annotations

import pytest

from quarry.llm.hashing import plain_words
from quarry.llm.licenses import TEMPLATES, compile_template, scan_licenses


def accepts(template, text):
    words = plain_words(text.encode())
    return compile_template("x", template).match(words, 0) == len(words)


def test_optional_and_replaceable_regions():
    template = "granted by <<2>> to [[any [[other]] person]] for use"
    for text in ("granted by to for use", "Granted by Ann Lee to any person, for use", "granted by X to any other person for use"):
        assert accepts(template, text)
    for text in ("granted by a b c to for use", "granted by a to any for use", "granted by a to for", "granted to for use"):
        assert not accepts(template, text)


def test_longest_passage_wins():
    assert compile_template("x", "version 2 [[or later]]").match([b"version", b"2", b"or", b"later"], 0) == 4


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{CLAUSE}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_licences_match_only_with_all_their_conditions():
    """Changed conditions are made up for the test."""
    labels = lambda text: {label for label, template in TEMPLATES if accepts(template, text)}
    begins = lambda text: any(compile_template(*t).match(plain_words(text.encode()), 0) for t in TEMPLATES)
    assert labels(MIT) == labels(MIT.replace('"AS IS"', "“AS IS”").replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "ANN LEE")) == {"mit"}
    assert labels(BSD) == labels(BSD.replace(CLAUSE, "")) == {"bsd"}
    for text in (MIT.replace("shall be included", "may be included"), MIT.replace("conditions:", "conditions: no resale."),
                 MIT[:300], BSD.replace("must retain", "may drop"), BSD.replace("2. Redis", "Pay first. 2. Redis"), BSD[:150]):
        assert not begins(text)


NOTICES = {
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "lgpl-2.1": """is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later
version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


@pytest.mark.parametrize("label", NOTICES)
def test_notices_match_as_a_whole(label):
    """One changed mandatory word, made up for the test, makes a notice fail."""
    text = NOTICES[label]
    labels = lambda text: {name for name, template in TEMPLATES if accepts(template, text)}
    assert labels(text) == {label}
    for old, new in (("License", "Licence"), ("Software", "Program"), ("SOFTWARE", "PROGRAM")):
        assert old not in text or labels(text.replace(old, new, 1)) == set()


@pytest.mark.parametrize("bad", ["[[a]] b", "a [[b", "<<2>> a"])
def test_template_without_opening(bad):
    with pytest.raises(ValueError):
        compile_template("x", bad)


def test_documents(spark):
    rows = [(1, "MIT License, mit-license! Released under the MIT License.", "a"), (2, None, None), (3, "", "b"),
            (4, "Licensed under the Apache License, Version 2.0.", "c"), (5, "permit licenses", "d"),
            (6, "cc by " * 5000, "e"), (None, "ÉMIT LICENSE mit license", "f"), (5, "permit licenses", "d")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()}
    assert [m.first for m in got[1].mentions] == [0, 2, 7]
    assert [(n.label, n.first, n.end) for n in got[1].notices] == [("mit", 4, 9)]
    assert [(n.label, n.first, n.end) for n in got[4].notices] == [("apache-2.0", 0, 8)]
    assert [m.first for m in got[6].mentions] == list(range(0, 10_000, 2))
    assert [m.first for m in got[None].mentions] == [2]
    assert [got[i].score for i in (1, 2, 3, 5, 6)] == [1, 0, 0, 0, 0.5]
    assert [got[i].n_words for i in (1, 2, 3, 5)] == [9, 0, 0, 2]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
