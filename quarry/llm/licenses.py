"""Licence notices in texts, found by templates with optional and replaceable regions.

A template is a line of words with two kinds of markup: ``[[words]]`` may be
missing, and ``<<n>>`` stands for any 0 to n words, such as a holder's name. It is
compiled to an automaton over words; a passage matches if all its mandatory words
stand there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import plain_words

# Phrases whose places are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Curved quotation marks are part of a word.
_AS_IS = ("as is", "“as is”")

_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "[[and associated documentation files <<3>>]] to deal in <<1>> software without restriction "
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of the software and to permit persons to whom the software is furnished to do so subject to the following "
    "conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be "
    "included in all copies or substantial portions of the software "
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<12>> be "
    "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from "
    "out of or in connection with the software or the use or other dealings in the software")

_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted [[<<6>>]] provided "
    "that the following conditions are met "
    "[[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer "
    "[[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution "
    "[[[[3]] all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by <<20>>]] "
    "[[[[3]] [[4]] neither the name of <<12>> nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission]] "
    "this software is provided by <<12>> as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall "
    "<<12>> be liable for any direct indirect incidental special exemplary or consequential damages including but not "
    "limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence "
    "or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")

_ISC = (
    "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies "
    "the software is provided as is and <<12>> disclaims all warranties with regard to this software including all "
    "implied warranties of merchantability and fitness in no event shall <<12>> be liable for any special direct indirect "
    "or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action "
    "of contract negligence or other tortious action arising out of or in connection with the use or performance of this "
    "software")

# The notices that the licences ask to put into source files.
_APACHE_FILE = (
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at [[http]] [[https]] www apache org licenses license 2 0 unless required by "
    "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied see the license for the specific language "
    "governing permissions and limitations under the license")
_GNU_FILE = (
    "is free software you can redistribute it and or modify it under the terms of the gnu {0} as published by the free "
    "software foundation either version {1} of the license or at your option any later version <<8>> is distributed in the "
    "hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness "
    "for a particular purpose see the gnu {0} for more details")
_GNU = {"gpl": "general public license", "lgpl": "lesser general public license", "agpl": "affero general public license"}
_MPL_FILE = (
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
    "distributed with this file you can obtain one at [[http]] [[https]] mozilla org mpl 2 0")

# Notices with their labels; each begins with mandatory words.
TEMPLATES = [
    *(("isc", _ISC.replace("as is", quoted)) for quoted in _AS_IS),
    *(("apache-2.0", _APACHE_FILE.replace("as is", quoted)) for quoted in _AS_IS),
    *((f"{name}-{version}", _GNU_FILE.format(words, version.replace(".", " ").removesuffix(" 0")))
      for name, words in _GNU.items() for version in (("2.0", "3.0") if name == "gpl" else ("2.1", "3.0") if name == "lgpl" else ("3.0",))),
    ("mpl-2.0", _MPL_FILE),
    ("apache-2.0", "licensed under the apache license [[version]] 2 0"),
    ("gpl-2.0", "gnu general public license [[as published by the free software foundation either]] version 2"),
    ("gpl-3.0", "gnu general public license [[as published by the free software foundation either]] version 3"),
    ("mit", "released under the [[terms of the]] mit license"),
    *(("mit", _MIT.replace("as is", quoted)) for quoted in _AS_IS),
    *(("bsd", _BSD.replace("as is", quoted)) for quoted in _AS_IS),
    ("cc-by-4.0", "licensed under [[a]] [[creative commons]] cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under [[a]] [[creative commons]] cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under [[a]] [[creative commons]] cc by sa 4 0"),
]

@dataclass
class Automaton:
    """States joined by word steps (None: any word) and free steps; the last state accepts."""
    label: str
    opening: bytes = b""
    steps: list[tuple[bytes | None, int] | None] = field(default_factory=list)
    free: dict[int, list[int]] = field(default_factory=dict)

    def closure(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest passage from ``start`` that is accepted."""
        states, end = self.closure({0}), None
        for at in range(start, len(words) + 1):
            if len(self.steps) in states:
                end = at
            if at == len(words) or not states:
                break
            moves = (self.steps[s] for s in states if s < len(self.steps))
            states = self.closure({to for word, to in filter(None, moves) if word is None or word == words[at]})
        return end


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one template; its opening is its first run of mandatory words."""
    made, opened, opening = Automaton(label), [], []
    tokens = re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template)
    for token in tokens:
        here = len(made.steps)
        if token == "[[":
            opened.append(here)
        elif token == "]]":
            made.free.setdefault(opened.pop(), []).append(here)
        elif token.startswith("<<"):
            n = int(token[2:-2])
            made.steps += [(None, here + i + 1) for i in range(n)]
            for i in range(n):
                made.free.setdefault(here + i, []).append(here + n)
        else:
            made.steps.append((token.encode(), here + 1))
    for token in tokens:
        if token[0] in "[<":
            break
        opening.append(token)
    if not opening or opened:
        raise ValueError(f"a template needs mandatory words first and closed regions: {template!r}")
    made.opening = " ".join(opening).encode()
    return made


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word positions at which ``phrase`` starts in words joined, and enclosed, by single spaces."""
    sought, at, word, counted = b" " + phrase + b" ", -1, 0, 0
    while (at := joined.find(sought, at + 1)) >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))


def _scan(phrases: dict[str, str], templates: list[tuple[str, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [compile_template(*t) for t in templates]
        for batch in batches:
            counts, mentions, notices = [], [], []
            for text in batch["text"].to_pylist():
                words = plain_words(text or b"")
                joined = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                mentions.append([{"label": label, "first": at, "end": at + phrase.count(" ") + 1}
                                 for phrase, label in phrases.items() for at in places(joined, phrase.encode())])
                notices.append([{"label": a.label, "first": at, "end": end} for a in automata
                                for at in places(joined, a.opening) if (end := a.match(words, at)) is not None])
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(mentions, _FOUND),
                                   pa.array(notices, _FOUND)], ["doc_id", "n_words", "mentions", "notices"])
    return run


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence phrases and complete notices of every document.

    Returns ``doc_id``, ``n_words``, ``mentions`` (places of the phrases),
    ``notices`` (passages that match a template; both with label, first word and
    the word after the last) and ``score``: 1 with a complete notice, 0.5 with only a
    phrase, else 0. Only ``doc_id`` and ``text`` are read; one row per input row. A null
    text is empty. Each repeated place counts.
    """
    found = "array<struct<label: string, first: long, end: long>>"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _scan(phrases, templates), f"doc_id long, n_words long, mentions {found}, notices {found}").withColumn(
        "score", F.when(F.size("notices") > 0, 1.0).when(F.size("mentions") > 0, 0.5).otherwise(0.0))
