"""Recognise license wording by templates with optional and replaceable regions.

A template is plain text with two kinds of markup: ``[[words]]`` may be left
out, and ``{{0-12}}`` stands for so many words of any kind.  It compiles to an
automaton over words; a text is accepted where everything else matches
exactly, whatever its punctuation, line breaks and letter case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from parkops.llm.texts import WORD, TextCoder, ascii_lower


class Template(NamedTuple):
    label: str
    wording: str


#: Short phrases that name a license.
PHRASES = [
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
]

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and [[its]] associated documentation files
[[the software]] to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute
sublicense and [[or]] sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions
[[1]] the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of
the software the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall {{1-12}} be liable for any claim damages or other liability
whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"""

_ISC = """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted provided that the above
copyright notice and this permission notice appear in all copies the software is provided as is and {{1-12}} all warranties with regard to this software
including all implied warranties of merchantability and fitness in no event shall {{1-12}} be liable for any special direct indirect or consequential
damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising
out of or in connection with the use or performance of this software"""

_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[[1]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer [[2]] redistributions in
binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
provided with the distribution """
_ADVERTISING = """[[3]] all advertising materials mentioning features or use of this software must display the following acknowledgement this product
includes software developed by {{1-20}} """
_ENDORSEMENT = ["""[[3]] [[4]] neither the name [[of]] {{1-16}} nor the names of {{0-4}} contributors may be used to endorse or promote products derived from this
software without specific prior written permission """, """[[3]] [[4]] the name of {{1-16}} may not be used to endorse or promote products derived from this
software without specific prior written permission """]
_DISCLAIMER = """this software is provided by {{1-16}} as is and any express or implied warranties including but not limited to the implied warranties of
merchantability and fitness for a particular purpose are disclaimed in no event shall {{1-16}} be liable for any direct indirect incidental special
exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business
interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any
way out of the use of this software even if advised of the possibility of such damage"""

#: How the parts of Creative Commons licenses are spelled out.
_CREATIVE = {"by": ["attribution"], "nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
             "nd": ["noderivatives", "noderivs", "no derivatives"]}


def _creative_commons() -> list[Template]:
    found = []
    for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        label = "cc-" + kind.replace(" ", "-")
        names = [f"[[creative commons]] cc {kind}", *("creative commons " + " ".join(x) for x in product(*map(_CREATIVE.get, kind.split())))]
        found += [Template(label, f"licensed under [[a]] [[the]] {name} {{{{1-1}}}} {minor}") for name in names for minor in "05"]
    return found


#: Notices of well-known licenses, and the whole text of short ones, as their publishers word them.
NOTICES = [
    Template("apache-2", "licensed under the apache license version 2.0 [[the license]]"),
    *_creative_commons(),
    Template("gpl-2", "[[licensed]] under the [[terms of the]] gnu general public license [[as published by the free software foundation]] "
                      "[[either]] version 2"),
    Template("gpl-3", "[[licensed]] under the [[terms of the]] gnu general public license [[as published by the free software foundation]] "
                      "[[either]] version 3"),
    Template("mit", _MIT),
    Template("isc", _ISC),
    Template("bsd-2", _BSD + _DISCLAIMER),
    *(Template("bsd-3", _BSD + x + _DISCLAIMER) for x in _ENDORSEMENT),
    *(Template("bsd-4", _BSD + _ADVERTISING + x + _DISCLAIMER) for x in _ENDORSEMENT),
    Template("all-rights-reserved", "copyright {{0-8}} all rights reserved"),
]

ANY = 0  # codes of words start at 2; 1 is a word of no template


class Automaton:
    """States stand before a word each: the code it must have, or ANY; ``skips`` are the states reached without a word."""

    def __init__(self, wording: str, codes: dict[str, int]):
        self.needs: list[int] = []
        self.skips: dict[int, list[int]] = {}
        for optional, least, most, plain in re.findall(r"(?s)\[\[(.*?)\]\]|\{\{(\d+)-(\d+)\}\}|((?:(?!\[\[|\{\{).)+)", wording):
            start = len(self.needs)
            self.needs += [codes.setdefault(w, len(codes) + 2) for w in WORD.findall(ascii_lower(optional or plain))] or [ANY] * int(most or 0)
            for state in [start] * bool(optional) or range(start + int(least or 0), start + int(most or 0)):
                self.skips.setdefault(state, []).append(len(self.needs))
        self.first = sorted({self.needs[s] for s in self.reached({0})})

    def reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = [s for s in self.skips.get(todo.pop(), ()) if s not in states]
            states.update(new)
            todo += new
        return states

    def match(self, words: np.ndarray, at: int) -> int:
        """Where the shortest accepted text that starts at ``at`` ends, or 0."""
        states = self.reached({0})
        for i in range(at, len(words) + 1):
            if len(self.needs) in states:
                return i
            word = words[i] if i < len(words) else -1
            states = self.reached({s + 1 for s in states if self.needs[s] in (ANY, word)} if word >= 0 else set())
            if not states:
                return 0
        return 0


_FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(
    [("template", pa.int64()), ("label", pa.string()), ("first", pa.int64()), ("beyond", pa.int64())])))])


def _scan(templates: list[Template]):
    codes: dict[str, int] = {}
    automata = [Automaton(t.wording, codes) for t in templates]
    firsts = {tuple(automaton.first) for automaton in automata}

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = TextCoder(lambda piece: np.array([codes.get(w, 1) for w in WORD.findall(ascii_lower(piece))], "<i4").tobytes(), "<i4")
        for texts in batches:
            out = []
            for text in texts:
                words, matches = coder.array(text.as_py()), []
                known = np.flatnonzero(words > 1)
                starts = {first: known[np.isin(words[known], first)].tolist() for first in firsts}
                for i, automaton in enumerate(automata):
                    for at in starts[tuple(automaton.first)]:
                        if beyond := automaton.match(words, at):
                            matches.append({"template": i, "label": templates[i].label, "first": at, "beyond": beyond})
                out.append({"n_words": len(words), "matches": matches})
            yield pa.array(out, _FOUND)
    return F.arrow_udf(scan, from_arrow_type(_FOUND))


def find_licenses(documents: DataFrame, templates: list[Template], text: str = "text", found: str = "licenses") -> DataFrame:
    """Add the struct ``found``: n_words and matches (template number, label, first word, word after the last).

    A template must begin with a fixed or an optional word.  Every place where
    one is accepted counts, overlapping ones too.  Null and empty texts have
    no words and no matches; repeated rows are judged alike; other columns
    stay as they are.
    """
    return documents.withColumn(found, _scan(templates)(F.col(text)))
