"""License wording found by templates with optional and replaceable regions.

A template is written as words with markup: `[...]` may be left out, and
`{n}` stands for up to n words of any kind (a name, a year). `{-word}` stands
for any number of words but `word`, up to where the template goes on; with a
word from the template's beginning, names of any length fit, and no passage
runs into the next license. A template is compiled into an automaton over
words, which accepts a passage only when all its mandatory words match exactly
and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents

# Label and phrase of short license mentions.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

MIT_OPENING = ("permission is hereby granted free of charge to any person obtaining a copy of this software "
               "and associated documentation files the software to deal in the software without restriction")
BSD_OPENING = ("redistribution and use in source and binary forms with or without modification are permitted "
               "provided that the following conditions are met")
ISC_OPENING = ("permission to use copy modify and [or] distribute this software for any purpose with or without fee is "
               "hereby granted")
BSD_CONDITIONS = (
    f"{BSD_OPENING} [1] [a] redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer [2] [b] redistributions in binary form must reproduce the above copyright notice this "
    "list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution")
BSD_ADVERTISING = (
    "[3] [c] all advertising materials mentioning features or use of this software must display the following "
    "[acknowledgement] [acknowledgment] this product includes software developed by {-redistribution}")
BSD_NAMES = [
    "[3] [4] [c] [d] neither the {1} of {-redistribution} nor the names of {3} contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission",
    "[3] [4] [c] [d] the name [s] of {-redistribution} may not be used to endorse or promote products derived from this software "
    "without specific prior written permission",
]
BSD_DISCLAIMER = (
    "this software is provided [by {-redistribution}] as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {-redistribution} be liable for "
    "any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
    "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the "
    "use of this software even if advised of the possibility of such damage")

# Label and template of license grants and notices, in the words of the public license texts. An
# opening whose text goes on in other words, or not at all, has a label of its own.
TEMPLATES = [
    ("mit", f"{MIT_OPENING} including without limitation the rights to use copy modify merge publish distribute sublicense "
            "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
            "the following conditions the above copyright notice and this permission notice [including the next paragraph] "
            "shall be included in all copies or substantial portions of the software the software is provided as is without "
            "warranty of any kind express or implied including but not limited to the warranties of merchantability fitness "
            "for a particular purpose and [noninfringement] [non infringement] in no event shall {-permission} be liable for any claim "
            "damages or other liability whether in an action of contract tort or otherwise arising from out of or in "
            "connection with the software or the use or other dealings in the software"),
    ("mit-opening", MIT_OPENING),
    ("apache-2", "licensed under the apache license [version] 2 [0] [the license] [you may not use this file except "
                 "in compliance with the license]"),
    ("apache-2", "apache license 2 0"),
    ("bsd-2-clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    *[("bsd-3-clause", f"{BSD_CONDITIONS} {names} {BSD_DISCLAIMER}") for names in BSD_NAMES],
    *[("bsd-4-clause", f"{BSD_CONDITIONS} {BSD_ADVERTISING} {names} {BSD_DISCLAIMER}") for names in BSD_NAMES],
    ("bsd-opening", BSD_OPENING),
    ("isc", f"{ISC_OPENING} provided that the above copyright notice and this permission notice appear in all copies the "
            "software is provided as is and {-permission} [disclaims] [disclaim] all warranties with regard to this software including "
            "all implied warranties of merchantability and fitness in no event shall {-permission} be liable for any special direct "
            "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether "
            "in an action of contract negligence or other tortious action arising out of or in connection with the use or "
            "performance of this software"),
    ("isc-opening", ISC_OPENING),
    ("gpl", "under the [terms of the] gnu general public license [as published by the free software foundation] "
            "[either] [version {2}]"),
    ("lgpl", "under the [terms of the] gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "creative commons attribution {1} noncommercial"),
    ("cc-by-sa", "cc by sa [{2}]"),
    ("all-rights-reserved", "copyright {-copyright} all rights reserved"),
]

# Each byte of a text as words see it: ASCII letters in lower case, digits and
# bytes above ASCII as they are, all others as spaces.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Automaton:
    """States from 0 on; the last one accepts. A step under None takes any word but that of the state in `barred`.

    Of an automaton with barred words, the shortest accepted passage counts, else the longest.
    """

    label: str
    start: bytes
    begin: frozenset[int]
    steps: list[dict[bytes | None, frozenset[int]]]
    barred: dict[int, bytes]

    def passage(self, words: list[bytes], first: int) -> int:
        """Words in the accepted passage that starts at `first`; 0 if none does."""
        states, best = self.begin, 0
        for length in range(1, len(words) - first + 1):
            word = words[first + length - 1]
            states = frozenset().union(*(self.steps[s].get(w, frozenset()) for s in states
                                         for w in ((word,) if self.barred.get(s) == word else (word, None))))
            if not states:
                break
            if len(self.steps) - 1 in states:
                best = length
                if self.barred:
                    break
        return best


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of a template, which has to begin with a mandatory word."""
    steps: list[list[tuple[bytes | None, int]]] = [[]]
    skips: list[set[int]] = [set()]
    opened: list[int] = []
    barred: dict[int, bytes] = {}

    def then(word: bytes | None) -> None:
        steps[-1].append((word, len(steps)))
        steps.append([])
        skips.append(set())

    for part in re.findall(r"\[|\]|\{-?\w+\}|[^\s\[\]{}]+", template):
        if part == "[":
            opened.append(len(steps) - 1)
        elif part == "]":
            skips[opened.pop()].add(len(steps) - 1)
        elif part[:2] == "{-":
            region = len(steps) - 1
            barred[region] = part[2:-1].encode()
            steps[region].append((None, region))
            skips[region].add(region + 1)
            steps.append([])
            skips.append(set())
        elif part[0] == "{":
            for _ in range(int(part[1:-1])):
                skips[-1].add(len(steps))
                then(None)
        else:
            then(part.encode())
    reach: list[frozenset[int]] = [frozenset()] * len(steps)
    for s in reversed(range(len(steps))):
        reach[s] = frozenset([s]).union(*(reach[t] for t in skips[s]))
    start = re.match(r"[^\[{]+", template)[0].strip()
    return Automaton(label, f" {start} ".encode(), reach[0], [
        {word: reach[to] for word, to in own} for own in steps], barred)


def find_templates(words: list[bytes], automata: list[Automaton]) -> list[tuple[str, int, int]]:
    """(label, first word, number of words) of every place where a template is accepted."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for automaton in automata:
        at = line.find(automaton.start)
        first = counted = 0
        while at >= 0:
            first, counted = first + line.count(b" ", counted, at), at
            if length := automaton.passage(words, first):
                found.append((automaton.label, first, length))
            at = line.find(automaton.start, at + 1)
    return found


def longest_from_each(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Of the matches that start at the same word only the longest."""
    return list({first: (label, first, n) for label, first, n in sorted(found, key=lambda m: m[2])}.values())


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]], templates: list[tuple[str, str]],
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License wording per document, in whole texts.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (smallest and largest start of such a place, null without any),
    base_labels (of the phrases) and labels (of phrases and templates), both
    distinct, sorted and comma-joined, score (share of the words that lie in
    license wording) and spans (label, first word, words of every match).
    Of templates that match from the same word on, the longest counts. Null
    counts as empty, which has no words and score 0. Repeated rows are
    scanned each.
    """
    plain = [compile_template(label, phrase) for label, phrase in phrases]
    marked = [compile_template(label, template) for label, template in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().translate(WORD_BYTES).split()
                base, more = find_templates(words, plain), longest_from_each(find_templates(words, marked))
                starts = [first for _, first, _ in base]
                covered = {w for _, first, n in base + more for w in range(first, first + n)}
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(base),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted({label for label, _, _ in base})),
                    "labels": ",".join(sorted({label for label, _, _ in base + more})),
                    "score": len(covered) / max(len(words), 1),
                    "spans": [{"label": label, "first": first, "words": n} for label, first, n in base + more]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field(0), *FOUND]))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
                            "first_word long, last_word long, base_labels string, labels string, score double, "
                            "spans array<struct<label: string, first: long, words: long>>")


FOUND = [
    pa.field("n_words", pa.int64()), pa.field("n_base", pa.int64()), pa.field("first_word", pa.int64()),
    pa.field("last_word", pa.int64()), pa.field("base_labels", pa.string()), pa.field("labels", pa.string()),
    pa.field("score", pa.float64()),
    pa.field("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64())]))),
]


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License wording in every document."""
    return scan_licenses(documents(spark, base_dir), PHRASES, TEMPLATES).drop("spans")
