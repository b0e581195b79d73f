import re
import time

from tarmac.llm import licenses

# License lines made up for the tests.
TEXTS = [
    "Released under the MIT License. Also under\nthe mit license!", "Apache License, Version 2.0", "CC BY-NC 4.0", "", None,
    "under the mitlicense", "Copyright (c) 2020 Jane Doe. All rights reserved.", "copyright of all rights",
    "Licensed under the Apache License 2.0", "GNU General Public License", "under the terms of the GNU General Public License",
    "x " * 50_000 + "cc by nc",
]

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""


def by_hand(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(label, i) for label, phrase in licenses.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for _, i in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for x, _ in found}))


def test_phrases_match_by_hand(spark, data_dir):
    made_up = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for docs in (made_up, spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")):
        texts = dict(map(tuple, docs.collect()))
        for r in licenses.scan_licenses(docs, licenses.PHRASES, licenses.TEMPLATES).collect():
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(texts[r.doc_id])
            assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_optional_and_replaceable_regions():
    automaton = licenses.compile_template("x", "a b [c [d]] {2} e")
    accepts = lambda line: automaton.passage(line.encode().split(), 0)
    assert [accepts(x) for x in ("a b e", "a b c e", "a b c d e", "a b q q e", "a b c d q q e z")] == [3, 4, 5, 5, 7]
    assert [accepts(x) for x in ("a b", "a e", "a b q q q e", "a c b e", "")] == [0] * 5


def test_notices_of_any_length():
    notice = licenses.compile_template("x", dict(licenses.TEMPLATES)["all-rights-reserved"])
    accepts = lambda line: notice.passage(line.encode().split(), 0)
    regents = "copyright c 1990 1993 the regents of the university of california all rights reserved"
    assert accepts(regents) == accepts(f"{regents} and more all rights reserved") == 14
    assert accepts("copyright c " + "2001 " * 500 + "all rights reserved") == 505
    assert accepts("copyright c 2001 one copyright c 2002 two all rights reserved") == accepts("copyright c 2001 all rights") == 0


def test_whole_license_texts(spark):
    # The altered texts are made up for the test, but for the condition on good and evil.
    texts = {
        MIT: "mit", MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\nTHE SOFTWARE IS", 1): "mit-opening",
        MIT[:300]: "mit-opening", BSD % "": "bsd-2-clause", BSD % NAMES: "bsd-3-clause",
        BSD % "\n3. No commercial use.": "bsd-opening",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs, licenses.PHRASES, licenses.TEMPLATES).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_template_labels(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs, licenses.PHRASES, licenses.TEMPLATES).collect()}
    assert [got[i] for i in (5, 6, 7, 8, 9, 10)] == ["", "all-rights-reserved", "", "apache-2", "", "gpl"]
    assert licenses.scan_licenses(odd_docs, licenses.PHRASES, licenses.TEMPLATES).count() == 12
    assert licenses.scan_licenses(no_docs, licenses.PHRASES, licenses.TEMPLATES).count() == 0


def labels_of(text):
    words = text.encode().translate(licenses.WORD_BYTES).split()
    automata = [licenses.compile_template(*t) for t in licenses.TEMPLATES]
    return [label for label, _, _ in licenses.longest_from_each(licenses.find_templates(words, automata))]


def test_names_of_any_length():
    # Made-up holders of a license.
    holders = " ".join(f"Holder{i} and" for i in range(40)) + " Sons"
    mit = MIT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", holders)
    assert holders in mit and labels_of(mit) == ["mit"] and labels_of(mit + " " + MIT) == ["mit", "mit"]
    bsd = BSD % NAMES.replace("the copyright holder", holders)
    assert labels_of(bsd) == labels_of(BSD % NAMES) == ["bsd-3-clause"] and labels_of(BSD % "") == ["bsd-2-clause"]
    # A text that breaks off in the names does not borrow the end of the next one.
    cut = MIT[:MIT.index("THE AUTHORS")]
    assert labels_of(f"{cut} {MIT}") == ["mit-opening", "mit"]


def test_time_grows_with_the_text():
    automata = [licenses.compile_template(*t) for t in licenses.TEMPLATES]
    cut = MIT[:MIT.index("THE AUTHORS")]
    for text in ("under the gnu general public license ", cut, "copyright (c) "):
        words = text.encode().translate(licenses.WORD_BYTES).split()
        seconds = []
        for copies in (20_000 // len(words), 160_000 // len(words)):
            start = time.process_time()
            licenses.find_templates(words * copies, automata)
            seconds.append(time.process_time() - start)
        # Eight times the text; the square would be 64 times.
        assert seconds[1] < 24 * seconds[0]
