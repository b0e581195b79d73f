import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tarmac.llm import token_alignment
from tarmac.llm.packing import byte_of_character


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    first, second = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    byte = byte_of_character()

    def spans(tokens):
        at, result = 0, []
        for i, own in tokens:
            result.append((i, at, at + len(own)))
            at += len(own)
        return result

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    rows, links, held = [], [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or any(b"".join(own for _, own in t) != b" " + text.encode() for t in (a, b)):
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in t if lo <= s and e <= hi) for t in (a, b)) for lo, hi in zip([0, *cuts], cuts))
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
        held.update(set(links[-1]))
        rows.append((len(a), len(b), len(cuts), len(links[-1]), hashlib.sha256(groups.encode()).hexdigest()))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    return [(*r[:4], sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own), r[4]) for r, own in zip(rows, links)]


# Texts made up for the test: strings of special tokens, bytes, marks of spaces, odd white space and other scripts.
TEXTS = ["Hello world", "Hello  world\n\n  again", "<|endoftext|> plain <s> </s> <0x41>", "a▁b", "", None, " ", "\t", "naïve 漢字 🙂 ẞ", "don't 1234567",
         "Hello world", "x" * 300, " lead and trail ", " 　", "\x00\x01", "é ﬁ", "Hello world again and again"]


def test_matches_by_hand(spark, data_dir, monkeypatch):
    odd = [r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").orderBy("doc_id").limit(150).collect()]
    texts = TEXTS + [t for t in odd if len(t or "") < 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = by_hand(texts)
    for frequent in (1_000_000, 500, 1):
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files()).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_odd_rows(odd_docs, no_docs):
    rows = token_alignment.align_tokens(odd_docs, *files()).collect()
    assert len(rows) == 12 and sum(r.n_a == 0 and r.groups_sha256 == "" for r in rows) == 3
    assert token_alignment.align_tokens(no_docs, *files()).count() == 0
