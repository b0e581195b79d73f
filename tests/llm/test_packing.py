import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_are_the_documents_tokens(spark, data_dir):
    encoder = Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    ids = {i: [*encoder.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    pieces = packing.packed_documents(spark, f"{data_dir}/odd").collect()
    by_doc = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        own = ids[p.doc_id][p.start:p.start + p.length]
        assert p.start == sum(x.length for x in by_doc[p.doc_id]) and p.piece == len(by_doc[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        by_doc[p.doc_id].append(p)
    assert all(sum(p.length for p in by_doc[i]) == len(own) for i, own in ids.items())
    assert all(len(own) == -(-len(ids[i]) // 1024) for i, own in by_doc.items())
    least = -(-sum(map(len, ids.values())) // 1024)
    assert check_sequences(pieces, 1024) <= 1.01 * least + 1


def test_white_space_special_strings_and_round_trip(spark, odd_docs, no_docs):
    encoder = Tokenizer.from_file(TOKENIZER)
    texts = ["", " ", "a", "a  b", "a   b \n c\n\n\n d", "\n \n x", "it's  'll\t\t1 2", "don't,no.'s a.b;C :d é,è!?", "<|endoftext|> a<|endoftext|>b ", "!\x1c?\x1d x",
             "　a\xa0b \x85 c", "漢字 🙂🙂", "z" * 5000, "the cat " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, TOKENIZER, 2, capacity=50, keep_ids=True).collect()
    check_sequences(pieces, 50)
    for i, text in enumerate(texts):
        own = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == i)
        assert np.frombuffer(own, "<u4").tolist() == [*encoder.encode(text, add_special_tokens=False).ids, 2]
    assert {p.doc_id for p in packing.pack_documents(odd_docs, TOKENIZER, 2).collect()} == {5, 3, 9, 7, 8, None, 11, 12, 13}
    assert packing.pack_documents(no_docs, TOKENIZER, 2).count() == 0


def test_runs_of_white_space_too_long_for_the_fast_splitter():
    encoder, text = packing.Encoder(TOKENIZER), "a" + " \n" * 1_000_000 + "b <|endoftext|>"
    with pytest.raises(ValueError):
        encoder.fast.encode(text, allowed_special="all")
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_plan_covers_every_piece_with_few_sequences():
    rng = np.random.default_rng(3)
    for capacity, lengths in ((100, rng.integers(1, 101, 5000)), (100, rng.integers(34, 60, 999)), (64, [1] * 1000), (10, [4, 4, 4, 6, 3])):
        counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
        used, places = defaultdict(int), defaultdict(list)
        for length, first, pieces, sequence, offset in packing.plan_sequences(counts, capacity).tolist():
            assert first == used[length]
            used[length] += pieces
            for s in range(sequence, sequence + pieces):
                places[s].append((offset, length))
        assert used == counts
        assert all(sum(n for _, n in own) <= capacity and sum(n > capacity // 3 for _, n in own) <= 2 for own in places.values())
        assert all(o == sum(n for p, n in own if p < o) for own in places.values() for o, _ in own)
        halves = sum(n > capacity / 2 for n in lengths)
        thirds = -(-sum(n > capacity / 3 for n in lengths) // 2)
        assert len(places) <= 1.03 * max(halves, thirds, sum(lengths) / capacity) + 1


def test_a_long_table_of_tasks_is_not_broadcast(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(packing, "BROADCAST", 0)
    pieces = packing.pack_documents(odd_docs, TOKENIZER, 2, capacity=50).collect()
    check_sequences(pieces, 50)
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces) > 12
