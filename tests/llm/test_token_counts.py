import os

import sentencepiece

from tarmac.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_whole_text_encoding(spark, data_dir):
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    got = token_counts.document_token_counts(spark, f"{data_dir}/odd").collect()
    for r in got:
        n = len(encoder.encode(texts[r.doc_id]))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(texts[r.doc_id].encode()), n > 4096)


def test_spacing_and_special_strings(spark, odd_docs, no_docs):
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ["", " ", "  ", "a", " a", "a ", "a  b", "   a   b   ", "a\n b\n\n c\t", "▁a ▁▁b", "<s> </s> <unk>", "a" * 300,
             "　x y", "\x00z", " " * 40 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, MODEL, 5).collect()}
    assert got == {i: len(encoder.encode(t)) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(odd_docs, MODEL, 5).count() == 12
    assert token_counts.count_tokens(no_docs, MODEL, 5).count() == 0


def test_counts_need_no_shuffle(spark, odd_docs):
    plan = token_counts.count_tokens(odd_docs.coalesce(1), MODEL, 5)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan and "Join" not in plan
    assert "word" in token_counts.frequent_pre_tokens(spark.createDataFrame([("a word a word",)] * 3, "text string"))
