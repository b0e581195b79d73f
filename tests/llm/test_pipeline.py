import zlib
from collections import defaultdict

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.scratch(stage(spark, docs, base), "test-stage")
        assert docs.columns == columns
        if name != "source mix":
            assert 0.5 * left < docs.count() < left
            left = docs.count()
    full = defaultdict(int)
    for r in corpus_pipeline.packed(spark, docs, base).collect():
        full[r.sequence_id] += r.length
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    assert max(full.values()) <= 1024 and sum(full.values()) > 0.97 * 1024 * len(full)


def test_run_covers_all_stages(spark, data_dir):
    assert "sequence_id" in corpus_pipeline.run(spark, f"{data_dir}/sf0.001").columns
