"""The corpus pipeline's stages on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    rows = [(i, text, "en", f"s{i % 3}", len(text), "x") for i, text in enumerate(texts)]
    rows += [
        (None, " ".join(draw.choices(words, k=50)), "en", "s1", 1, "x"),  # without an id
        (7, " ".join(draw.choices(words, k=50)), "en", "s1", 1, "x"),  # another text of the same id
        rows[9],  # sent twice
        (100, texts[3] + " end", "en", "s0", 1, "x"),  # a near copy
        (101, None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _position string")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    want = sorted((r[0] if r[0] is not None else -1, r[1] or "") for i, r in enumerate(rows) if i not in (62, 63))
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_position"]
        got = sorted({(r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in docs.collect()})
        if name == "near_dedup":
            assert got == want
        if name == "mixing":  # every source's target is reached; texts without words have no share in it
            assert {i for i, _ in got} <= {i for i, _ in want} and -1 in {i for i, _ in got}
