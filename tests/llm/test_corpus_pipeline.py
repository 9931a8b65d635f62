"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(n))
    shared = prose(60)
    rows = [(i, prose(120) + "\n" + (shared if i % 4 == 0 else prose(60)), "en", f"s{i % 3}", 1) for i in range(90)]
    near = rows[1][1].replace("\n", " new\nnew ")  # differs in both of its lines
    rows += [(200, near, "en", "s1", 1), (201, "too short", "en", "s1", 1), (202, None, None, None, None)]
    rows += [(203, rows[5][1] + "\nand a few words of its own", "en", "s2", 1)]  # repeats all lines of document 5
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({r["doc_id"]: r for r in docs.collect()})
    assert set(kept[0]) == {*range(90), 200, 203}
    assert set(kept[1]) == {*range(90), 200}
    assert sum(shared in r["text"] for r in kept[1].values()) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in kept[1].values())
    assert set(kept[2]) == set(kept[3]) == set(kept[4]) == set(range(90))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
