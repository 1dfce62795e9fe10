"""The whole preparation of a corpus, on small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tidemark.llm import bpe

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, score string"
LABELS = "doc_id long, quality int, toxic int"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def written(spark, folder, texts, labels):
    """A data set folder; the documents also have columns whose names the stages use themselves."""
    rows = [(i, t, "en", ("a", "b", None)[(i or 0) // 3 % 3], None if t is None else len(t), -1, "x") for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_odd_rows_pass(spark, tmp_path):
    """Made-up insults stand in for real ones."""
    toxic = {i for i in range(240) if i % 3 == 0}
    texts = [(i, words(60, i) + (f" you grobnik {words(20, -i)} fleezer" if i in toxic else "")) for i in range(240)]
    copied = words(80, 999)
    texts += [(i, copied) for i in range(300, 320)]
    texts += [(None, words(30, 7)), (400, None), (401, ""), (402, " \n"), (403, words(20_000, 8)), (1, texts[1][1])]
    folder = written(spark, tmp_path, texts, [(i, 1, int(i in toxic)) for i in range(240)] + [(None, None, None)])
    got = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in got}
    assert not ids & toxic
    assert len(ids & set(range(300, 320))) <= 1
    assert len(ids & set(range(240))) > 80
    back = bpe.decode(spark.createDataFrame(got), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = dict(texts)
    assert all(r["text"] == (whole[r["doc_id"]] or "") for r in back.collect())


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [])).count() == 0
