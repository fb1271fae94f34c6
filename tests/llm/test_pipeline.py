"""The stages of the corpus pipeline in their order, on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

KIND = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
SHARED = "This line stands in many of the documents"


def corpus() -> tuple[list[tuple], list[tuple]]:
    """Clean prose, insults, copies, near copies, shared lines, and NULL and empty texts."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(600)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(120)]
    toxic = set(range(0, 120, 6))
    for i in toxic:
        texts[i] += " you moron, what a stupid idiot"
    for i in range(1, 120, 10):
        texts[i] += f"\n{SHARED}\n"
    texts += [texts[3], texts[3].replace(" ", "  ", 1), f"{texts[5]} end", "", None]
    rows = [(i, t, "en", None if i % 9 == 0 else "web" if i % 3 else "books", len(t or "")) for i, t in enumerate(texts)]
    return rows, [(i, 1, int(i in toxic)) for i in range(100)]


def write(spark, rows: list[tuple], labels: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_works_on_what_the_one_before_kept(spark):
    rows, labels = corpus()
    folder = write(spark, rows, labels)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = docs.collect()
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: {r.doc_id for r in got} for name, got in kept.items()}
    assert not ids["toxicity"] & set(range(0, 120, 6)) and len(ids["toxicity"]) == len(rows) - 20
    assert sum(SHARED in (r.text or "") for r in kept["line dedup"]) == 1 and ids["line dedup"] == ids["toxicity"]
    assert {3, 5} <= ids["near duplicates"] and not {121, 122} & ids["near duplicates"]
    assert next(r.text for r in kept["near duplicates"] if r.doc_id == 120) == ""  # its only line was a copy
    assert ids["source mix"] <= ids["near duplicates"] and ids["source mix"]
    assert sorted((r.doc_id, r.text or "") for r in kept["source mix"]) == sorted((r.doc_id, r.text) for r in kept["encoding"])
    assert all(len(r.ids) == r.n_tokens for r in kept["encoding"])


def test_no_documents(spark):
    assert corpus_pipeline.run(spark, write(spark, [], [])).collect() == []
