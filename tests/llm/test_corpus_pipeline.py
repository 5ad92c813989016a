"""The corpus pipeline from end to end on small tables made up for the tests."""

import os
import random
import tempfile

import pytest

import corpus_pipeline

WORDS = "river stone market window garden letter summer bridge paper music winter engine forest silver ticket harbour".split()


@pytest.fixture(scope="module")
def folder(spark):
    """Clean texts, copies of some, and texts with the invented insult "grumbox", all with labels."""
    rnd = random.Random(8)
    texts = [" ".join(rnd.choice(WORDS) for _ in range(60)) + "." for _ in range(80)]
    near = texts[3] + " again"
    texts += [texts[0], texts[1].replace(" ", "  "), near, None, ""]
    texts += [f"{' '.join(rnd.sample(WORDS, 12))}. You grumbox, grumbox!" for _ in range(40)]
    path = tempfile.mkdtemp(prefix="tillroll-corpus-")
    rows = [(n, text, "en", "a" if n % 3 else None, "extra") for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int("grumbox" in (text or ""))) for n, text in enumerate(texts)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_a_stopped_run_goes_on_at_the_stage_that_failed(spark, folder, monkeypatch):
    work, stages, calls = tempfile.mkdtemp(prefix="tillroll-run-"), corpus_pipeline.STAGES, []

    def traced(name, stage, fail):
        def run(spark, docs, sf_dir):
            calls.append((name, docs))
            if fail:
                raise RuntimeError("stopped")
            return stage(spark, docs, sf_dir)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [traced(*stage, stage[0] == "mixing") for stage in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, work)
    assert [name for name, _ in calls] == ["toxicity", "exact_dedup", "near_dedup", "mixing"]
    kept = {name: {row.doc_id for row in docs.collect()} for name, docs in calls}
    assert kept["exact_dedup"] == set(range(85))  # every insult is gone and nothing else
    assert kept["exact_dedup"] - kept["near_dedup"] == {80, 1, 84}  # the longest copy stays, then the first
    assert len(kept["near_dedup"] - kept["mixing"]) == 1 and kept["near_dedup"] - kept["mixing"] <= {3, 82}
    assert calls[-1][1].columns == ["doc_id", "text", "lang", "source", "row"]

    calls.clear()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [traced(*stage, False) for stage in stages])
    packed = corpus_pipeline.run(spark, folder, work)
    assert [name for name, _ in calls] == ["mixing", "packing"]
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} <= kept["mixing"]
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and all(row[1] <= 4096 for row in sizes)
