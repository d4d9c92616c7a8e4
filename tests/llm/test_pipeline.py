"""Every stage of the pipeline on odd rows: what goes, what stays, and with which columns. All texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = " ".join(f"q{k}" for k in range(40)) + ". the answer is blue whale."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    story = lambda k: " ".join(f"the word{k * 40 + j}" for j in range(40))
    rows = [(k, f"Read more\n{story(k)}", "en", "src9") for k in range(30)]
    rows += [(30, rows[3][1], None, "src9"), (31, f"{story(90)} {PASSAGE} {story(91)}", "en", "src1"), (None, story(50), "en", None), (33, "жжж", None, "src1")]
    rows += [(34, None, "en", "src1"), (35, "12 ?!", "en", "src1"), (36, story(60), "en", "src1"), (36, story(60), "en", "src1")]
    table = spark.createDataFrame([(i, t, lang, s, len(t or ""), "x", 7) for i, t, lang, s in rows], "doc_id long, text string, lang string, source string, n_chars long, copies string, score int")
    table.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, folder))
        left[name] = sorted((r.doc_id for r in docs.collect()), key=str)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    clean = [*range(31), 31, 36, 36, None]
    as_text = lambda ids: sorted(ids, key=str)
    assert left["language"] == left["boilerplate lines"] == as_text(clean)
    # Of copies the one with the least number stays; rows that repeat a number are one document.
    assert left["near-duplicates"] == as_text(i for i in clean if i != 30)
    assert left["benchmark leaks"] == as_text(i for i in clean if i not in (30, 31))
    assert set(left["source mix"]) <= set(left["benchmark leaks"]) and None in left["source mix"]
    assert docs.columns == [*(c for c in columns if c != "copies"), "n_tokens", "copies"]
    assert not docs.where(F.col("text").contains("Read more")).count()


def test_stages_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, folder))
        assert docs.count() == 0
