"""The corpus pipeline and each of its stages on small tables made up for the test."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {
    "en": "the meeting was held in a small town near river where people talked about weather and their work".split(),
    "pt": "a reuniao aconteceu numa cidade pequena perto do rio onde pessoas falavam sobre tempo e seu trabalho".split(),
}
PASSAGE = "this passage of more than fifty bytes stands in two documents of the table"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Folder with a table of documents, those documents, and a folder whose table is empty."""
    rng = np.random.default_rng(5)
    text = lambda lang: " ".join(np.array(WORDS[lang])[rng.integers(0, len(WORDS[lang]), 80)])
    rows = [(i, text(("en", "pt")[i % 2]), ("en", "pt")[i % 2]) for i in range(120)]
    rows += [(200, rows[0][1], "en"), (0, rows[0][1], "en"), (201, f"{text('en')} {PASSAGE} {text('en')}", "en")]
    rows += [(202, f"{text('en')} {PASSAGE} {text('en')}", None), (203, text("en") + " write to ana.lima@example.org", "en")]
    rows += [(204, None, None), (205, "", "en"), (None, text("en"), None), (206, text("pt") * 100, "pt")]
    docs = spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows], SCHEMA)
    folder = tmp_path_factory.mktemp("lake")
    docs.write.parquet(f"{folder}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/empty/documents.parquet")
    return f"{folder}/full", spark.read.parquet(f"{folder}/full/documents.parquet"), f"{folder}/empty"


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_stages_do_their_work_and_keep_the_rest(spark, lake):
    folder, docs, _ = lake
    before = texts(docs)
    known = corpus_pipeline.known_languages(spark, docs, folder)
    left = texts(known)
    assert known.columns == docs.columns and not {204, 205} & left.keys() and len(left) >= 0.95 * (len(before) - 2)
    single = corpus_pipeline.without_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns and single.count() == len(before) - 2  # 200 copies 0; null and empty texts are alike
    assert texts(single).keys() == before.keys() - {200, 205}
    unique = corpus_pipeline.without_repeated_passages(spark, single, folder)
    assert PASSAGE in texts(unique)[201] and PASSAGE not in texts(unique)[202] and unique.columns == docs.columns
    private = corpus_pipeline.with_pseudonyms(spark, docs, folder)
    changed = {i for i, t in texts(private).items() if t != before[i]}
    assert changed == {203} and private.count() == docs.count()
    packed = corpus_pipeline.packed(spark, docs, folder).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
    assert {*packed["doc_id"].dropna()} == before.keys() - {None}


def test_whole_pipeline_and_empty_table(spark, lake):
    folder, docs, empty = lake
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert {203, 206} <= {*packed["doc_id"].dropna()} and not {200, 204, 205} & {*packed["doc_id"].dropna()}
    assert corpus_pipeline.run(spark, empty).count() == 0
