"""From raw documents to packed training sequences, one written table after another.

Each stage is a function of (spark, docs, lake_dir) that returns a DataFrame; its result is written
as Parquet and read again as the next stage's `docs`.  All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.characters import held_out
from microlake.llm.language import fit_languages, identify_languages
from microlake.llm.packing import packed_documents
from microlake.llm.pseudonyms import pseudonymized
from microlake.llm.queries import DEFAULT_KEY
from microlake.llm.repeats import without_repeats
from microlake.llm.simhash import distinct_documents
from microlake.plans.lake import lake_table
from microlake.session import workspace


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """`columns` of docs, with `text` as the text and its length as `n_chars`."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return docs.select(*(new[c].alias(c) if c in new else F.col(c) for c in columns))


def known_languages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents in one of the languages that the lake's labelled documents are in."""
    models = fit_languages(lake_table(spark, lake_dir, "documents").where(~held_out()))
    return identify_languages(docs, models).where("lang_accepted").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier one holds.

    A character of which only a part was repeated goes as a whole.  A document with nothing left goes too.
    """
    return _with_text(without_repeats(docs, length=50, keep_columns=True), "text", docs.columns).where("text <> ''")


def with_pseudonyms(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents with personal values replaced by pseudonyms of the same format."""
    return _with_text(docs.withColumn("_pseudonymous", pseudonymized(F.col("text"), DEFAULT_KEY)), "_pseudonymous", docs.columns)


def packed(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Token sequences of at most 4096."""
    return packed_documents(docs, capacity=4096, end_id=2)


STAGES = [
    ("languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All stages over the lake's documents; returns the last one's result."""
    docs = lake_table(spark, lake_dir, "documents")
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, lake_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
