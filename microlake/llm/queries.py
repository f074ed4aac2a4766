"""The operators of this package applied to whole tables of a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.bpe import decode_ids, encode_texts
from microlake.llm.characters import held_out
from microlake.llm.clusters import cluster_vectors
from microlake.llm.language import fit_languages, identify_languages
from microlake.llm.packing import packed_documents
from microlake.llm.pseudonyms import personal_values, pseudonymized
from microlake.llm.quality import document_quality
from microlake.llm.repeats import without_repeats
from microlake.llm.resampling import resample
from microlake.llm.simhash import near_duplicates
from microlake.llm.topk import top_neighbours
from microlake.llm.toxicity import fit_toxicity, score_toxicity
from microlake.plans.lake import lake_table

#: Texts of equal values share pseudonyms only under one key; production runs pass their own secret.
DEFAULT_KEY = "microlake"


def nearest_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every vector whose id is divisible by 50."""
    return top_neighbours(lake_table(spark, lake_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Eight clusters of all vectors of 64 components, after ten rounds of exact k-means in steps of 1/1024."""
    x = F.col("embedding").cast("array<double>")
    whole = F.when(F.forall(x, lambda v: ~F.isnan(v) & (F.abs(v) < float("inf"))), F.transform(x, lambda v: F.floor(v * 1024)))
    vectors = lake_table(spark, lake_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return cluster_vectors(vectors, size=64, k=8, rounds=10, seed=3)


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text", "lang")
    models = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), models)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def token_round_trip(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    decoded = decode_ids(encode_texts(lake_table(spark, lake_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, lake_table(spark, lake_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def quality_of_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    unseen = held_out(parts=5, part=0)
    scored = document_quality(lake_table(spark, lake_dir, "documents"), lake_table(spark, lake_dir, "labels").where(~unseen))
    return scored.select("doc_id", unseen.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(lake_table(spark, lake_dir, "documents"), shingle_words=3, max_bits=2)


def pseudonymous_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document's text with personal values replaced by pseudonyms, and how many it held."""
    docs = lake_table(spark, lake_dir, "documents")
    return docs.select("doc_id", pseudonymized(F.col("text"), DEFAULT_KEY).alias("text"), F.size(personal_values(F.col("text"))).alias("n_values"))


def packed_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Places of all documents' tokens in packed sequences of at most 4096, with a CRC-32 of each piece's ids."""
    packed = packed_documents(lake_table(spark, lake_dir, "documents"), capacity=4096, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How much of every document is left without strings of 50 bytes that an earlier one holds."""
    found = without_repeats(lake_table(spark, lake_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn in proportion to how much their words resemble the benchmark's."""
    return resample(lake_table(spark, lake_dir, "documents"), lake_table(spark, lake_dir, "benchmark"), percent=10)
