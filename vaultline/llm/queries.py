"""Ready-made jobs over a folder of corpus tables, one function per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (bpe, centroids, licences, mixing, pii, quality, simhash, source_audit, token_store,
                           vector_links, vector_search)
from vaultline.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return bpe.document_digests(_table(spark, root, "documents"), bpe.Encoding.load())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out third."""
    docs = _table(spark, root, "documents")
    model = quality.fit_quality(docs, _table(spark, root, "labels"))
    return (quality.score_quality(docs, model)
            .select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_report(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixing.mix_report(_table(spark, root, "documents"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of vectors that share a label."""
    return vector_links.vector_groups(_table(spark, root, "embeddings"), least_cosine=0.98)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data, and words that give it away, in every document."""
    return pii.personal_data_report(_table(spark, root, "documents"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files that hold them."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, root, "documents"), path, token_store.read_vocabulary(), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster after five rounds with 40 centroids."""
    return centroids.cluster_vectors(_table(spark, root, "embeddings"), clusters=40, rounds=5)


def source_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of a language differ in their words, and by which words."""
    return source_audit.source_divergence(_table(spark, root, "documents"))
