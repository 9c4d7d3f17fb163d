"""From raw documents to token ids: filter, deduplicate, sanitise, mix and encode.

Each stage takes ``(spark, docs, root)`` and returns the next stage's
documents.  ``run`` writes what a stage returns under the cluster's shared
folder and reads it back, so a stage never runs twice and a lost executor
costs only the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.llm.bpe import Encoding, encode_documents
from vaultline.llm.mixing import mixed_documents
from vaultline.llm.pii import sanitised_documents
from vaultline.llm.quality import keep_good_documents
from vaultline.llm.simhash import drop_near_copies
from vaultline.session import stored


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from the labels table, takes for good ones."""
    return keep_good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without personal data."""
    return sanitised_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often, and in such parts, as the sources' target weights ask for."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return encode_documents(docs, Encoding.load())


STAGES = [
    ("quality", quality_filter),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Send the documents table through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
