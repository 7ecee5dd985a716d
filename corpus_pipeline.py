"""From raw documents to tokens: drop toxic texts, drop near duplicates, mix, encode.

``STAGES`` lists the steps in order.  Each takes the session, the rows that the step before it
kept, and the folder of the tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.llm import bpe, mixing, queries, simhash, toxicity
from capscope.llm.common import read, store


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity grammar does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, root, docs), queries.TOXIC_FROM)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, shingle=4, max_distance=4)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample of the documents whose sources, languages and topics have tempered shares."""
    return mixing.sample(docs)


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded bytes."""
    return bpe.round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
