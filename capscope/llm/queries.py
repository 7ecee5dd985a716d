"""Jobs that apply each operator of this package to its whole table, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capscope.llm import bpe, codes, html_text, lexical, licenses, minhash, mixing, nearest, simhash, spans, topk, toxicity, urls
from capscope.llm.common import read

TOXIC_FROM = 0.3
URL_BLOCK = ("net/", "example.com/de/")
URL_ALLOW = ("example.net/en/", "org/fr/")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame | None = None) -> toxicity.Model:
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(read(spark, root, "documents") if docs is None else docs, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    model = toxicity_model(spark, root)
    scored = read(spark, root, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=4, max_distance=4)


def mixing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability and decision of every document for a tempered mix."""
    return mixing.sampling_plan(read(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return bpe.round_trip(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    return nearest.nearest_neighbours(read(spark, root, "embeddings"), F.col("embedding"), every=100, k=10)


def largest_vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding."""
    return topk.largest_products(read(spark, root, "embeddings"), F.col("embedding"), every=50, k=5)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url, by rules first and by labelled path templates for the rest.

    A page's path ends with the id of the document made from it, whose labels say if it was bad:
    of low quality or toxic.
    """
    labels = read(spark, root, "labels").where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    pages = read(spark, root, "pages").select("page_id", "url")
    number = F.regexp_extract(urls.path_of(F.col("url")), r"([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    labelled = pages.withColumn("labelled_id", number.try_cast("long"))
    return urls.judge(labelled.join(labels, "labelled_id", "left"), block=URL_BLOCK, allow=URL_ALLOW)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, root, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    return spans.line_tokens(read(spark, root, "documents"))


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every whole document, and of each line that is a notice."""
    return licenses.scan(read(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scoring documents for every benchmark item, to find texts that give its answers away."""
    return lexical.search(read(spark, root, "documents"), read(spark, root, "benchmark"), k=10)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash.near_duplicates(read(spark, root, "documents"), shingle=3, percent=85)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of 16 parts."""
    return codes.compress(read(spark, root, "embeddings"), F.col("embedding"), parts=16, entries=64, rounds=2)
