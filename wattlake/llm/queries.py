"""Corpus jobs over a table folder: each reads whole tables and returns one row per document, page or result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import (
    byte_language_id,
    page_extraction,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    sequence_packing,
    shingle_join,
    source_mixture,
    url_rules,
    vector_file,
    vector_search,
    warc_archive,
)
from wattlake.llm.columns import stored
from wattlake.llm.text_statistics import words_of
from wattlake.sources.sinks import filesystem
from wattlake.sources.tables import read_table
from wattlake.sources.workspace import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))


MIXTURE = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's base statistics and the verdict of the quality rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs, lang="lang").select(
        "doc_id", *quality_rules.BASE_STATISTICS, "base_failed", "kept")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times the corpus takes."""
    docs = read_table(spark, sf_dir, "documents")
    sized = stored(spark, docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")),
                   "document_sizes")
    return source_mixture.mix_sources(sized, "doc_id", "source", "size", **MIXTURE).select(
        "doc_id", "size", "source_size", "target", "taken")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels of two thirds of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    features = stored(spark, rule_ensemble.with_features(docs).select("doc_id", *rule_ensemble.FEATURES),
                      "quality_features")
    features = features.withColumn("held_out", _fold(F.col("doc_id"), 3) == 1)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    ensemble = rule_ensemble.fit_rule_ensemble(features.where(~F.col("held_out")).join(labels, "doc_id"),
                                               label="quality", row_id="doc_id")
    return features.select("doc_id", "held_out", ensemble.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages as WARC archives, reads them back and describes every record."""
    pages = read_table(spark, sf_dir, "pages")
    archives = warc_archive.archive_pages(spark, pages, run_folder(spark, "warc"))
    records = warc_archive.record_summary(warc_archive.read_chunks(archives, with_data=False))
    return records.select(
        warc_archive.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc_archive.page_number("refers_to").alias("refers_to"))


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content; its folder defaults to the environment's ``TOKENIZER_DIR``."""
    fs, root = filesystem(folder or os.environ["TOKENIZER_DIR"])
    with fs.open_input_stream(f"{root}/{TOKENIZER_FILE}") as file:
        return file.read().decode()


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = sequence_packing.token_pieces(docs, "text", tokenizer_json())
    described = stored(spark, pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                       "document_pieces")
    return sequence_packing.pack_pieces(described)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicts every document's language, learnt from the texts of four fifths of the documents."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _fold(F.col("doc_id"), 5) == 0)
    model = byte_language_id.fit_language_model(docs.where(~F.col("held_out")), "text", "lang", "doc_id")
    return byte_language_id.identify_languages(docs.select("doc_id", "held_out", "text"), "text", model)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, "vec_id", "vector", F.col("vec_id") % 50 == 0)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return page_extraction.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return shingle_join.near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every 64-dimensional vector's cluster after ten rounds of k-means, with the clusters' inertia."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", vector_search.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    draw = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found, centroids = vector_file.cluster_vectors(vectors, "vec_id", "vector", dims=64, clusters=8, rounds=10, first=draw)
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    described = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def strip_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document also occurs elsewhere, and the digest of what remains."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
