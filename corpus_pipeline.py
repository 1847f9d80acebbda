"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step
before it kept and the table folder, and returns what goes on; every result is written
as Parquet and read back, so a stage starts from files and is never computed twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import quality_rules, rule_ensemble, sequence_packing, shingle_join, source_mixture
from wattlake.llm.columns import private_name, settled, stored
from wattlake.llm.queries import MIXTURE, tokenizer_json
from wattlake.llm.text_statistics import words_of
from wattlake.sources.tables import read_table


def keep_well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, learnt from the labelled ones among them, rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("_quality"))
    labelled = rule_ensemble.with_features(docs.select("doc_id", "text").join(labels, "doc_id"))
    labelled = stored(spark, labelled.drop("text"), "quality_features")
    ensemble = rule_ensemble.fit_rule_ensemble(labelled, label="_quality", row_id="doc_id")
    row, accepted = private_name("row"), private_name("accepted")
    scored = rule_ensemble.with_features(docs.select(F.struct("*").alias(row), "text"))
    return scored.withColumn(accepted, settled(ensemble.score() >= 0.5)).where(accepted).select(f"{row}.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    row = private_name("row")
    judged = quality_rules.judge_quality(docs.select(F.struct("*").alias(row), "text", "lang"), lang="lang")
    return judged.where("kept").select(f"{row}.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return shingle_join.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that each source comes near its target; texts stay whole.

    The document at which a source's budget ends is taken if at least half of it fits. ``copy`` numbers
    the repetitions of a document from 0.
    """
    size, copies = private_name("size"), private_name("copies")
    sized = docs.withColumn(size, F.size(words_of(F.col("text"))).cast("long"))
    mixed = source_mixture.mix_sources(sized, "doc_id", "source", size, **MIXTURE)
    times = F.when(F.col(size) > 0, F.round(F.col("taken") / F.col(size))).otherwise(0).cast("int")
    kept = [c for c in docs.columns if c != "copy"]
    return mixed.select(*kept, F.posexplode(F.array_repeat(F.lit(1), times)).alias("copy", copies)).drop(copies)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens: one row per piece, with its token ids and place."""
    return sequence_packing.pack_texts(docs.select("doc_id", "copy", "text"), "text", tokenizer_json())


STAGES = [
    ("quality classifier", keep_well_written),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
