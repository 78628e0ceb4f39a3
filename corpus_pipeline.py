"""Turns raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept and decides about
them: low quality goes, one document of each near-duplicate class stays,
documents with benchmark passages go, secrets are masked, and the rest is
tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import decontamination, packing, quality_model, secret_scan, shingle_join
from railyard.llm.tables import held_out, read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    scored = quality_model.score_documents(docs, quality_model.train_on_documents(docs, labels))
    return scored.where("predicted = 1").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class: 5-word shingles, 80 percent in common.

    Of rows that repeat an id and its text, one stays.
    """
    classes = stored(shingle_join.similar_documents(docs, width=5, percent=80).select("doc_id", "component_id"))
    copies = stored(classes.where("component_id != doc_id").select("doc_id").distinct())
    # only documents that may be copies are shuffled for the join
    sure, likely = shingle_join.split_likely(docs, copies)
    kept = sure.union(likely.join(copies, "doc_id", "left_anti").select(docs.columns))
    repeated = classes.where("component_id = doc_id").groupBy("doc_id").count().where("count > 1")
    return shingle_join.without_repeats(kept, stored(repeated.select("doc_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask and count the characters anew."""
    masked = secret_scan.mask_secrets(docs, secret_scan.fit_on_documents(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
