"""From raw documents to token ids for training: five stages, each applied to what the last one kept.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``, and returns a DataFrame. ``run`` writes each result as Parquet in the session's shared
folder before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import stored
from eventlake.llm.contamination import find_leaks
from eventlake.llm.exact_dedup import DigestIndex, keep_distinct
from eventlake.llm.quality import FormClassifier, judge, labelled_documents
from eventlake.llm.similar_sets import near_duplicates
from eventlake.llm.tokenizer import encode_documents
from eventlake.session import fresh_dir
from eventlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    classifier = FormClassifier(labelled_documents(docs, read_table(spark, sf_dir, "labels")))
    return judge(docs, classifier).filter("quality_score >= 0.5").select(docs.columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return keep_distinct(docs, DigestIndex(spark, fresh_dir(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString()))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    later = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(stored(later, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    leaks = stored(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit) and their number."""
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", keep_uncontaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
