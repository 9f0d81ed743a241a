"""From raw documents to a tokenised training set.

Each stage takes the documents that the one before it kept and returns what
goes on; the last returns the index of the token files. ``run`` applies them
in order and writes each result to the shared folder, so that a failed run
loses one stage at most.

Documents have an id each. Those without one are judged like all others by the
quality rules, but cannot be matched with others: they count as neither near
duplicates nor contaminated. The mix leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.contamination import find_contamination, is_contaminated
from postlytics.llm.line_quality import good_documents
from postlytics.llm.mixing import mixed_documents
from postlytics.llm.near_duplicates import near_duplicate_classes
from postlytics.llm.queries import tokens_of
from postlytics.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest id."""
    return docs.join(near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents in the order of the mix; returns where each document's ids stand."""
    return tokens_of(docs, by_id=False)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
