"""Reports of the text operators over the landed tables, as digests that are easy to compare.

Each takes a Spark session and the folder with the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.config import shared_dir
from postlytics.llm.class_scores import score_texts
from postlytics.llm.contamination import find_contamination, is_contaminated
from postlytics.llm.line_quality import judge_quality
from postlytics.llm.main_text import extract_main_text
from postlytics.llm.mixing import mix_sources
from postlytics.llm.near_duplicates import near_duplicate_classes
from postlytics.llm.phrases import mine_phrases
from postlytics.llm.pieces import encode_pieces
from postlytics.llm.repeated_passages import remove_repeated_passages
from postlytics.llm.secrets import KINDS, find_secrets
from postlytics.llm.spelling import MIN_COUNT, MIN_LENGTH, count_words, spelling_variants
from postlytics.llm.token_files import read_tokens, write_tokens


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many lie in passages that occur earlier, and a digest of the rest."""
    kept = remove_repeated_passages(_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document: words inside passages of benchmark items, and which items these are."""
    found = find_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document: quality counts, whether they reject it, and whether it is kept in the end."""
    return judge_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the credentials in its text. Its source owns it; a source keeps one repository per language."""
    docs = _table(spark, base, "documents").select(
        "doc_id", "text", F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository"))
    found = find_secrets(docs)

    def of(kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    def spans(kinds):
        return F.array_join(F.transform(of(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base_kinds = ["assign", "access", "hex"]
    return found.select(
        "doc_id",
        *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in base_kinds),
        F.sha2(spans(base_kinds), 256).alias("base_sha256"), spans(list(KINDS)).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def class_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its log probability under the class model and under word counts; a tenth is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(_table(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    return mix_sources(_table(spark, base, "documents")).drop("in_pass")


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Per document: where its token ids stand in the files written for all documents, and a checksum of them."""
    return tokens_of(_table(spark, base, "documents"))


def tokens_of(docs: DataFrame, **options) -> DataFrame:
    """Write the ids of all documents to new files in the shared folder and read them back; takes the options of ``write_tokens``."""
    path = shared_dir(docs.sparkSession, "tokens")
    write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, **options)
    return read_tokens(docs.sparkSession, path, with_ids=False)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the class of near duplicates it belongs to, named by its smallest id."""
    return near_duplicate_classes(_table(spark, base, "documents"))


def main_text(spark: SparkSession, base: str) -> DataFrame:
    """Per web page: its article as plain text."""
    return extract_main_text(_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """Per language: its strongest phrases of two to four words, with the counts behind their scores."""
    return mine_phrases(_table(spark, base, "documents"))


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many ids its text has under a SentencePiece model, and digests of the ids and of the text they give."""
    encoded = encode_pieces(_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def spelling(spark: SparkSession, base: str) -> DataFrame:
    """Per word of seven letters or more: the more usual word that it is a variant of. Some words are mistyped on purpose."""
    counts = count_words(_table(spark, base, "documents"))
    return spelling_variants(counts.where((F.char_length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)))
