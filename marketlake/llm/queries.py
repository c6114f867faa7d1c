"""The corpus operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.collocations import mine_phrases
from marketlake.llm.exact_copies import mark_exact_copies
from marketlake.llm.importance import resample
from marketlake.llm.language_model import score_texts
from marketlake.llm.main_text import main_text
from marketlake.llm.near_copies import mark_near_copies
from marketlake.llm.packing import pack_documents
from marketlake.llm.repeated_lines import remove_repeated_lines
from marketlake.llm.source_mix import mix_sources
from marketlake.llm.toxicity import REJECT_FROM, ToxicityModel
from marketlake.llm.web_archive import read_records, write_archive
from marketlake.sources.tables import read_table


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that most resemble those labelled good, drawn by importance resampling."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return resample(read_table(spark, data_dir, "documents"), good, carry=["doc_id"]).select("row.doc_id", "log_weight")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back by byte range."""
    pages = read_table(spark, data_dir, "pages")
    kind = pages.schema["page_id"].dataType
    return read_records(write_archive(pages)).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat, and which lines went."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents).select("row.doc_id", F.col("clean_text").alias("text"), "removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents, the one that stays, and every text's SHA-256."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_exact_copies(documents).select(
        "row.doc_id", "keep_id", "group_size", "kept",
        F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256).alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and the one document of each class that stays."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_near_copies(documents).withColumnRenamed("key", "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of learning to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ToxicityModel.fit(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return (
        model.score(documents).select("row.doc_id", "score", "abuse", "quotation", "near_abuse", "near_quotation")
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
                "abuse", "quotation", "near_abuse", "near_quotation")
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of learning to measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learns"))
    return score_texts(documents, "learns", ["doc_id"]).select(
        "row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the 2,000 phrases of two or three words that hold together best."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 1, 2, 3, repeating, takes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select("row.doc_id", "size", "source_size", "target", "taken", "copies", "cut_words")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenized document piece in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
