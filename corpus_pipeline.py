"""A training corpus from raw documents, stage by stage.

Toxic documents go, of equal and of nearly equal documents one stays, the
sources are mixed to their target weights, and the result is packed into
training sequences. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.exact_copies import drop_exact_copies
from marketlake.llm.near_copies import drop_near_copies
from marketlake.llm.packing import pack_documents
from marketlake.llm.source_mix import mixed_documents
from marketlake.llm.staging import staged
from marketlake.llm.toxicity import REJECT_FROM, ToxicityModel
from marketlake.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the table ``labels``, does not reject."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs).where(F.col("score") < REJECT_FROM).select("row.*")


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source weights ask for; repeated ones appear as repeated rows."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_copies", one_of_equal),
    ("near_copies", one_of_similar),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
