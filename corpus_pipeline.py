"""From a table of raw documents to packed training sequences.

Every stage reads what the one before it wrote, so a failed run repeats one
stage at most, and all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwave.llm.decontamination import remove_contaminated
from postwave.llm.near_duplicates import keep_one_of_each
from postwave.llm.packing import default_tokenizer, pack_documents
from postwave.llm.pii import pseudonymise, session_key
from postwave.llm.quality_rules import keep_regular
from postwave.llm.text import stored
from postwave.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that break a fixed rule or whose statistics lie far from their peers'."""
    return keep_regular(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: four-fifths of their five-word shingles in common."""
    return keep_one_of_each(docs, similar=80, words=5)


def drop_test_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, table_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymise(docs, session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name.replace(" ", "_"))
    return docs
