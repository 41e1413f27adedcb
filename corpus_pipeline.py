"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns the documents for the next one; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.jaccard_join import distinct_documents
from ledgerflow.llm.line_dedup import delete_repeated_lines
from ledgerflow.llm.mixing import mix_documents
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality_rules import quality_filter
from ledgerflow.llm.queries import read_table, tokenizer_file
from ledgerflow.session import checkpointed


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, repetitive or incompressible."""
    return quality_filter(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes passages that an earlier document has, and counts characters anew."""
    cleaned = delete_repeated_lines(docs)
    counted = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
    return counted.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts documents into pieces of token ids, placed in sequences of 2048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line de-duplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's output is materialised."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
