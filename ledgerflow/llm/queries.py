"""Each operator applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.embedding_dedup import embedding_duplicates
from ledgerflow.llm.html_text import main_text
from ledgerflow.llm.jaccard_join import jaccard_join
from ledgerflow.llm.language_id import predict_language, train_language_model
from ledgerflow.llm.license_scan import scan_licenses
from ledgerflow.llm.line_dedup import delete_repeated_lines
from ledgerflow.llm.mixing import mix_copies
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality_rules import quality_measures
from ledgerflow.llm.secret_scan import labelled_findings, scan_secrets, train
from ledgerflow.llm.token_files import read_token_files, write_token_files
from ledgerflow.llm.whitening import whiten
from ledgerflow.session import ensure_checkpoint_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers can then import this package too, installed or not."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and compression measures of every document, and whether it is kept."""
    return quality_measures(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the pattern findings."""
    docs = read_table(spark, tables_dir, "documents")
    found = scan_secrets(docs, train(*labelled_findings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("fixed_spans", 256).alias("base_sha256"), "spans", "n_model")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingle sets overlap by 80% or more."""
    return jaccard_join(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.filter(~held_out), F.col("doc_id"))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix whose sources weigh 5, 2, 1, repeating."""
    mixed = mix_copies(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings at cosine 0.9 or more, over all rows."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of passages that an earlier document has."""
    cleaned = delete_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "deleted_lines")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files in the shared folder and reads them back."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight components of greatest variance, scaled to unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
