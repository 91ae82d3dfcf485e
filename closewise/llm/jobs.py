"""Corpus jobs.  Each takes (spark, folder), where `folder` holds the corpus tables as Parquet.

documents       doc_id, text, lang, source, n_chars
conversations   conv_id, turn, role, text
labels          doc_id, quality, toxic (0 or 1), for some of the documents

Vocabulary files are looked up in the folder that the environment variable TOKENIZER_DIR names, which every
executor must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.llm.divergence import source_divergence
from closewise.llm.filter_interactions import filter_interactions
from closewise.llm.language import LanguageModel, fit_languages, identify_languages
from closewise.llm.licenses import find_licenses
from closewise.llm.line_quality import clean_lines
from closewise.llm.mixing import mix_sources
from closewise.llm.near_duplicates import similar_documents
from closewise.llm.packing import pack_documents
from closewise.llm.search import search_documents
from closewise.llm.surrogates import replace_personal_data
from closewise.llm.token_counts import count_tokens

SURROGATE_KEY = "spark.closewise.surrogateKey"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on; set spark.closewise.surrogateKey to one of your own."""
    return spark.conf.get(SURROGATE_KEY, "closewise")


def _held_out():
    """A third of the documents, which languages are not learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_model(documents: DataFrame) -> LanguageModel:
    return fit_languages(documents.where(~_held_out()))


def pack(documents: DataFrame) -> DataFrame:
    return pack_documents(documents, vocabulary("byte_bpe_50k.tiktoken"), window=1024)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % alike."""
    return similar_documents(read(spark, folder, "documents"), words=3, percent=90)


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return replace_personal_data(read(spark, folder, "documents"), surrogate_key(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    documents = read(spark, folder, "documents")
    return identify_languages(documents, language_model(documents)).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    return pack(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that all sources weigh the same, in random order."""
    return mix_sources(read(spark, folder, "documents"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's words and lines, and whether line-first cleaning keeps it."""
    return clean_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a window of 4,096 tokens."""
    return count_tokens(read(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), limit=4096).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return find_licenses(read(spark, folder, "documents"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source diverges from the others of its language, and the terms that set it apart."""
    return source_divergence(read(spark, folder, "documents"))


def text_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at every step of every order, per language."""
    return filter_interactions(read(spark, folder, "documents"), read(spark, folder, "labels"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every twentieth document as a query."""
    documents = read(spark, folder, "documents")
    return search_documents(documents, documents.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=10)
