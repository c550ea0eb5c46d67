"""Ready-to-run jobs of this subpackage: each reads its table below a folder and returns its full result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.llm.language_id import fit_language_model, id_remainder, identify_languages
from admitflow.llm.near_duplicates import near_duplicate_groups
from admitflow.llm.nearest import nearest_neighbours
from admitflow.llm.packing import pack_documents
from admitflow.llm.passages import remove_repeated_passages
from admitflow.llm.quality import clean_documents
from admitflow.llm.secrets import scan_secrets
from admitflow.llm.token_files import read_token_files, with_checksums, write_token_files
from admitflow.llm.token_ids import tokenizer_json
from admitflow.llm.toxicity import fit_toxicity_model, score_toxicity
from admitflow.llm.word_bpe import encode_and_decode

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in packed windows of 1024, with a checksum of every piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_json(BYTE_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by at least 85 in 100."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=3, percent=85)


def run_word_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_and_decode(_table(spark, folder, "documents"), tokenizer_json(WORD_VOCABULARY))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = fit_language_model(documents.where(id_remainder(4) != 2))
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out")
    return identify_languages(documents, model).select("doc_id", held_out, "lang_pred", "score")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus's token ids as ORC files in document order and check what they hold."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(_table(spark, folder, "documents"), tokenizer_json(BYTE_VOCABULARY), path)
    return with_checksums(read_token_files(spark, path))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = fit_toxicity_model(documents, _table(spark, folder, "labels").where(id_remainder(3) != 1))
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out")
    return score_toxicity(documents, model).select("doc_id", held_out, "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the cleaning rules for every document."""
    cleaned = clean_documents(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate secret of every document with the forest's verdict; values appear as digests only."""
    ensure_checkpoint_dir(spark)
    found = scan_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "probability", "is_secret")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    ensure_checkpoint_dir(spark)
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that repeat anywhere; the text appears as a digest only."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
