"""From raw documents to packed training windows, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again,
so a lost executor or a restart costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.llm.language_id import UNDETERMINED, fit_language_model, language_of
from admitflow.llm.near_duplicates import drop_near_duplicates
from admitflow.llm.packing import pack_documents
from admitflow.llm.quality import clean_documents
from admitflow.llm.secrets import redact_secrets
from admitflow.llm.token_ids import tokenizer_json


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the predicted one; documents without any letter or text go.

    If no document has a language to learn from, all stay as they are.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    # The row travels as one column, so no name in it can clash.
    found = docs.select(F.struct("*").alias("document"), language_of(F.col("text"), model).alias("found"))
    known = found.where(F.col("found.lang_pred") != UNDETERMINED)
    return known.select(F.col("document").withField("lang", F.col("found.lang_pred")).alias("document")).select("document.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that are not prose; documents that fail the rules, as null and empty texts do, go."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    cleaned = clean_documents(docs.select("text", others)).where("kept")
    columns = {c: F.col("document")[c] for c in docs.columns if c != "text"} | {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[columns[c].alias(c) for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays: five-word shingles, similarity 0.8 or more.

    Rows that share a doc_id are one document; rows without one stay.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    ensure_checkpoint_dir(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut into pieces that fill windows of 1024."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("language ID", identify_language),
    ("quality rules", clean_lines),
    ("near duplicates", drop_copies),
    ("secret scans", redact),
    ("packing", pack),
]


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote, in whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; what a stage wrote goes once the next one has used it."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        if k:
            _remove(spark, f"{folder}/{k - 1}")
    return docs
