"""From raw documents to packed training sequences, one stored stage after another.

Low-quality documents and those in no known language go, one of each group of
near duplicates stays, secrets are masked, and what is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.language import fit_language_model, keep_known_languages
from lakesmith.llm.near_duplicates import keep_one_of_each
from lakesmith.llm.packing import pack_documents
from lakesmith.llm.repetition import keep_good_documents
from lakesmith.llm.secrets import fit_secret_model, mask_secrets
from lakesmith.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the languages that the corpus is labelled with."""
    return keep_known_languages(docs, fit_language_model(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs, fit_secret_model(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' token ids in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each reads what the one before has stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
