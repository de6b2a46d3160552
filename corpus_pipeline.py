"""Turn raw documents into training sequences: five stages, each a Spark job.

``run`` writes each stage's rows to the shared checkpoint folder and reads them
again as the next stage's input, so a stage can be repeated by itself and a lost
executor costs no more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftlens.llm.batches import stored
from giftlens.llm.mixing import mixed_documents
from giftlens.llm.packing import packed_sequences
from giftlens.llm.quality import fit_quality_model, good_documents
from giftlens.llm.queries import read, source_weights, token_ranks
from giftlens.llm.secrets import redacted
from giftlens.llm.simhash import without_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are good enough to train on."""
    return good_documents(docs, fit_quality_model(docs, read(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs, shingle=4, most=4)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redacted(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents and parts of documents, so that the sources have their target weights."""
    return mixed_documents(docs, source_weights)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1024 tokens."""
    return packed_sequences(docs, token_ranks(), size=1024)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scans", secret_scans),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over the whole documents table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
