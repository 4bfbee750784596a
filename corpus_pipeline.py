"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages except the last return complete rows of
``docs``, including any extra columns. Null text is treated as empty, and empty input yields empty
output. See the individual operators for how ties, duplicate rows and null ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.llm.exact_dedup import TextIndex
from dialtally.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from dialtally.llm.packing import pack_pieces
from dialtally.llm.queries import (
    SEQUENCE_TOKENS,
    build_corpus_mix,
    build_corpus_pieces,
    read_table,
)
from dialtally.llm.toxicity import fit_toxicity
from dialtally.storage.folders import new_work_folder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the rows it flags."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(examples, labels).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return TextIndex(spark, new_work_folder(spark, "text-index")).add(docs).documents()


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return build_corpus_mix(docs).sample()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in the packed sequences."""
    return pack_pieces(build_corpus_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
