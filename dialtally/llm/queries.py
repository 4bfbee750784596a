"""Queries that run each corpus operator on a data directory, using the corpus build settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.llm.block_scoring import score_documents
from dialtally.llm.exact_dedup import TextIndex
from dialtally.llm.licenses import scan_licenses
from dialtally.llm.mixing import SourceMix, assign_round_robin_weights
from dialtally.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from dialtally.llm.packing import split_into_pieces, pack_pieces
from dialtally.llm.ppm import PpmModel
from dialtally.llm.token_store import TokenStore, ids_checksum
from dialtally.llm.tokenizing import Encoder, tokenizer_path
from dialtally.llm.top_k import quantize_embeddings, top_k
from dialtally.llm.toxicity import fit_toxicity
from dialtally.llm.unigram import UnigramModel
from dialtally.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, apply_rules
from dialtally.storage.folders import new_work_folder

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEQUENCE_TOKENS = 1024

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mix."""
    return build_corpus_mix(read_table(spark, data_dir, "documents")).report()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, SimilarityConfig(threshold=0.85))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = build_corpus_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    return UrlModel.fit(apply_rules(pages, URL_RULES)).judge(pages, URL_RULES)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's position and checksum."""
    encoder = Encoder(tokenizer_path("word_bpe_49k.json"), end_id=1)
    documents = read_table(spark, data_dir, "documents")
    store = TokenStore.write(documents, encoder, new_work_folder(spark, "token-files"))
    checksum = ids_checksum("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's PPM and unigram log10 probabilities, training on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=7)
    training = documents.filter(~held_out)
    scorers = [UnigramModel.fit(training).scorer(), PpmModel.fit(training).scorer()]
    return _with_held_out(score_documents(documents, scorers), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity probability, training on four of five label folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return _with_held_out(fit_toxicity(documents, labels).score(documents), held_out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    documents = read_table(spark, data_dir, "documents")
    return (
        TextIndex(spark, new_work_folder(spark, "text-index"))
        .add(documents)
        .verdicts(documents)
    )


def build_corpus_mix(documents: DataFrame) -> SourceMix:
    """Plan a mix the same size as the input, with source weights assigned round-robin."""
    return SourceMix.plan(
        documents,
        assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )


def build_corpus_pieces(documents: DataFrame) -> DataFrame:
    """Tokenise documents into pieces that fit a sequence, each with an ``ids_crc32`` checksum."""
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"), end_id=2)
    pieces = split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _with_held_out(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
