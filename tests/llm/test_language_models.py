"""Tests for the PPM and unigram baseline models against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from dialtally.llm import queries
from dialtally.llm.block_scoring import score_documents
from dialtally.llm.ppm import PpmModel
from dialtally.llm.unigram import UnigramModel
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def tokenize(text):
    return (text or "").encode().lower().split()


def extract_ngrams(text, order):
    padded = b"\xff" * order + b" ".join(tokenize(text)) + b"\xff"
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, symbol in extract_ngrams(text, order):
                for start in range(order + 1):
                    self.seen[context[start:]][symbol] += 1

    def chance(self, context, symbol):
        excluded, probability = set(), 1.0
        for start in range(self.order + 1):
            if counts := self.seen.get(context[start:]):
                total = sum(
                    n for other, n in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return probability * counts[symbol] / total
                probability *= len(counts) / total
                excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            math.log10(self.chance(*ngram))
            for ngram in extract_ngrams(text, self.order)
        )


def train_reference_unigram(train_texts):
    counts = Counter(token for text in train_texts for token in [*tokenize(text), None])
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        log_prob = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        return len(token_counts), sum(n > 0 for n in token_counts), total, log_prob

    return score


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cab"], order=2)
    for context in (b"ab", b"ra", b"zz", b"za", b"\xff\xff"):
        assert sum(
            model.chance(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_ppm_score_matches_hand_computed_value(spark):
    # Only "a" follows the start marker in training, so "b" escapes with probability 1/2. With "a"
    # excluded, the order-0 context counts "b", the end marker and three escapes, giving 1/5.
    # Only the end marker follows "b" in training, giving 1/2.
    model = PpmModel.fit(documents(spark, [(1, "aab")]), order=1)
    [row] = score_documents(documents(spark, [(2, "B")]), [model.scorer()]).collect()
    assert (row.score, row.bits_per_byte) == pytest.approx(
        (math.log10(1 / 20), math.log2(20) / 2)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_edge_case_scores_match_reference_across_blocks(spark, order):
    train_texts = [generate_text(n, 50) for n in range(100, 130)] + [
        None,
        "One one\tONE",
    ]
    train_df = documents(spark, enumerate(train_texts))
    scorers = [
        UnigramModel.fit(train_df).scorer(),
        PpmModel.fit(train_df, order).scorer(),
    ]
    actual = score_documents(
        make_edge_case_documents(spark), scorers, block_bytes=100_000
    )
    unigram = train_reference_unigram(train_texts)
    ppm = ReferencePpm(train_texts, order)
    expected = [
        (doc_id, *unigram(text), ppm.score(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual.drop("bits_per_byte"), expected)


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    scorers = [UnigramModel.fit(empty_df).scorer(), PpmModel.fit(empty_df).scorer()]
    actual = score_documents(documents(spark, [(1, "ab c")]), scorers)
    assert_same_rows(actual, [(1, 3, 0, 0, 0.0, -5 * math.log10(256), 8.0)])
    assert score_documents(empty_df, scorers).isEmpty()


def test_sample_corpus_scores_match_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    held_out = {key for key in texts if zlib.crc32(str(key).encode()) % 7 == 2}
    train_texts = [text for key, text in texts.items() if key not in held_out]
    unigram = train_reference_unigram(train_texts)
    ppm = ReferencePpm(train_texts, 4)
    actual = queries.language_scores(spark, small_dir).drop("bits_per_byte")
    expected = [
        (key, key in held_out, *unigram(text), ppm.score(text))
        for key, text in texts.items()
    ]
    assert_same_rows(actual, expected)
    unseen = max((texts[key] for key in held_out), key=len)
    assert ppm.score(unseen) > ppm.score(
        "".join(random.Random(0).sample(unseen, len(unseen)))
    )
