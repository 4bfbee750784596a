"""Tests for chunked tokenization and the Parquet token store."""

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from dialtally.llm import queries
from dialtally.llm.token_store import TokenStoreLayout, TokenStore
from dialtally.llm.tokenizing import Encoder, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\x1c",
        "\x85",
        ".",
        ",",
        "'",
        "'s",
        "'LL",
        "7",
    ]
    + [
        "the",
        "Über",
        "ÿ",
        "İ",
        "ΟΣ",
        "e\u0301",
        "\u0301",
        "漢",
        "🙂",
        "<|endoftext|>",
        "</w>",
    ]
    + ["×", "à", "Жук", "\u3000", "\u1680", "\u1100\u1161", "ʹ"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join)


@cache
def load_encoder(name):
    return Encoder(tokenizer_path(name), end_id=1)


def encode_texts(encoder, texts):
    results = encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    return [
        part.tolist()
        for _, (ids, ends) in results
        for part in np.split(ids, ends)[1:-1]
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS | st.none(), max_size=8))
def test_chunked_encoding_matches_whole_text_encoding(whole_text_ids, name, texts):
    assert load_encoder(name).by_chunks
    assert encode_texts(load_encoder(name), texts) == [
        whole_text_ids(text, name, 1) for text in texts
    ]


def test_boundary_sensitive_tokenizer_falls_back_to_whole_text(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    text = "One, two.\nThree"
    encoder = Encoder(str(tmp_path / "spaced.json"), end_id=1)
    assert encode_texts(encoder, [text]) == [[*tokenizer.encode(text).ids, 1]]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, encoder, tmp_path_factory):
    texts = [generate_text(n, 20 + n % 200) for n in range(600)]
    layout = TokenStoreLayout(
        request.param, shard_bytes=150_000, row_group_bytes=20_000, page_bytes=8_000
    )
    docs_df = documents(spark, reversed(list(enumerate(texts))))
    store_dir = tmp_path_factory.mktemp("tokens")
    return (
        TokenStore.write(docs_df, encoder, str(store_dir), layout),
        texts,
        store_dir,
        request.param,
    )


def test_parquet_files_use_requested_layout(written):
    _, texts, store_dir, encoding = written
    files = [
        pq.ParquetFile(path) for path in sorted(store_dir.glob("tokens/*.parquet"))
    ]
    assert len(files) > 1
    stored_ids = [n for file in files for n in file.read()["doc_id"].to_pylist()]
    assert stored_ids == list(range(len(texts)))
    for file in files:
        assert file.num_row_groups > 1
        id_column, token_column = (
            file.metadata.row_group(0).column(index) for index in (0, 4)
        )
        assert id_column.has_column_index and token_column.has_offset_index
        assert "DELTA_BINARY_PACKED" in id_column.encodings
        expected = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
            encoding
        ]
        assert expected in token_column.encodings


def test_reads_use_predicate_pushdown_and_column_pruning(written):
    metadata_df = (
        written[0].documents().filter("doc_id = 77").select("start", "n_tokens")
    )
    plan = metadata_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan


def test_token_range_matches_token_stream_slice(written, whole_text_ids):
    store, texts, *_ = written
    stream = [token_id for text in texts for token_id in whole_text_ids(text)]
    for start, stop in [
        (0, 5),
        (1000, len(stream) - 1000),
        (len(stream), len(stream) + 9),
    ]:
        rows = store.token_range(start, stop).orderBy("start").collect()
        assert [token_id for row in rows for token_id in row.token_ids] == stream[
            start:stop
        ]


def test_handles_edge_case_rows(spark, encoder, whole_text_ids, tmp_path):
    store = TokenStore.write(
        make_edge_case_documents(spark),
        encoder,
        str(tmp_path),
        TokenStoreLayout(shard_bytes=10**5),
    )
    rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 1, 2, 3, 4, 5, 5, 6, 6, 9, 10]
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    expected = [whole_text_ids(text) for _, text, _ in EDGE_CASE_ROWS]
    assert sorted(row.token_ids for row in rows) == sorted(expected)


def test_handles_empty_input(spark, encoder, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), encoder, str(tmp_path))
        .documents()
        .isEmpty()
    )


def test_sample_corpus_round_trips(spark, sample_dir, whole_text_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = whole_text_ids(row["text"], "word_bpe_49k.json", 1)
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_same_rows(queries.token_files(spark, sample_dir), expected)
