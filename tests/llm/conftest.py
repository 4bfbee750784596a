"""Shared fixtures for the encoder and for reference token ids from the tokenizers library."""

import pytest
from tokenizers import Tokenizer

from dialtally.llm.tokenizing import Encoder, tokenizer_path

EOS_TOKEN_ID = 2


@pytest.fixture(scope="session")
def encoder():
    return Encoder(tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def whole_text_ids():
    tokenizer_cache = {}

    def encode(text, name="byte_bpe_50k.json", end_id=EOS_TOKEN_ID):
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(tokenizer_path(name))
            tokenizer_cache[name].encode_special_tokens = True
        return [
            *tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]

    return encode
