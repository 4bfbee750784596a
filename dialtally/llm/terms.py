"""Term extraction and TF-IDF vectorization.

A term is a lowercase alphanumeric sequence, or a prefix stem of one, marked with a trailing ``*``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialtally.llm.texts import lengths_to_offsets, concat_ranges, split_words

STEM_LETTERS = range(3, 9)
VECTOR_TYPE = "array<struct<term long, weight double>>"

# Used in place of the IDF for the pooled term, a synthetic term that counts every word.
_POOLED_WEIGHT = 2.0


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row.

    The term ``terms[numbers[i]]`` occurs ``counts[i]`` times in text ``rows[i]``.
    """

    rows: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    terms: pa.Array


def tf_idf(texts: pa.Array, terms: pa.Array, idf: np.ndarray) -> pa.ListArray:
    """Return L2-normalized, sublinear TF-IDF vectors over ``terms`` and the pooled term."""
    rows, term_ids, counts, _ = count_terms(texts, terms)
    all_rows = np.arange(len(texts))
    starts = np.searchsorted(rows, all_rows)
    rows = np.insert(rows, starts, all_rows)
    term_ids = np.insert(term_ids, starts, len(terms))
    counts = np.insert(
        counts, starts, np.maximum(split_words(texts).value_lengths(), 1)
    )
    weights = (1 + np.log(counts)) * np.append(idf, _POOLED_WEIGHT)[term_ids]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    entries = pa.record_batch({"term": term_ids, "weight": weights}).to_struct_array()
    return pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(rows)), entries)


def count_terms(texts: pa.Array, terms: pa.Array | None = None) -> TermCounts:
    """Count occurrences of ``terms`` in each text, or of all terms if ``terms`` is None."""
    words = split_words(texts)
    # Extract terms once per distinct word, then map them back to each occurrence.
    encoded = words.values.dictionary_encode()
    word_ids, extracted_terms = _extract_terms(encoded.dictionary)
    terms = pc.unique(extracted_terms) if terms is None else terms
    term_ids = pc.index_in(extracted_terms, value_set=terms).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(word_ids, kind="stable")]
    terms_per_word = np.bincount(word_ids, minlength=len(encoded.dictionary))

    codes = encoded.indices.to_numpy()
    matches = np.flatnonzero((terms_per_word > 0)[codes])
    rows = pc.list_parent_indices(words).to_numpy()[matches]
    codes = codes[matches]
    occurrences = term_ids[
        concat_ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    row_term_keys = np.repeat(rows, terms_per_word[codes]) * len(terms) + occurrences
    row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
    return TermCounts(*np.divmod(row_term_keys, max(len(terms), 1)), counts, terms)


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract lowercase alphanumeric tokens and their stems as (source word indices, terms)."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    parent_indices = pc.list_parent_indices(token_lists).to_numpy()
    tokens = token_lists.flatten()
    token_lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(token_lengths > 0)]
    word_ids = [parent_indices[token_lengths > 0]]
    for stem_length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            tokens.filter(token_lengths > stem_length), 0, stem_length
        )
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        word_ids.append(parent_indices[token_lengths > stem_length])
    return np.concatenate(word_ids), pa.concat_arrays(terms)
