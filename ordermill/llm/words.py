"""Tokenize and dictionary-encode text batches so Python processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ordermill.llm.arrays import take_rows


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, where text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _tokenize(pc.ascii_lower(texts), pc.ascii_split_whitespace)


def tokenize_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase sequences of Unicode letters and their combining marks."""
    whitespace_tokens = tokenize_on_whitespace(texts)
    subtokens = _tokenize(
        pc.utf8_lower(whitespace_tokens.vocabulary),
        lambda words: pc.split_pattern_regex(words, r"(?:^\pM|[^\pL\pM])\PL*"),
    )
    codes, offsets = take_rows(
        subtokens.codes, subtokens.offsets, whitespace_tokens.codes
    )
    return TokenizedTexts(
        subtokens.vocabulary, codes, offsets[whitespace_tokens.offsets]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def _tokenize(
    texts: pa.Array, splitter: Callable[[pa.Array], pa.ListArray]
) -> TokenizedTexts:
    token_lists = splitter(texts)
    encoded = token_lists.values.dictionary_encode()
    nonempty_indices = np.flatnonzero(pc.binary_length(token_lists.values).to_numpy())
    offsets = np.searchsorted(nonempty_indices, token_lists.offsets.to_numpy())
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[nonempty_indices].astype(np.int64),
        offsets,
    )
