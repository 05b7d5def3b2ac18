"""Token counts and token ids from a pretrained tokenizer.

Texts are split into fragments at boundaries that no token crosses. Each batch's fragments are
deduplicated and encoded in bounded-size calls, so a long text is not encoded in one call, and a
common word is encoded once rather than once per occurrence.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import arrays
from ordermill.llm.tasks import map_texts, sanitise_text
from ordermill.llm.words import TokenizedTexts, hash_words

ID_TYPE = np.dtype("<u4")

_BYTES_PER_CALL = 16 << 10
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23

# Covers every kind of boundary, to check that encoding in fragments does not change the tokens.
_PROBE_TEXT = "It's 12,5.0  km;\n\n x\xa0  y \u3000 z!\r\n\tÉté, e\u0301 a/b:c 漢字。 <|endoftext|> ok.. "

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_SEPARATOR = _IS_SPACE | np.isin(np.arange(256), list(b",.;:/!?"))
_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, held in memory so executors need no access to the file."""

    definition: bytes

    @classmethod
    def load(cls, path: str, base_dir: str | None = None) -> Vocabulary:
        """Read a JSON file in the `tokenizers` library format.

        A relative `path` is resolved against `base_dir`, which defaults to `$TOKENIZER_DIR`. A
        tokenizer whose tokens span fragment boundaries raises `ValueError` on first use.
        """
        return cls(
            Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        fragments = _split_fragments(texts)
        _, _, sizes = self._cache.look_up(fragments.vocabulary)
        return pa.array(arrays.row_sums(sizes[fragments.codes], fragments.offsets))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        fragments = _split_fragments(texts)
        pool, starts, sizes = self._cache.look_up(fragments.vocabulary)
        sizes = sizes[fragments.codes]
        ids = pool[arrays.concatenate_ranges(starts[fragments.codes], sizes)].astype(
            ID_TYPE
        )
        return ids, arrays.sizes_to_offsets(sizes)[fragments.offsets]

    @cached_property
    def _cache(self) -> _FragmentCache:
        """The fragment cache, reused as long as a worker's tasks use the same broadcast value."""
        return _FragmentCache(_tokenizer(self))

    def __getstate__(self) -> dict:
        return {"definition": self.definition}


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full `text`, or zero if it is null or empty.

    No BOS or EOS token is added. A special token's string inside a text counts as that token.
    """
    return map_texts(text, vocabulary.count, "long")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens, over_limit)` for each row, without a shuffle.

    Null text is treated as empty. Duplicate rows and null ids are counted like any other row, and
    columns other than `doc_id` and `text` are ignored.
    """
    counts = docs.select(
        "doc_id",
        F.octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _split_fragments(texts: pa.Array) -> TokenizedTexts:
    data, offsets = arrays.from_binary(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_find_safe_boundaries(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = arrays.to_binary(data, boundaries).view(pa.string()).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, codes, np.searchsorted(boundaries, offsets)
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Find offsets of whitespace after non-whitespace, and of separators after a letter or digit."""
    positions = np.flatnonzero(_IS_SEPARATOR[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    ends_word = (prev_bytes > 0x20) & _IS_SPACE[data[positions]]
    multibyte_idx = np.flatnonzero(ends_word & (prev_bytes > 0x7F))
    suffixes = (
        data[positions[multibyte_idx] - 2].astype(np.int32) << 8
        | prev_bytes[multibyte_idx]
    )
    ends_word[multibyte_idx] = ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    return positions[ends_word | _IS_ALPHANUMERIC[prev_bytes]]


def _tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_TEXT])
    fragments = _split_fragments(probe)
    fragment_token_ids, _ = _encode(
        tokenizer, fragments.vocabulary.take(fragments.codes)
    )
    if not np.array_equal(fragment_token_ids, _encode(tokenizer, probe)[0]):
        raise ValueError("The tokenizer has tokens that reach across words.")
    return tokenizer


def _encode(tokenizer: Tokenizer, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = [], []
    for batch_slice in arrays.iter_bounded_slices(
        pc.binary_length(fragments).to_numpy(), _BYTES_PER_CALL
    ):
        texts = fragments[batch_slice].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        batch_ids = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
        sizes += map(len, batch_ids)
    return np.concatenate([np.empty(0, ID_TYPE), *ids]), arrays.sizes_to_offsets(sizes)


class _FragmentCache:
    """Cache of token ids for recent fragments, keyed by 64-bit hash. Uses about 50 MB."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            _CACHE_SLOTS, [("key", "u8"), ("start", "i4"), ("size", "i4")]
        )
        id_dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._pool = np.empty(_CACHE_IDS, id_dtype)
        self._used = 0

    def look_up(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id pool (valid until the next call) and each fragment's start and size."""
        if self._used > _CACHE_IDS:
            self._slots["key"], self._used = 0, 0
        keys = hash_words(fragments)
        slots = (keys % _CACHE_SLOTS).astype(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["key"] != keys)
        ids, offsets = _encode(self._tokenizer, fragments.take(misses))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        entries["key"][misses] = keys[misses]
        entries["start"][misses], entries["size"][misses] = start + offsets[
            :-1
        ], np.diff(offsets)
        self._slots[slots[misses]] = entries[misses]
        return (
            self._pool,
            entries["start"].astype(np.int64),
            entries["size"].astype(np.int64),
        )
