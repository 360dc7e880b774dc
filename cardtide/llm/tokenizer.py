"""Tokenize Arrow arrays with the Hugging Face ``tokenizers`` library.

The library splits text into pre-tokens and encodes each independently. Nearly all pre-tokens repeat in natural
language, so each worker calls the library once per distinct value and reuses the results.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardtide.llm.batches import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_MEMO_BYTES = 32 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_CLOSING_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{_CLOSING_MARKS}]*)")
_WHITESPACE_SAMPLE = " One  two,\tthree\n4 5\x0b. .\x0cit 's\r\n"

Conversion = Callable[[pa.Array], pa.ListArray]


def read_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The contents are sent with each task, so the file need not exist on the executors.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _flat_map(lists: pa.ListArray, convert: Conversion) -> pa.ListArray:
    """Flat-map ``convert`` over each list, converting each distinct element only once."""
    dict_encoded = lists.values.dictionary_encode()
    converted = convert(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        converted.offsets.take(lists.offsets), converted.values
    )


class _ConversionCache:
    """Cache conversions of distinct strings in two Arrow arrays, evicting all but the current batch when full."""

    def __init__(self, convert: Conversion) -> None:
        self._convert = convert
        self._keys = pa.array([], pa.string())
        self._values = convert(self._keys)

    def __call__(self, keys: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._keys, value_set=keys).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        missing_keys = keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        self._values = pa.concat_arrays([self._values, self._convert(missing_keys)])
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        results = self._values.take(cache_indices)
        if self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._keys, self._values = keys, results
        return results


class Codec:
    """Encoder and decoder matching the library's output, with no special token insertion, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._library = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = {
            token["content"]: token["id"]
            for token in _get_added_tokens(json.loads(definition))
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )

        per_word_pretokens = [
            pretoken
            for word in _WHITESPACE_SAMPLE.split()
            for pretoken in self._cut(word)
        ]
        self._drops_blanks = self._cut(_WHITESPACE_SAMPLE) == per_word_pretokens
        self._spelling = self._plain_spelling()
        self._pretokens_of_words = _ConversionCache(self._cut_all)
        self._ids_of_pretokens = _ConversionCache(self.pieces)
        self._ids_of_words = _ConversionCache(self._encode_all)

    def pretokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into normalised pre-tokens. Each added token is a separate pre-token."""
        return (
            _flat_map(split_words(texts), self._pretokens_of_words)
            if self._drops_blanks
            else self._cut_all(texts)
        )

    def pieces(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        added_ids = self._added
        tokenize = self._library.model.tokenize
        values = pretokens.to_pylist()
        return pa.array(
            [
                (
                    [added_ids[p]]
                    if p in added_ids
                    else [token.id for token in tokenize(p)]
                )
                for p in values
            ],
            TOKEN_IDS_TYPE,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return (
            _flat_map(split_words(texts), self._ids_of_words)
            if self._drops_blanks
            else self._encode_all(texts)
        )

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens. Without a decoder, tokens are joined with spaces."""
        if self._library.decoder:
            decoded = [
                self._library.decode(row, skip_special_tokens=False)
                for row in ids.to_pylist()
            ]
            return pa.array(decoded, pa.string())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten())), " "
        )

    def _encode_all(self, texts: pa.Array) -> pa.ListArray:
        return _flat_map(self._cut_all(texts), self._ids_of_pretokens)

    def _cut_all(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._cut_quickly(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def _cut_quickly(self, text: str) -> list[str]:
        if not (self._spelling and (match := _PLAIN_WORD.fullmatch(text))):
            return self._cut(text)
        word = match[1].translate(self._spelling)
        punctuation = match[2]
        return [word, punctuation] if punctuation else [word]

    def _cut(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pretokens = []
        for segment in filter(None, self._added_pattern.split(text)):
            if segment in self._added:
                pretokens.append(segment)
            else:
                segment = normalizer.normalize_str(segment) if normalizer else segment
                pretokens += (
                    [
                        pretoken
                        for pretoken, _ in pre_tokenizer.pre_tokenize_str(segment)
                    ]
                    if pre_tokenizer
                    else [segment]
                )
        return pretokens

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build the Latin letter normalisation table for the fast path, or return None if it does not apply.

        It applies when the tokenizer only normalises plain words letter by letter and splits off trailing
        punctuation. Pre-tokenizing such words with this table is ten times faster than calling the library.
        """
        translation_table = {
            ord(letter): "".join(self._cut(letter)) for letter in _LATIN_LETTERS
        }
        expected = [_LATIN_LETTERS.translate(translation_table), _CLOSING_MARKS]
        has_added_token_conflict = any(
            set(token) <= set(_LATIN_LETTERS + _CLOSING_MARKS) for token in self._added
        )
        return (
            translation_table
            if self._cut(_LATIN_LETTERS + _CLOSING_MARKS) == expected
            and not has_added_token_conflict
            else None
        )


def _get_added_tokens(definition: dict) -> list[dict]:
    """Return the tokenizer's added tokens, raising ValueError if any is not matched literally against raw text."""
    for token in definition["added_tokens"]:
        is_normalized = token["normalized"] and definition["normalizer"]
        if is_normalized or token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(
                f"the added token {token['content']!r} is not matched literally"
            )
    return definition["added_tokens"]


@lru_cache(maxsize=1)
def load_codec(definition: str) -> Codec:
    """Load the codec once per worker process so that its caches are reused across tasks."""
    return Codec(definition)
