"""Byte-pair encoding (BPE) and decoding for vocabularies in the ``tokenizer.json`` format.

Results match the ``tokenizers`` library without special tokens, truncation or padding. That library is used only for
normalization and pre-tokenization, so that its Unicode tables apply; ``bpe_merges`` computes the tokens.
No shuffle is needed. Text is split into roughly word-sized pieces, whose encodings are cached per task.

All functions treat a null text or id list as empty, encode texts of any length in full, keep duplicate rows, and
replace input columns that have the same name as an output column.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyflow.llm.batches import lengths_to_offsets, with_computed_columns
from tallyflow.llm.bpe_merges import MergeTable
from tallyflow.llm.columns import or_empty

# Byte-level vocabularies map these bytes to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_BYTE_TO_CHAR = {byte: char for char, byte in _CHAR_TO_BYTE.items()}

# Text is split before each space that starts a word, and between a plain word and a trailing period or comma.
# A plain word contains only lowercase Latin-1 letters, which supported normalizers leave unchanged.
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f" [{_LOWERCASE_LETTERS}]+")
_PIECE = re.compile(
    rf"{_PLAIN_WORD.pattern}(?=[.,]| \S)|.[^ ]*(?: (?!\S)[^ ]*)*", re.DOTALL
)
_PROBE_TEXT = "It's  a\tprobe, \n 12 345 - é. \n\n " + _LOWERCASE_LETTERS

_PIECE_CACHE_SIZE = 400_000
_PIECE_BATCH_SIZE = 8192
_BATCH_BYTES = 2**20


class Tokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Words must not span spaces."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        _check_supported(description)
        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        tokens = {
            token_id: token
            for token, token_id in chain(vocab.items(), self._added.items())
        }
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(tokens) + 1
        )

        # Token id of each byte's character: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, max(map(ord, _CHAR_TO_BYTE)) + 1), dtype=np.int64)
        for char in _CHAR_TO_BYTE:
            self._symbols[:, ord(char)] = (
                vocab[char],
                vocab[char + (model.get("end_of_word_suffix") or "")],
            )
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        config = {
            step: description.get(step) for step in ("normalizer", "pre_tokenizer")
        }
        self._front = tokenizers.Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._keeps_spaces = self._split(" a") != self._split("a")
        if [
            word for _, word in self._words(_PIECE.findall(_PROBE_TEXT))
        ] != self._split(_PROBE_TEXT):
            raise ValueError(
                "The tokenizer must split words at spaces and punctuation, and leave small letters alone."
            )

        self._joins_bytes = description.get("decoder") is not None
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else None
                for i in range(max(tokens) + 1)
            ]
        )
        # Piece cache: each piece's index in insertion order, and the token ids at each index.
        self._numbers: dict[str, int] = {}
        self._ids_of_pieces = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load from a local file. The vocabulary is serialized with each task, so executors do not need the file."""
        return cls(json.loads(Path(path).read_text("utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not 0 < len(self._numbers) <= _PIECE_CACHE_SIZE:
            self._numbers, self._ids_of_pieces = (
                defaultdict(lambda: len(self._numbers)),
                self._ids_of_pieces[:0],
            )
        indices = [
            np.fromiter(map(self._numbers.__getitem__, _PIECE.findall(text)), int)
            for text in texts.to_pylist()
        ]
        misses = list(
            islice(
                reversed(self._numbers), len(self._numbers) - len(self._ids_of_pieces)
            )
        )[::-1]
        encoded = [
            self._encode_pieces(misses[i : i + _PIECE_BATCH_SIZE])
            for i in range(0, len(misses), _PIECE_BATCH_SIZE)
        ]
        self._ids_of_pieces = pa.concat_arrays([self._ids_of_pieces, *encoded])
        pieces = self._ids_of_pieces.take(np.concatenate(indices))
        return pa.ListArray.from_arrays(
            pieces.offsets.take(lengths_to_offsets([len(row) for row in indices])),
            pieces.values,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        separator = pa.scalar(b"" if self._joins_bytes else b" ")
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _encode_pieces(self, pieces: Sequence[str]) -> pa.ListArray:
        words = list(self._words(pieces))
        # Represent an added token as a single-symbol word whose symbol is the token's id.
        word_texts = [word if isinstance(word, str) else "!" for _, word in words]
        lengths = np.fromiter(map(len, word_texts), dtype=np.int64)
        chars = np.frombuffer("".join(word_texts).encode("utf-16-le"), dtype="<u2")
        symbols = self._symbols[0, chars]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._symbols[1, chars[word_ends]]
        for index, (_, word) in enumerate(words):
            if not isinstance(word, str):
                symbols[word_ends[index]] = word

        tokens, word_ids = self._merges.encode(
            symbols, np.repeat(np.arange(len(words)), lengths)
        )
        piece_ids = np.array([piece_id for piece_id, _ in words], dtype=np.int64)[
            word_ids
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(piece_ids, np.arange(len(pieces) + 1)),
            tokens.astype(np.int32),
        )

    def _words(self, pieces: Sequence[str]) -> Iterator[tuple[int, str | int]]:
        """Pre-tokenize the pieces, yielding (piece index, word), or (piece index, token id) for added tokens."""
        for piece_id, piece in enumerate(pieces):
            if _PLAIN_WORD.fullmatch(piece):
                word = piece if self._keeps_spaces else piece[1:]
                yield piece_id, word.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
                continue
            for part in self._added_pattern.split(piece):
                for word in (
                    [self._added[part]] if part in self._added else self._split(part)
                ):
                    yield piece_id, word

    def _split(self, text: str) -> list[str]:
        normalizer = self._front.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            word for word, _ in self._front.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the ``text`` column and add the token ids as ``ids``."""
    text = or_empty("text")
    return with_computed_columns(
        docs,
        text,
        lambda texts: [tokenizer.encode(texts)],
        "ids array<int>",
        _BATCH_BYTES,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the ``ids`` column and add the text as ``decoded``, skipping null and unknown ids."""
    ids_col = col("ids").cast("array<int>")
    return with_computed_columns(
        df, ids_col, lambda ids: [tokenizer.decode(ids)], "decoded string", _BATCH_BYTES
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

    def encode_decode(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return with_computed_columns(
        docs,
        or_empty("text"),
        encode_decode,
        "ids array<int>, decoded string",
        _BATCH_BYTES,
    )


def _check_supported(description: dict) -> None:
    model = description["model"]
    added_tokens = description.get("added_tokens") or []
    unsupported = [key for key in _UNSUPPORTED_MODEL_OPTIONS if model.get(key)]
    unsupported += [
        key
        for key in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if any(token.get(key) for token in added_tokens)
    ]
    if any(
        " " in token["content"] or token["content"][:1].isalpha()
        for token in added_tokens
    ):
        unsupported.append("added tokens that have a space or start with a letter")
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        description.get("pre_tokenizer")
    ):
        unsupported.append("models other than byte-level BPE")
    if (description.get("decoder") or {}).get("type", "ByteLevel") != "ByteLevel":
        unsupported.append("decoders other than ByteLevel")
    if unsupported:
        raise ValueError(f"Not supported: {', '.join(unsupported)}.")


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
