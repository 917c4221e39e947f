"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Texts are normalised and pre-tokenized into words. For each chunk of a few megabytes, merges are
applied to all distinct words at once using rank arrays, and the resulting token ids are mapped back
to every occurrence of each word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tablewright.functions.columns import ColumnOrName
from tablewright.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_in_chunks,
    concat_ranges,
)
from tablewright.llm.rank_array import MergeTable

_ENCODE_CHUNK_SIZE = 2 * 2**20
# Default pre-tokenization pattern for byte-level vocabularies that don't define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHAR = [
    chr(0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b)
    for b in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, including its normalisation and pre-tokenization steps."""

    ids: Mapping[str, int]
    merges: MergeTable
    special_ids: Mapping[str, int]
    normalizers: Sequence[dict]
    word_pattern: regex.Pattern
    word_suffix: str
    decodes_bytes: bool

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` on unsupported settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        *splits, _ = _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
        return cls(
            ids=vocab,
            merges=MergeTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]),
            special_ids={
                token["content"]: token["id"] for token in spec["added_tokens"]
            },
            normalizers=_flatten_steps(spec["normalizer"], "normalizers"),
            word_pattern=regex.compile(
                _get_split_pattern(splits[0]) if splits else _BYTE_LEVEL_PATTERN
            ),
            word_suffix=model.get("end_of_word_suffix") or "",
            decodes_bytes=spec["decoder"] is not None,
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids, recognising special tokens. Null yields an empty array."""
        return apply_in_chunks(
            self._encode_texts, text, "array<int>", _ENCODE_CHUNK_SIZE
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text, keeping special tokens. Null yields an empty string.

        Null and unknown ids are skipped. If the tokenizer has no decoder, the raw vocabulary tokens
        are joined with single spaces.
        """
        return apply_in_chunks(self._decode_ids, ids, "string")

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_ids(ids)], ["ids", "decoded"]
            )

        result_type = "struct<ids: array<int>, decoded: string>"
        return apply_in_chunks(encode_and_decode, text, result_type, _ENCODE_CHUNK_SIZE)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        special_token_ids: list[int] = []
        word_arrays = [
            pa.array(self._words(t or "", special_token_ids), pa.string())
            for t in texts.to_pylist()
        ]
        words = pa.concat_arrays(word_arrays).dictionary_encode()
        tokens, counts = self.merges.merge(*self._symbols(words.dictionary))
        # Append a dictionary entry for each occurrence of a special token.
        word_indices = words.indices.fill_null(-1).to_numpy(
            zero_copy_only=False, writable=True
        )
        word_indices[word_indices < 0] = len(counts) + np.arange(len(special_token_ids))
        tokens = np.concatenate([tokens, np.int64(special_token_ids)]).astype(np.int32)
        counts = np.concatenate([counts, np.ones(len(special_token_ids), np.int64)])
        sizes = counts[word_indices]
        ids = tokens[concat_ranges(sizes_to_offsets(counts)[word_indices], sizes)]
        return to_list_array(
            ids,
            sizes_to_offsets(sizes)[
                sizes_to_offsets([len(array) for array in word_arrays])
            ],
        )

    def _words(self, text: str, special_token_ids: list[int]) -> list[str | None]:
        """Normalise ``text`` and split it into words.

        Each special token is replaced with None, and its id is appended to ``special_token_ids``.
        """
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                special_token_ids.append(self.special_ids[part])
                words.append(None)
                continue
            for step in self.normalizers:
                part = _normalize(part, step)
            words += self.word_pattern.findall(part, concurrent=False)
        return words

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of every byte and the byte length of each word.

        The last byte of each word is looked up with the end-of-word suffix.
        """
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        byte_ids, suffixed_byte_ids = (
            np.array([self.ids[char + suffix] for char in _BYTE_TO_CHAR])
            for suffix in ("", self.word_suffix)
        )
        symbols = byte_ids[data]
        last_indices = lengths.cumsum() - 1
        symbols[last_indices] = suffixed_byte_ids[data[last_indices]]
        return symbols, lengths

    def _decode_ids(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        token_ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        token_bytes = self._spellings.take(
            np.minimum(token_ids, len(self._spellings) - 1)
        )
        valid_offsets = sizes_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = to_list_array(
            token_bytes.drop_null(), valid_offsets[sizes_to_offsets(sizes)]
        )
        joined = pc.binary_join(tokens, b"" if self.decodes_bytes else b" ")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Id-to-bytes lookup table. Unknown ids are null; a last null covers out-of-range ids."""
        id_to_token = {
            token_id: token
            for token, token_id in {**self.ids, **self.special_ids}.items()
        }
        to_bytes = _token_to_bytes if self.decodes_bytes else str.encode
        return pa.array(
            [
                to_bytes(id_to_token[n]) if n in id_to_token else None
                for n in range(max(id_to_token) + 2)
            ]
        )


def _normalize(text: str, step: dict) -> str:
    if step["type"] == "Lowercase":
        # Lowercase per character: str.lower() alone would map a word-final sigma to its final form.
        return text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        escaped_replacement = step["content"].replace("\\", r"\\")
        return regex.sub(
            _get_split_pattern(step), escaped_replacement, text, concurrent=False
        )
    return unicodedata.normalize(step["type"], text)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return [] if step is None else step.get(children_key, [step])


def _get_split_pattern(step: dict) -> str:
    return step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    normalizers = _flatten_steps(spec["normalizer"], "normalizers")
    *splits, last_step = _flatten_steps(spec["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "added tokens": not any(
            t[name] for t in spec["added_tokens"] for name in token_options
        ),
        "normalizer": all(
            step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "Replace")
            for step in normalizers
        ),
        "pre-tokenizer": last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"]
        and [
            (step["type"], step.get("behavior"), step.get("invert")) for step in splits
        ]
        == ([] if last_step["use_regex"] else [("Split", "Removed", True)]),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"unsupported settings in the tokenizer's {', '.join(unsupported)}"
        )
