"""Byte-level BPE tokenization that encodes each distinct word in a batch only once.

The tokenizer is defined by a ``tokenizers`` JSON file. Its merges are applied by ``tiktoken``, which
produces the same ids in a third of the time and in constant memory.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from gridweather.llm.arrays import offsets
from gridweather.llm.frames import require

# Pre-tokenization regex for byte-level BPE. Whitespace is matched up to 1,000 characters at a time
# because a very long run would overflow the regex engine's stack.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?>\s{1,1000}(?!\S))+|\s"
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]
_WORDS_PER_STRING = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ids, which are also their merge ranks, and added tokens to their ids."""

    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, rejecting it if a token could span the space before a word."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer, added_tokens, model = (
            config["pre_tokenizer"] or {},
            config["added_tokens"],
            config["model"],
        )
        require(
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                " " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in added_tokens
            ),
            "the tokenizer must be byte-level BPE that splits before spaces and has no normalizer",
        )
        added_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_to_id = {
            token: id_
            for token, id_ in model["vocab"].items()
            if token not in added_tokens
        }
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        tokens_in_id_order = [
            token
            for token in sorted(token_to_id, key=token_to_id.get)
            if len(token) > 1
        ]
        require(
            merged_tokens == tokens_in_id_order,
            "the tokenizer's ids must follow the order of its merges",
        )

        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(unprintable_bytes, start=256))
        return cls(
            {
                token.translate(byte_decoder).encode("latin-1"): id_
                for token, id_ in token_to_id.items()
            },
            added_tokens,
        )


class WordwiseEncoder:
    """Encodes word by word, producing the same ids as whole-text encoding. Adds no special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        added_tokens = vocabulary.added
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        token_to_id = ranks | {
            token.encode(): id_ for token, id_ in added_tokens.items()
        }
        self._token_bytes = np.zeros(self._merger.n_vocab, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must be valid UTF-8."""
        words, text_offsets = _split_at_word_starts(texts)
        encoded = words.dictionary_encode()
        ids_per_word = self._encode_each(encoded.dictionary).take(encoded.indices)
        return ids_per_word.flatten().to_numpy(), np.diff(
            ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups, then split the ids by word using token byte lengths."""
        data, byte_offsets = _get_string_buffers(words)
        can_concatenate = _is_word_start(data, byte_offsets[:-1]) & (
            np.diff(byte_offsets) > 1
        )
        can_concatenate[::_WORDS_PER_STRING] = False
        strings = _strings_from_buffers(
            data, np.append(byte_offsets[:-1][~can_concatenate], len(data))
        ).to_pylist() or [""]
        ids = np.concatenate(
            [
                self._merger.encode_to_numpy(string, allowed_special="all")
                for string in strings
            ]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets(self._token_bytes[ids]), byte_offsets), ids
        )


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that precedes a word; return the pieces and per-text offsets."""
    data, byte_offsets = _get_string_buffers(texts)
    is_boundary = np.append(data == ord(" "), False)
    space_positions = np.flatnonzero(is_boundary)
    is_boundary[space_positions] = _is_word_start(data, space_positions)
    is_boundary[byte_offsets[byte_offsets > 0] - 1] = False
    is_boundary[byte_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return _strings_from_buffers(data, split_offsets), np.searchsorted(
        split_offsets, byte_offsets
    )


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (data[positions] == ord(" ")) & ~np.isin(
        data.take(positions + 1, mode="clip"), _WHITESPACE_LEAD_BYTES
    )


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's bytes and zero-based offsets, including the final end offset."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
