"""Produce the same token ids as the `tokenizers` library, several times faster for plain byte-level BPE.

These tokenizers never merge across a boundary where whitespace follows a non-whitespace character. Texts are split
there into segments, mostly single words, and each distinct segment in a batch is encoded once by `tiktoken` with the
same vocabulary. Other tokenizer types and unusually long segments fall back to `tokenizers`.
"""

import json
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Storage format of token ids in binary columns: little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cannot occur within a segment, because it contains a split point (a space after a non-whitespace character).
_SEPARATOR = "<| |>"
_MAX_SEGMENT_BYTES = 2_000


def _unicode_to_bytes() -> dict[int, int]:
    """Map byte-level vocabulary code points from U+0100 onwards back to bytes. Visible characters need no mapping."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to `tiktoken`. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token["single_word"] or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    ]
    unsupported += [
        token["content"].split() != [token["content"]] for token in added_tokens
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merge_ids)):
        return None

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    byte_decoder = _unicode_to_bytes()
    regular_tokens = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in regular_tokens.items()
    }
    special_tokens[_SEPARATOR] = max([*ranks.values(), *special_tokens.values()]) + 1
    return tiktoken.Encoding(
        "stretches",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that follow a character known not to be whitespace."""
    offsets = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (data.take(offsets - lag, mode="clip") for lag in (1, 2, 3))
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_one_byte = (prev1 > 0x20) & (prev1 < 0x7F)
    is_two_byte = (prev2 > 0xC2) & (prev2 < 0xE0)
    return offsets[
        is_one_byte | is_two_byte | (prev3 == 0xE0) | ((prev3 > 0xE3) & (prev3 < 0xF0))
    ]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Encodes whole texts without adding special tokens. The tokenizer file is read once, at construction."""

    def __init__(self, tokenizer_file: str):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.fast = _to_tiktoken_encoding(json.loads(self.definition))
        self.general = None

    def _encode_generally(self, texts: Sequence[bytes]) -> list[bytes]:
        if self.general is None:
            self.general = Tokenizer.from_str(self.definition)
            self.general.no_truncation()
            self.general.no_padding()
        encodings = (
            self.general.encode(text.decode(errors="replace"), add_special_tokens=False)
            for text in texts
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(segments), _MAX_SEGMENT_BYTES)
        empty, separator = (
            pa.scalar(value.encode(), pa.large_binary()) for value in ("", _SEPARATOR)
        )
        short_segments = pa.LargeListArray.from_arrays(
            [0, len(segments)], pc.if_else(is_long, empty, segments)
        )
        joined = (
            pc.binary_join(short_segments, separator)[0]
            .as_py()
            .decode(errors="replace")
            + _SEPARATOR
        )
        ids = self.fast.encode_to_numpy(joined, allowed_special="all").astype(
            TOKEN_ID_DTYPE
        )
        is_separator = ids == self.fast.max_token_value
        offsets = np.concatenate(
            [[0], np.flatnonzero(is_separator) - np.arange(len(segments))]
        )
        encoded = _to_binary_array(
            ids[~is_separator], offsets * TOKEN_ID_DTYPE.itemsize
        )
        if not is_long.true_count:
            return encoded
        fallback_ids = self._encode_generally(segments.filter(is_long).to_pylist())
        return pc.replace_with_mask(
            encoded, is_long, pa.array(fallback_ids, pa.large_binary())
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, serialised as `TOKEN_ID_DTYPE`."""
        if not any(texts):
            return [b""] * len(texts)
        if self.fast is None:
            return self._encode_generally(texts)
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_split_points(data)] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = _to_binary_array(data, segment_offsets).dictionary_encode()
        encoded = self._encode_stretches(segments.dictionary).take(segments.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(segment_offsets, text_offsets), encoded
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
