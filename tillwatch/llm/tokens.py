"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file.

Merging bytes into tokens is the bottleneck, and words repeat throughout a corpus. A byte-level
tokenizer never merges across certain boundaries, so each batch is split into chunks at those
boundaries. Each distinct chunk is tokenized once, and the results are reassembled per text.
"""

import json
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.batches import ranges, sanitize_texts

_CHUNKS_PER_CALL = 256
_CALLS_PER_BATCH = 128

_BLANK, _LETTER, _STOP, _SOLID = 1, 2, 4, 8
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = np.array(
    [
        _BLANK * (code in b" \n")
        | _LETTER * bytes([code]).isalpha()
        | _STOP * (code in b".,;:!?")
        | _SOLID * (code > 32 and code not in _WHITESPACE_LEAD_BYTES)
        for code in range(256)
    ],
    np.uint8,
)


class TextEncoder:
    """Batch encoder matching the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Null texts are treated as empty.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._token_bytes = None
        if _supports_chunking(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = sanitize_texts(texts)
        if self._token_bytes is None:
            return (self._ids([text.as_py()]) for text in texts)
        chunks, text_starts = _split_into_chunks(texts)
        ids, starts = self._encode_chunks(chunks.dictionary)
        chunk_indices = chunks.indices.to_numpy()
        lengths = np.diff(starts)
        indices_per_text = (
            chunk_indices[start:end] for start, end in pairwise(text_starts)
        )
        return (
            ids[ranges(starts[indices], lengths[indices])]
            for indices in indices_per_text
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-chunk offsets, tokenizing adjacent chunks together."""
        data, offsets = _bytes_and_offsets(chunks)
        splits = ~_find_safe_split_points(data, offsets)[offsets]
        splits[::_CHUNKS_PER_CALL] = splits[-1] = True
        segments = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[splits])
        )
        ids = np.concatenate(
            [self._ids([]), *map(self._ids, batched(segments, _CALLS_PER_BATCH))]
        )
        return ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")

    def _ids(self, texts: list[str] | tuple[str, ...]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return np.array(
            [token for encoding in encodings for token in encoding.ids], np.uint32
        )


def _supports_chunking(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["content"].isascii() for token in added)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and len(
            _split_into_chunks(
                pa.array([token["content"] for token in added], pa.string())
            )[0]
        )
        == len(added)
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that no token can span.

    These lie before a word's leading space or newline, and between a letter and punctuation.
    """
    classes = _BYTE_CLASSES[data]
    current_class = classes[:-1]
    next_class = classes[1:]
    splits = np.zeros(len(data) + 1, bool)
    splits[:-2] = (current_class == _BLANK) & (next_class >= _SOLID)
    # Trailing whitespace in one string does not belong to the next string's first word.
    splits[offsets - 1] = False
    splits[1:-1] |= (current_class == _LETTER | _SOLID) & (next_class == _STOP | _SOLID)
    return splits


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks and the index of each text's first chunk."""
    data, offsets = _bytes_and_offsets(texts)
    splits = _find_safe_split_points(data, offsets)
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
    return chunks.dictionary_encode(), np.searchsorted(splits, offsets)


def _bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
