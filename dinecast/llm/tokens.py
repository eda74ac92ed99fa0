"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dinecast.llm.arrays import (
    batch_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_binary,
)

_SHARING_BYTES = 40 << 20
_SLICE_BYTES = 1 << 19

# Config of tokenizers that lowercase the text, drop whitespace and encode each pre-token independently.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_END_OF_WORD_SUFFIX = "</w>"

# Plain words contain only printable ASCII and Latin-1 letters, which behave the same in all Unicode versions.
# The second pattern reproduces the pre-tokenizer's split for these words.
_PLAIN_WORD_PATTERN = "^[!-~À-ÖØ-öø-ÿ]*$"
_PRETOKEN_PATTERN = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-zß-öø-ÿ0-9]+| "
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the result into pieces of `max_length` tokens.

    A document's last piece may be shorter. Each output row has `doc_id`, `piece` (zero-based index), `start` (token
    offset in the document), `length` and `ids` (packed little-endian uint32). Other input columns are dropped.
    Null or empty text produces only the EOS token, and duplicate rows produce duplicate pieces. The tokenizer file
    only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in record_batches:
            encoder = encoder or _Encoder(tokenizer_json)
            first_row = 0
            for encoded in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"].slice(first_row), encoded, max_length, eos_token_id
                )
                first_row += len(encoded)
            pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    piece_counts = -(-token_counts // max_length)
    row_indices = lengths_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        token_counts[row_indices] - piece_indices * max_length, max_length
    )
    token_ids = to_binary(
        np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), eos_token_id
        ),
        lengths_to_offsets(lengths),
    )
    columns = [
        doc_ids.take(row_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_length,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class _Encoder:
    """Tokenizer wrapper that encodes each distinct pre-token once per batch of texts, if the config supports it."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        self._whole = Tokenizer.from_str(json.dumps(config))
        self._of_parts = None
        self._added = [token["content"] for token in config["added_tokens"]]
        if _supports_pretoken_encoding(config):
            pre_tokenizer = {
                "type": "Sequence",
                "pretokenizers": [
                    {"type": "WhitespaceSplit"},
                    _BYTE_LEVEL_PRE_TOKENIZER,
                ],
            }
            pretoken_config = config | {
                "normalizer": None,
                "pre_tokenizer": pre_tokenizer,
                "added_tokens": [],
            }
            self._of_parts = Tokenizer.from_str(json.dumps(pretoken_config))
            self._endings = [
                token_id
                for token, token_id in config["model"]["vocab"].items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text, in batches."""
        if self._of_parts is None:
            yield from map(self._encode_whole, _iter_slices(texts))
            return
        for batch in _iter_slices(texts, _SHARING_BYTES):
            word_counts, word_chunks = [], []
            for word_lists in map(
                pc.ascii_split_whitespace, _iter_slices(batch, 8 * _SLICE_BYTES)
            ):
                word_counts.append(word_lists.value_lengths().to_numpy())
                word_chunks.append(word_lists.flatten().dictionary_encode())
            word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks
            ids_by_word = self._encode_words(word_chunks[0].dictionary)
            for chunk, chunk_word_counts in zip(word_chunks, word_counts):
                yield _concat_list_groups(
                    ids_by_word.take(chunk.indices), chunk_word_counts
                )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        fallback_ids = map(
            self._encode_whole,
            _iter_slices(words.filter(~is_plain), _SLICE_BYTES // 16),
        )
        token_ids = pa.concat_arrays(
            [self._encode_plain(words.filter(is_plain)), *fallback_ids]
        )
        return token_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        normalized_texts = (
            f"{_join_with_spaces(batch)} ".lower() for batch in _iter_slices(words)
        )
        pretokens = pa.chunked_array(
            map(_PRETOKEN_PATTERN.findall, normalized_texts), pa.string()
        ).combine_chunks()
        is_space = pc.equal(pretokens, " ").to_numpy(zero_copy_only=False)
        pretokens = pretokens.filter(~is_space).dictionary_encode()
        lines = map(
            _join_with_spaces, _iter_slices(pretokens.dictionary, _SLICE_BYTES // 256)
        )
        encodings = (
            self._of_parts.encode_batch_fast([line], add_special_tokens=False)[0]
            for line in lines
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        ids_by_pretoken = pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(np.isin(token_ids, self._endings)) + 1),
            token_ids,
        )
        return _concat_list_groups(
            ids_by_pretoken.take(pretokens.indices),
            np.diff(np.flatnonzero(is_space), prepend=-1) - 1,
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._whole.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _supports_pretoken_encoding(config: dict) -> bool:
    """Return whether the tokenizer matches the config above and emits exactly one end-of-word token per pre-token."""
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {
            "type": "Sequence",
            "pretokenizers": [_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER],
        }
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            symbol + _END_OF_WORD_SUFFIX in config["model"]["vocab"]
            for symbol in ByteLevel.alphabet()
        )
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _iter_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    return (
        texts[row_slice]
        for row_slice in batch_slices(pc.binary_length(texts).to_numpy(), slice_bytes)
    )


def _join_with_spaces(words: pa.Array) -> str:
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
    )[0].as_py()


def _concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each consecutive group of `group_sizes[i]` lists into a single list."""
    lengths = segment_sums(
        lists.value_lengths().to_numpy(), lengths_to_offsets(group_sizes)
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), lists.flatten())
