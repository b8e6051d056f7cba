"""Byte-level BPE encoding and decoding with vectorized merge rounds.

The symbols of many words are stored in one flat array. Each round looks up the rank of adjacent
symbols by binary search over the sorted pair keys, then merges the lowest-ranked pair of every word
at once. A word is removed from the array once it has no merges left. See Sennrich, Haddow and Birch
(2016), and Radford et al. (2019) for the byte-level variant.

Long words are merged at several positions per round. A pair can only lose a symbol to a token built
from a lower-ranked pair, so it is safe to merge if no such pair is within the maximum token length.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from cofilter.llm.texts import (
    MemoizedTransform,
    TextBatch,
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    apply_text_udf,
    to_struct_array,
    with_struct_fields,
)

_NO_MERGE = np.iinfo(np.int32).max

# Vocabularies represent these bytes as the Latin-1 character with the same code point. All other
# bytes map to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BpeModel:
    """An array-backed byte-level BPE vocabulary.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        added: the ids of special tokens, which are matched before anything else.
        symbol_ids: the token id of each byte, indexed by the code point that represents it.
        pair_keys: the sorted `left * len(tokens) + right` key of each merge, followed by a sentinel.
        pair_ranks: the merge rank for each key.
        merged_ids: the token id produced by each merge, indexed by rank.
        reach: the maximum distance, in symbols, at which one pair can block another from merging.
    """

    tokens: pa.Array
    added: dict[str, int]
    symbol_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    reach: int

    @classmethod
    def from_file(cls, path: str | Path) -> BpeModel:
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}

        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(unprintable, 0x100)
        )
        token_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in vocab.items()
        }
        token_bytes |= {i: token.encode() for token, i in added.items()}
        tokens = pa.array(
            [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)],
            pa.large_binary(),
        )
        symbol_ids = np.zeros(max(byte_decoder) + 1, np.int32)
        symbol_ids[list(byte_decoder)] = [vocab[chr(code)] for code in byte_decoder]

        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        keys = np.append(left_ids * len(tokens) + right_ids, len(tokens) ** 2)
        ranks = np.argsort(keys).astype(np.int32)
        reach = _max_merge_length(
            np.diff(TextBatch(tokens).offsets), left_ids, right_ids, merged_ids
        )
        return cls(
            tokens,
            added,
            symbol_ids,
            keys[ranks],
            ranks,
            merged_ids.astype(np.int32),
            reach,
        )

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to `symbols`, given each symbol's word index in ascending `word_ids`.

        Returns the token ids and their word indices in the same layout.
        """
        symbols = symbols.copy()
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            candidates, active = _find_mergeable_pairs(ranks, word_ids, self.reach)
            finished.append((symbols[~active], word_ids[~active]))

            left_idx = _without_overlaps(candidates, ranks)
            symbols[left_idx] = self.merged_ids[ranks[left_idx]]
            ranks[left_idx] = -1
            active[left_idx + 1] = False
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]

            merged_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        tokens = TextBatch(self.tokens.take(valid_ids))
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = to_binary_array(tokens.data, tokens.offsets[list_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at `left_idx` and the next symbol in its word."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = (
            symbols[left_idx].astype(np.int64) * len(self.tokens) + symbols[right_idx]
        )
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_pair = (word_ids[left_idx] == word_ids[right_idx]) & (left_idx < right_idx)
        return np.where(
            is_pair & (self.pair_keys[key_idx] == keys),
            self.pair_ranks[key_idx],
            _NO_MERGE,
        )


class BpeEncoder:
    """Encode texts within a task, caching the result for each distinct whitespace-delimited chunk."""

    def __init__(self, model: BpeModel) -> None:
        self._model = model
        # Use the library's pre-tokenizer so that word splitting matches its Unicode character classes.
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        added_pattern = "|".join(
            map(re.escape, sorted(model.added, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")
        self._by_stretch = MemoizedTransform(self.encode_stretches)

    def __call__(self, texts: TextBatch) -> pa.Array:
        chunks = texts.cut_before(find_word_boundaries(texts))
        id_lists = self._by_stretch(chunks.values)
        offsets = id_lists.offsets.take(chunks.offsets).cast(pa.int32())
        return pa.ListArray.from_arrays(offsets, id_lists.values)

    def encode_stretches(self, chunks: pa.Array) -> pa.Array:
        """Encode each text chunk independently, without caching."""
        words, word_offsets, special_ids = [], [0], {}
        for chunk in chunks.view(pa.large_string()).to_pylist():
            for i, part in enumerate(self._added.split(chunk)):
                if i % 2:
                    special_ids[len(words)] = self._model.added[part]
                    words.append("\0")
                else:
                    words.extend([word for word, _ in self._split(part)])
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._model.symbol_ids[
            np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        ]
        symbols[lengths_to_offsets(lengths)[list(special_ids)]] = list(
            special_ids.values()
        )
        ids, word_ids = self._model.merge(
            symbols, np.arange(len(words)).repeat(lengths)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(word_ids, word_offsets), ids
        )


def encode_texts(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenize `text` into an `ids` column, replacing any existing column of that name.

    Null or empty text yields no ids. Special tokens in the text map to their ids; none are inserted.
    Rows are encoded independently, without a shuffle, so empty input gives empty output. Texts and
    unbroken words are never truncated; distant parts of a long word are merged in the same round.
    """
    encode = cache_per_worker(docs.sparkSession, lambda: BpeEncoder(model))
    return docs.withColumn("ids", apply_text_udf(encode, "array<int>"))


def decode_ids(rows: DataFrame, model: BpeModel) -> DataFrame:
    """Decode `ids` into a `decoded` column, keeping special tokens. Null `ids` give empty text."""

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return rows.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def encode_and_decode(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one UDF, so the ids are serialized only once."""
    encode = cache_per_worker(docs.sparkSession, lambda: BpeEncoder(model))

    def round_trip(texts: TextBatch) -> pa.Array:
        ids = encode(texts)
        return to_struct_array(ids=ids, decoded=model.decode(ids))

    return with_struct_fields(
        docs, apply_text_udf(round_trip, "ids array<int>, decoded string")
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and not config["normalizer"]
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Mask the whitespace bytes known to follow non-whitespace. No token crosses these boundaries."""
    is_space = texts.blanks()
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1, E2 or E3.
    after_two_byte = np.roll(texts.data == 0xC2, 2)
    after_three_byte = np.roll((texts.data >= 0xE1) & (texts.data <= 0xE3), 3)
    return is_space & ~(np.roll(is_space, 1) | after_two_byte | after_three_byte)


def _max_merge_length(
    lengths: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    merged_ids: np.ndarray,
) -> int:
    """Return the longest merged token's length, or `sys.maxsize` if a merge precedes its inputs."""
    ranks = np.arange(len(merged_ids))
    creation_ranks = np.full(len(lengths), -1)
    np.maximum.at(creation_ranks, merged_ids, ranks)
    is_ordered = (
        np.maximum(creation_ranks[left_ids], creation_ranks[right_ids]) < ranks
    ).all()
    return int(lengths[merged_ids].max(initial=1)) if is_ordered else sys.maxsize


def _find_mergeable_pairs(
    ranks: np.ndarray, word_ids: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of pairs ready to merge and a mask of the symbols in unfinished words.

    Words are split into segments at every multiple of `reach`. The lowest-ranked pairs in a segment
    are ready unless an adjacent segment of the same word contains a lower-ranked pair.
    """
    is_word_start = np.append(True, word_ids[1:] != word_ids[:-1])
    is_segment_start = is_word_start.copy()
    is_segment_start[::reach] = True
    starts = np.flatnonzero(is_segment_start)
    lengths = np.diff(starts, append=len(word_ids))
    is_first = is_word_start[starts]

    min_ranks = np.minimum.reduceat(ranks, starts)
    unfinished = np.minimum.reduceat(min_ranks, np.flatnonzero(is_first)) != _NO_MERGE
    non_first_idx = np.flatnonzero(~is_first)
    rank_diff = min_ranks[non_first_idx] - min_ranks[non_first_idx - 1]
    min_ranks[non_first_idx[rank_diff > 0]] = min_ranks[
        non_first_idx[rank_diff < 0] - 1
    ] = -1
    min_ranks[min_ranks == _NO_MERGE] = -1
    candidates = np.flatnonzero(ranks == min_ranks.repeat(lengths))
    return candidates, unfinished[np.cumsum(is_first) - 1].repeat(lengths)


def _without_overlaps(candidates: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting with the first.

    The whole run is deferred until its first pair is ready, since that pair may still lose a symbol.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
    )
    return candidates[
        ((candidates - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[candidates])
    ]
