"""Paired encoding of texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

B prepends a space to every text, so A's input gets the same prefix. Both treat special-token
strings as ordinary text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cofilter.llm.bpe import BpeEncoder, BpeModel, find_word_boundaries
from cofilter.llm.text_stats import byte_lookup_table
from cofilter.llm.texts import (
    MemoizedTransform,
    TextBatch,
    to_binary_array,
    lengths_to_offsets,
    segment_sums,
    to_struct_array,
)
from cofilter.llm.token_counts import SPACE_MARKER

_WORDS_PER_CALL = 1024
_PUNCTUATION = ".,!?;:"

# Appending these bytes to a serialised model disables `normalizer_spec.add_dummy_prefix`.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class TokenizerPair:
    """The BPE model of tokenizer A and the serialised SentencePiece model of tokenizer B."""

    byte_level: BpeModel
    sentence_pieces: bytes

    @classmethod
    def from_files(
        cls, bpe_path: Path | str, sentencepiece_path: Path | str
    ) -> TokenizerPair:
        """Load both tokenizer files on the driver."""
        model = SentencePieceProcessor(model_file=str(sentencepiece_path))
        if model.normalize(" a ") != "  a ".replace(" ", SPACE_MARKER):
            raise ValueError(
                f"{sentencepiece_path} drops spaces, or adds no leading one"
            )
        bpe_model = replace(BpeModel.from_file(bpe_path), added={})
        return cls(bpe_model, model.serialized_model_proto())


class Tokens(NamedTuple):
    """Text `i` has tokens `offsets[i]:offsets[i+1]`; `ends` are batch-wide byte end offsets."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Vocabulary:
    """The bytes of each token id, and a function that encodes words as lists of ids."""

    def __init__(
        self, tokens: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> None:
        self.tokens, self._encode = tokens, encode
        self._lengths = pc.binary_length(tokens).to_numpy()
        self._id_type = np.min_scalar_type(len(tokens))

    def __len__(self) -> int:
        return len(self.tokens)

    def pack(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids, or null if they do not decode back to the word."""
        id_lists = self._encode(words)
        ids = id_lists.values.to_numpy().astype(self._id_type)
        offsets = id_lists.offsets.to_numpy()
        decoded = TextBatch(self.tokens.take(ids))
        is_lossless = pc.equal(
            to_binary_array(decoded.data, decoded.offsets[offsets]), words
        )
        return pc.if_else(is_lossless, to_binary_array(ids, offsets), None).cast(
            pa.binary()
        )

    def unpack(self, packed: pa.Array, word_offsets: np.ndarray) -> Tokens:
        """Unpack per-word token ids and group them into the texts that start at `word_offsets`."""
        batch = TextBatch(packed)
        ids = batch.data.view(self._id_type).astype(np.int32)
        offsets = batch.offsets[word_offsets] // self._id_type.itemsize
        return Tokens(ids, np.cumsum(self._lengths[ids]), offsets)


class PairEncoder:
    """Encode texts with both tokenizers, caching per word unless any token spans multiple words."""

    def __init__(self, pair: TokenizerPair) -> None:
        self.a = Vocabulary(
            pair.byte_level.tokens, BpeEncoder(pair.byte_level).encode_stretches
        )
        self.b = _load_sentencepiece_vocabulary(pair.sentence_pieces)
        self._packed = MemoizedTransform(
            lambda words: to_struct_array(a=self.a.pack(words), b=self.b.pack(words))
        )
        tokens = pa.concat_arrays([self.a.tokens, self.b.tokens])
        spans_words = pc.match_substring_regex(
            tokens, rf"[!-~][ \n]|[A-Za-z][{_PUNCTUATION}]"
        )
        self._works_by_word = not spans_words.true_count

    def __call__(self, texts: TextBatch) -> tuple[Tokens, Tokens]:
        """Return A's and B's tokens. Both are empty for a text that either fails to round-trip."""
        prefixed = TextBatch(pc.binary_replace_slice(texts.values, 0, 0, " "))
        words = prefixed.cut_before(_word_ends(prefixed) & self._works_by_word)
        packed_a, packed_b = self._packed(words.values).flatten()
        is_lossy = pc.or_(packed_a.is_null(), packed_b.is_null()).to_numpy(
            zero_copy_only=False
        )
        is_valid = (segment_sums(is_lossy, words.offsets) == 0) & (
            np.diff(texts.offsets) > 0
        )
        word_mask = pa.array(np.repeat(is_valid, words.counts))
        offsets = lengths_to_offsets(words.counts * is_valid)
        return (
            self.a.unpack(packed_a.filter(word_mask), offsets),
            self.b.unpack(packed_b.filter(word_mask), offsets),
        )


def _word_ends(texts: TextBatch) -> np.ndarray:
    """Return a mask of word-ending spaces and line feeds, and punctuation after an ASCII letter."""
    prev_lower = np.roll(texts.data, 1) | 0x20
    is_trailing_punct = (
        byte_lookup_table(_PUNCTUATION.encode())[texts.data]
        & (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
    )
    return is_trailing_punct | find_word_boundaries(texts) & (
        (texts.data == ord(" ")) | (texts.data == ord("\n"))
    )


def _load_sentencepiece_vocabulary(model_proto: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=model_proto + _NO_LEADING_SPACE)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARKER, " ").encode()

    def encode(words: pa.Array) -> pa.Array:
        strings = words.view(pa.large_string())
        ids = array("i")
        counts = array("i")
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            id_lists = model.encode(batch.tolist(), num_threads=1)
            ids.extend(chain.from_iterable(id_lists))
            counts.extend(map(len, id_lists))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(counts)), np.array(ids)
        )

    return Vocabulary(
        pa.array(map(decode_token, range(len(model))), pa.large_binary()), encode
    )
