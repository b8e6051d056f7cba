"""Encode documents as token ids while minimising calls to the tokenizers library."""

from __future__ import annotations

import os
import weakref
from array import array
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cofilter.llm.texts import MemoizedTransform, TextParts, TextBatch

_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64

# The worker also holds the tokenizer in memory, so the cache gets a fraction of its usual size.
_CACHE_COST = 6


class DocumentEncoder:
    """A tokenizer wrapper that caches ids per distinct word if the tokenizer drops whitespace."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._ends_word = self._word_ends()
        # A reference cycle would keep the tokenizer and cache alive during the worker's next job.
        encode_words = (
            type(self)._ids_by_word_ends if self._ends_word.any() else type(self)._ids
        )
        cached_encoder = MemoizedTransform(
            partial(encode_words, weakref.proxy(self)), _CACHE_COST
        )
        self._by_word = cached_encoder if self._works_by_word() else None

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `end_id` after each text, and the text offsets."""
        if self._by_word:
            words = _split_words_and_punctuation(texts)
            id_lists = self._by_word(words.values)
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = self._ids(texts.values)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self._end_id)
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _ids(self, values: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        for start in range(0, len(values), _TEXTS_PER_CALL):
            strings = values[start : start + _TEXTS_PER_CALL].view(pa.large_string())
            strings = strings.to_numpy(zero_copy_only=False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, np.frombuffer(ids, np.uint32))

    def _ids_by_word_ends(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as joined text, at half the cost, and split the ids at word ends.

        Every word has at least one end-of-word token, so if the counts match, each has exactly one.
        """
        is_alpha = pc.utf8_is_alpha(words.view(pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        chunk_offsets = np.append(
            np.arange(0, is_alpha.sum(), _WORDS_PER_TEXT), is_alpha.sum()
        )
        chunks = pa.LargeListArray.from_arrays(chunk_offsets, words.filter(is_alpha))
        ids = self._ids(pc.binary_join(chunks, pa.scalar(b" ", words.type))).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(ends) != is_alpha.sum():
            return self._ids(words)
        alpha_id_lists = pa.LargeListArray.from_arrays(np.append(0, ends), ids)
        id_lists = pa.concat_arrays(
            [alpha_id_lists, self._ids(words.filter(~is_alpha))]
        )
        return id_lists.take(
            np.where(is_alpha, np.cumsum(is_alpha), len(ends) + np.cumsum(~is_alpha))
            - 1
        )

    def _word_ends(self) -> np.ndarray:
        """Return a mask of end-of-word ids; all false unless every byte has an end-of-word form."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
            is_word_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return is_word_end

    def _works_by_word(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            c.isspace() or c in ".," for t in added_tokens for c in t.content
        ):
            return False
        probe = " a b  1\t2\n.\v,\fc\rd e. f, "
        words = _split_words_and_punctuation(
            TextBatch(pa.array([probe]))
        ).values.to_pylist()
        pre_tokens = [
            piece.encode() for piece, _ in pre_tokenizer.pre_tokenize_str(probe)
        ]
        text_ids, *word_ids = self._ids(
            pa.array([probe, *words], pa.large_binary())
        ).to_pylist()
        return pre_tokens == words and text_ids == list(chain.from_iterable(word_ids))


def _split_words_and_punctuation(texts: TextBatch) -> TextParts:
    """Split into words, separating any comma or period between an ASCII letter and whitespace."""
    is_whitespace = texts.blanks()
    lowercased = texts.data | 0x20
    after_letter = np.roll((lowercased >= ord("a")) & (lowercased <= ord("z")), 1)
    is_punctuation = (texts.data == ord(".")) | (texts.data == ord(","))
    return texts.runs(
        (~is_whitespace).view(np.uint8)
        + (is_punctuation & after_letter & np.roll(is_whitespace, -1))
    )
