"""Token counting for unigram tokenizers, without materialising the tokens.

A unigram tokenizer picks the segmentation with the highest sum of piece scores (Kudo 2018). An
Aho-Corasick automaton finds the pieces that end at each character, and the Viterbi recursion
tracks only the best score and its token count, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cofilter.llm.texts import (
    MemoizedTransform,
    TextBatch,
    cache_per_worker,
    apply_text_udf,
    segment_sums,
)

# The symbol that represents a space in SentencePiece vocabularies.
SPACE_MARKER = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Multiples of this step sum exactly, so ties do not depend on their position in the text.
_SCORE_STEP = 2.0**-20


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece `scores` for a tokenizer that prepends a space and applies no normalisation.

    With `byte_fallback`, an unknown character counts as one token per byte. Without it, a run of
    unknown characters counts as one token.
    """

    scores: dict[str, float]
    byte_fallback: bool

    def __post_init__(self) -> None:
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.scores):
            raise ValueError("no piece may reach from one word into the next")
        if SPACE_MARKER not in self.scores:
            raise ValueError("a single space must be a piece")

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the non-special pieces of a SentencePiece model and their scores.

        Token counts are exact for a unigram model. A BPE model scores its pieces by merge order,
        which follows their frequency. Those ranks are converted to log-probabilities using Zipf's
        law, so the resulting counts approximate the model's.
        """
        model = SentencePieceProcessor(model_file=str(path))
        probe = " ﬁ  A\n"
        if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(f"{path} normalises its input, or adds no leading space")
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        if all(score.is_integer() for score in scores.values()):
            scores = _zipf_scores(sorted(scores, key=scores.get, reverse=True))
        return cls(scores, any(map(model.is_byte, ids)))


def _zipf_scores(ranked_pieces: list[str]) -> dict[str, float]:
    harmonic = math.fsum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
    log_probs = {
        piece: -math.log(harmonic * rank)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }
    return {
        piece: round(log_prob / _SCORE_STEP) * _SCORE_STEP
        for piece, log_prob in log_probs.items()
    }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the token count of `text`. Null or empty text counts as 0.

    Each row is counted independently, without truncation or a shuffle, in time linear in its
    length. Empty input gives empty output. Scores are summed in double precision, and ties go to
    the segmentation with the longer last piece, as in the Unigram model of the tokenizers library.
    """
    counter = cache_per_worker(docs.sparkSession, lambda: TokenCounter(vocabulary))
    return docs.withColumn("n_tokens", apply_text_udf(counter, "long"))


class TokenCounter:
    """Count tokens word by word, which is exact because no piece crosses a word boundary."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece.replace(SPACE_MARKER, " "), (len(piece), score))
        self._pieces.make_automaton()
        self._by_word = MemoizedTransform(self._count_words)

    def __call__(self, texts: TextBatch) -> pa.Array:
        unescaped = pc.replace_substring(texts.values, SPACE_MARKER, " ")
        prefixed = TextBatch(pc.binary_replace_slice(unescaped, 0, 0, " "))
        is_space = prefixed.data == ord(" ")
        words = prefixed.cut_before(is_space & ~np.roll(is_space, 1))
        counts = segment_sums(self._by_word(words.values).to_numpy(), words.offsets)
        return pa.array(np.where(np.diff(texts.offsets) > 0, counts, 0))

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count, words.view(pa.large_string()).to_pylist()), pa.int64()
        )

    def _count(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so `>` breaks ties by longest piece.
        matches = self._pieces.iter(word)
        sentinel = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, sentinel)
        scores, counts, last_unknown = [0.0], [0], -2
        for position, character in enumerate(word):
            best_score = -math.inf
            best_count = 0
            min_length = 0
            while match_end == position:
                if (total := scores[-length] + score) > best_score:
                    best_score = total
                    best_count = counts[-length] + 1
                min_length = length
                match_end, (length, score) = next(matches, sentinel)
            if (
                min_length != 1
                and (total := scores[-1] + self._unknown_score) > best_score
            ):
                starts_run = last_unknown != position - 1
                added_tokens = (
                    len(character.encode()) if self._byte_fallback else int(starts_run)
                )
                best_score = total
                best_count = counts[-1] + added_tokens
                last_unknown = position
            scores.append(best_score)
            counts.append(best_count)
        return counts[-1]
