"""Batched Viterbi decoding with a constant penalty for switching labels.

Sequences are split into blocks, which are processed in parallel from a guessed initial state. A
block's state soon becomes independent of that guess, so one rerun from the previous block's output
usually converges (Maleki, Musuvathi and Mytkowicz 2014, "Parallelizing dynamic programming through
rank convergence"). Scores are integers, and the result matches a sequential left-to-right pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cofilter.llm.texts import lengths_to_offsets, concat_ranges

BLOCK_STEPS = 64


class LabelRuns(NamedTuple):
    """Run-length encoded labels. Run `i` covers the steps `offsets[i]:offsets[i+1]`."""

    labels: np.ndarray
    offsets: np.ndarray


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> LabelRuns:
    """Find the labels that maximize the sum of `scores[label, step]` minus `penalty` per switch.

    Sequence `i` covers the steps `offsets[i]:offsets[i+1]`. Ties are broken by extending a run as
    far back as possible, then by choosing the lowest label.
    """
    score_gaps = _compute_score_gaps(scores, offsets, penalty)
    non_empty = np.diff(offsets) > 0
    first_steps = offsets[:-1][non_empty]
    last_steps = offsets[1:][non_empty] - 1
    is_run_start = np.roll(score_gaps > penalty, 1, axis=1)
    is_run_start[:, first_steps] = True
    run_starts = np.maximum.accumulate(
        is_run_start * np.arange(offsets[-1], dtype=np.int32), axis=1
    )

    runs = [(first_steps[:0], first_steps[:0])]
    while len(last_steps):
        labels = score_gaps[:, last_steps].argmin(axis=0)
        starts = run_starts[labels, last_steps]
        runs.append((labels, starts))
        first_steps, last_steps = (
            first_steps[starts > first_steps],
            starts[starts > first_steps] - 1,
        )
    labels, starts = map(np.concatenate, zip(*runs))
    order = np.argsort(starts)
    return LabelRuns(labels[order], np.append(starts[order], offsets[-1]))


def _compute_score_gaps(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, per step, the score gap between the best path and the best ending in each label."""
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(-(-lengths // BLOCK_STEPS))
    n_labels = len(scores)
    n_blocks = block_offsets[-1]
    positions = concat_ranges(block_offsets[:-1] * BLOCK_STEPS, lengths)
    flat_indices = positions % BLOCK_STEPS * n_blocks + positions // BLOCK_STEPS
    blocks = np.zeros((n_labels, BLOCK_STEPS, n_blocks), np.int32)
    for label_blocks, label_scores in zip(blocks, scores):
        label_blocks.put(flat_indices, label_scores)

    score_gaps = np.empty_like(blocks)
    entry_gaps = np.zeros((n_labels, n_blocks), np.int32)
    successors = np.setdiff1d(np.arange(n_blocks), block_offsets)
    stale, n_sweeps = np.arange(n_blocks), 0
    while len(stale):
        score_gaps[:, :, stale] = _forward_pass(
            entry_gaps[:, stale], blocks.take(stale, axis=2), penalty
        )
        exit_gaps = np.minimum(score_gaps[:, -1, successors - 1], penalty)
        stale = successors[(exit_gaps != entry_gaps[:, successors]).any(axis=0)]
        n_sweeps = n_sweeps + 1
        if n_sweeps > 1:
            # These blocks still depend on their initial state, so run consecutive ones in order.
            stale = stale[np.diff(stale, prepend=-1) > 1]
        entry_gaps[:, stale] = np.minimum(score_gaps[:, -1, stale - 1], penalty)
    return score_gaps.reshape(n_labels, -1).take(flat_indices, axis=1)


def _forward_pass(
    score_gaps: np.ndarray, blocks: np.ndarray, penalty: int
) -> np.ndarray:
    for step in range(blocks.shape[1]):
        path_scores = blocks[:, step] - np.minimum(score_gaps, penalty)
        score_gaps = blocks[:, step] = path_scores.max(axis=0) - path_scores
    return blocks
