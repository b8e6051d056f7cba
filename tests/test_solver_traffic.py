"""Tests how the factor solver's shuffle volume scales with block count. Ratings are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cofilter.functions import block_grid
from cofilter.functions.block_grid import Grid, relay_messages, pack_block_state, unpack
from cofilter.functions.ratings import BUSINESS
from cofilter.models import least_squares
from cofilter.models.factors import fit_factors
from cofilter.models.least_squares import LeastSquares
from cofilter.models.rating_model import BIASED_FACTORS
from cofilter.runtime.scratch import materialize
from tests.support import make_ratings_df
from tests.test_models import (
    assert_same_vectors,
    solve_reference_vectors,
    collect_vectors,
)

SETTINGS = replace(BIASED_FACTORS, passes=1)


@pytest.fixture(autouse=True)
def square_grids(monkeypatch):
    monkeypatch.setattr(block_grid, "MIN_COLUMNS", 1)


def group_messages_by_block(tables, rng):
    messages = pa.concat_tables(tables)
    messages = messages.take(rng.permutation(len(messages)))
    return {
        n: messages.filter(pc.field("block") == n)
        for n in messages["block"].unique().to_pylist()
    }


@pytest.mark.parametrize("n_blocks", [3, 7, 16, 103])
def test_routing_follows_arrival_order_with_bounded_fan_out(n_blocks):
    grid = Grid.of(n_blocks)
    rng = np.random.default_rng(1)
    blocks = np.arange(n_blocks)
    receivers = np.repeat(blocks, 2)
    records = [
        np.column_stack([0 * receivers + n, range(2 * n_blocks)]) * 1.0 for n in blocks
    ]
    sent = [grid.post(n, receivers, records[n]) for n in blocks]
    relayed = [
        relay_messages(messages, summing=False)
        for messages in group_messages_by_block(sent, rng).values()
    ]
    assert max(map(len, sent + relayed)) < n_blocks**0.5 + 1
    received = group_messages_by_block(relayed, rng)
    for block in blocks:
        expected = [
            records[n][receivers == block]
            for n in np.argsort(grid.arrival_order(blocks))
        ]
        assert np.array_equal(unpack(received[block]), np.ravel(expected))


def test_relays_aggregate_partial_sums_and_preserve_block_state():
    grid = Grid.of(9)
    rng = np.random.default_rng(1)
    receivers = np.array([4, 4, 0])
    sent = [
        grid.post(n, receivers, np.array([[0.0, n], [1, 1], [2, -1]])) for n in range(9)
    ]
    received = group_messages_by_block(
        [*sent, pack_block_state(4, np.ones(2)), pack_block_state(8, np.zeros(1))], rng
    )
    received = group_messages_by_block(
        [relay_messages(messages, summing=True) for messages in received.values()], rng
    )
    assert unpack(received[4]).tolist() == [0, 9, 1, 3, 0, 12, 1, 3, 0, 15, 1, 3]
    assert [unpack(received[n], "held").tolist() for n in (0, 4, 8)] == [
        [],
        [1, 1],
        [0],
    ]


def test_shuffle_growth_is_bounded_when_block_count_quadruples(spark, monkeypatch):
    original_relayed = LeastSquares._relayed
    shuffles = {}

    def spy_relayed(solver, sent_df, summing=False):
        sent_df = materialize(sent_df)
        relayed_df = materialize(original_relayed(solver, sent_df, summing))
        shuffles[summing] = sent_df.toArrow(), relayed_df.toArrow()
        return relayed_df

    def measure_shuffle(n_blocks):
        ids = (
            np.random.default_rng(1)
            .integers(40 * n_blocks, size=(300 * n_blocks, 2))
            .tolist()
        )
        rows = [(f"u{u}", f"b{b}" if b % 3 else "hot", 1.0 + u * b % 5) for u, b in ids]
        ratings_df = make_ratings_df(spark, rows)
        model = fit_factors(ratings_df, SETTINGS)
        with monkeypatch.context() as patch:
            patch.setattr(least_squares, "MAX_BLOCK_RATINGS", 300)
            patch.setattr(LeastSquares, "_relayed", spy_relayed)
            vectors_df = LeastSquares(ratings_df).solve(model, BUSINESS)
        assert_same_vectors(
            collect_vectors(vectors_df),
            solve_reference_vectors(model, ratings_df, "business", "user"),
        )
        partial_sums = shuffles[True][1].filter(
            pc.binary_length(pc.field("records")) > 0
        )
        assert (
            len(partial_sums["block"].unique()) == 1
            and len(partial_sums) == n_blocks**0.5
        )
        return sum(map(len, shuffles[False])), sum(
            unpack(hop).nbytes for hop in shuffles[True]
        )

    (base_messages, base_bytes), (scaled_messages, scaled_bytes) = measure_shuffle(
        4
    ), measure_shuffle(16)
    assert scaled_messages <= 8 * base_messages and scaled_bytes <= 4 * base_bytes
