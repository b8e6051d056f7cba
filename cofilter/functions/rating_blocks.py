"""One half-iteration of alternating least squares (ALS) on a task's bounded block of ratings.

Every id has a *home* block, which sends its vector to the blocks of the other side that need it.
Sender and receiver both know which vectors those are and sort them by id, so messages omit the ids.

A *hot* id has its ratings sharded across several blocks. Each block computes partial sums of the
id's normal equations, the grid's relays aggregate them, and the home block solves the system once.
The resulting vector is then routed like any other.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cofilter.functions.block_grid import Grid, sum_by_key, pack_block_state, unpack
from cofilter.functions.linalg import to_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS_PER_PRODUCT = 16_384


class Layout(NamedTuple):
    """The ratings and routing table of a block, grouped by the id on the side being solved.

    Attributes:
        counts: each id's number of ratings in this block.
        hot: each id's index among the hot ids, or -1.
        homes: each id's home block.
        stars: the rating values.
        partners: for each rating, the row index of its other-side id in the incoming vectors.
        sent: the indices of the ids whose vectors are sent, sorted by `receivers`.
        receivers: the destination block on the other side for each entry of `sent`.
    """

    counts: np.ndarray
    hot: np.ndarray
    homes: np.ndarray
    stars: np.ndarray
    partners: np.ndarray
    sent: np.ndarray
    receivers: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> "Layout":
        """Deserialize a block's layout row. The table is empty for a block without ratings."""
        buffers = (
            table[name][0].as_buffer() if len(table) else b"" for name in cls._fields
        )
        return cls(*map(np.frombuffer, buffers, map(_field_dtype, cls._fields)))


LAYOUT = "block int, ids array<string>, " + ", ".join(
    f"{name} binary" for name in Layout._fields
)
SOLUTION = "id string, n_ratings long, solution array<double>"


def build_block_layout(rows: pa.Table, grid: Grid) -> pa.Table:
    """Serialize a block's ratings, given the `id`, `block` and `home` of both sides of each.

    Rows with null `stars` are routing-only: they tell the home block of a `hot` id which block
    needs its vector.
    """
    id_idx = _ranks(rows["id"])
    homes = rows["home"].to_numpy()
    _, first_rows = np.unique(id_idx, return_index=True)
    routes = rows["partner_block"].to_numpy().astype(np.int64) << 32 | id_idx
    outgoing_routes = np.unique(routes[homes == rows["block"].to_numpy()])

    is_rating = rows["stars"].is_valid().to_numpy()
    ratings = rows.filter(is_rating)
    id_idx = id_idx[is_rating]
    stars = ratings["stars"].to_numpy()
    partner_idx = _ranks(ratings["partner_id"])
    sender_keys = grid.arrival_order(
        ratings["partner_home"].to_numpy().astype(np.int64)
    )
    _, partners = np.unique(sender_keys << 32 | partner_idx, return_inverse=True)
    order = np.lexsort((stars, partner_idx, id_idx))
    layout = Layout(
        counts=np.bincount(id_idx, minlength=len(first_rows)),
        hot=rows["hot"].to_numpy()[first_rows],
        homes=homes[first_rows],
        stars=stars[order],
        partners=partners[order],
        sent=outgoing_routes & 2**32 - 1,
        receivers=outgoing_routes >> 32,
    )
    ids = pa.ListArray.from_arrays(
        [0, len(first_rows)], rows["id"].take(first_rows).combine_chunks()
    )
    packed = {
        name: [a.astype(_field_dtype(name)).tobytes()]
        for name, a in layout._asdict().items()
    }
    return pa.table({"block": rows["block"][:1], "ids": ids, **packed})


class BlockSolver(NamedTuple):
    """Per-block ALS tasks for one side. A vector holds the bias, if any, followed by the factors.

    If `has_hot` is set, the other side's vectors go to `share`, whose output goes to `answer` or
    `report`. Otherwise they go to those two directly. `share` emits partial sums: records of a hot
    id's index, its rating count, and the upper triangle of its normal equations.
    """

    grid: Grid
    has_hot: bool
    width: int
    use_biases: bool
    mean: float
    regularization: float

    def announce(self, block: int, layout_row: pa.Table, initial: pa.Table) -> pa.Table:
        """Send the initial `vector` of each `id`, using zeros for ids missing from `initial`."""
        layout = Layout.read(layout_row)
        vectors = (
            initial["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.width)
        )
        idx = pc.index_in(pc.list_flatten(layout_row["ids"]), initial["id"]).fill_null(
            len(initial)
        )
        vectors = np.vstack([vectors, np.zeros(self.width)])[idx.to_numpy()]
        return self.grid.post(block, layout.receivers, vectors[layout.sent])

    def share(self, block: int, layout_row: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve non-hot ids and keep them as block state; send the partial sums of hot ids."""
        layout = Layout.read(layout_row)
        vectors, partial_sums = self._solve(layout, messages)
        outgoing = self.grid.post(block, layout.homes[_is_shard(layout)], partial_sums)
        return pa.concat_tables([pack_block_state(block, vectors), outgoing])

    def answer(self, block: int, layout_row: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the block's updated vectors to the other side."""
        layout = Layout.read(layout_row)
        vectors, _ = self._solutions(layout, messages)
        return self.grid.post(block, layout.receivers, vectors[layout.sent])

    def report(self, block: int, layout_row: pa.Table, messages: pa.Table) -> pa.Table:
        """Return the updated vectors of the ids whose home is this block."""
        layout = Layout.read(layout_row)
        vectors, counts = self._solutions(layout, messages)
        ids = pc.list_flatten(layout_row["ids"])
        solutions = pa.table(
            {"id": ids, "n_ratings": counts, "solution": to_lists(vectors)}
        )
        return solutions.filter(layout.homes == block)

    def _solutions(
        self, layout: Layout, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector and total rating count of each id whose home is this block."""
        counts = layout.counts.astype(np.int64)
        if not self.has_hot:
            return self._solve(layout, messages)[0], counts
        rows, columns = self._triangle()
        _, totals = sum_by_key(unpack(messages).reshape(-1, 2 + len(rows)))
        gram = np.zeros((len(totals), self.width + 1, self.width + 1))
        gram[:, rows, columns] = gram[:, columns, rows] = totals[:, 2:]
        penalty = self.regularization * totals[:, 1, None, None] * np.eye(self.width)

        vectors = unpack(messages, "held").reshape(-1, self.width)
        _, hot_idx, _ = np.intersect1d(layout.hot, totals[:, 0], return_indices=True)
        vectors[hot_idx] = np.linalg.solve(
            gram[:, :-1, :-1] + penalty, gram[:, :-1, -1:]
        )[..., 0]
        counts[hot_idx] = totals[:, 1]
        return vectors, counts

    def _solve(
        self, layout: Layout, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors of the block's non-hot ids and the partial sums of its hot ids."""
        features = unpack(messages).reshape(-1, self.width)
        targets = layout.stars - self.mean
        if self.use_biases:
            targets -= features[layout.partners, 0]
            features[:, 0] = 1

        starts = np.cumsum(layout.counts) - layout.counts
        vectors = np.zeros((len(starts), self.width))
        counts = np.where(layout.hot < 0, layout.counts, 0)
        for count in np.unique(counts[counts > 0]):
            id_idx = np.flatnonzero(counts == count)
            step = max(1, RATINGS_PER_PRODUCT // count)
            for batch in np.split(id_idx, range(step, len(id_idx), step)):
                rows = starts[batch, None] + np.arange(count)
                vectors[batch] = self._ridge(
                    features[layout.partners[rows]], targets[rows, None]
                )

        shards = np.flatnonzero(_is_shard(layout))
        triangle = self._triangle()
        equations = np.empty((len(shards), len(triangle[0])))
        for partial_sum, start, count in zip(
            equations, starts[shards], layout.counts[shards]
        ):
            rating_slice = slice(start, start + count)
            rows = np.column_stack(
                [features[layout.partners[rating_slice]], targets[rating_slice]]
            )
            partial_sum[:] = (rows.T @ rows)[triangle]
        return vectors, np.column_stack(
            [layout.hot[shards], layout.counts[shards], equations]
        )

    def _ridge(self, features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Solve a batch of equal-sized ridge regressions, in the dual form if that is smaller."""
        count = features.shape[1]
        transposed = features.transpose(0, 2, 1)
        penalty = self.regularization * count * np.eye(min(count, self.width))
        if count < self.width:
            return (
                transposed @ np.linalg.solve(features @ transposed + penalty, targets)
            )[..., 0]
        return np.linalg.solve(transposed @ features + penalty, transposed @ targets)[
            ..., 0
        ]

    def _triangle(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(self.width, m=self.width + 1)


def _is_shard(layout: Layout) -> np.ndarray:
    return (layout.hot >= 0) & (layout.counts > 0)


def _ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each id in bytewise order."""
    encoded = ids.combine_chunks().dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
        - 1
    )


def _field_dtype(field: str) -> type:
    return np.float64 if field == "stars" else np.int32
