"""Two-hop routing of records between blocks, which limits the shuffle fan-out of each task.

Blocks are arranged on a grid in row-major order. A record first moves along its sender's column to
its receiver's row, where a *relay* block regroups it, and then along that row. With `n` blocks,
each task has about `sqrt(n)` receivers, and a shuffle has `n * sqrt(n)` large messages instead of
`n * n` tiny ones. A relay can also pre-aggregate records by key, which gives a tree aggregation.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum width of a multi-row grid. A second hop is not worth its cost for fewer receivers.
MIN_COLUMNS = 512

# Message schema. `block` is the next hop and `records` holds packed rows of doubles. `receivers`
# holds their final destinations and is only set on the way to a relay. `held` is block-local
# state, which goes through the same shuffles but is always addressed to its own block.
MAIL = "block int, sender int, receivers binary, records binary, held binary"


class Grid(NamedTuple):
    """The dimensions of the block grid. With a single row, messages need no relay."""

    n_rows: int
    n_columns: int

    @classmethod
    def of(cls, n_blocks: int) -> "Grid":
        """Return the most nearly square grid that fits the blocks, subject to `MIN_COLUMNS`."""
        n_columns = min(n_blocks, max(MIN_COLUMNS, math.ceil(math.sqrt(n_blocks))))
        return cls(math.ceil(n_blocks / n_columns), n_columns)

    def arrival_order(self, senders: np.ndarray) -> np.ndarray:
        """Return sort keys that put senders in the order in which `unpack` returns their data."""
        return senders % self.n_columns * self.n_rows + senders // self.n_columns

    def post(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Build the first-hop messages that route each record to its receiver."""
        if self.n_rows == 1:
            return _build_messages(sender, receivers, records)
        relays = receivers - receivers % self.n_columns + sender % self.n_columns
        return _build_messages(sender, relays, records, receivers.astype(np.int32))


def pack_block_state(block: int, values: np.ndarray) -> pa.Table:
    """Build a self-addressed message that carries `values` to the block's next task."""
    message = _build_messages(block, np.array([block]), np.empty((1, 0)))
    return message.drop_columns("held").append_column("held", [[values.tobytes()]])


def unpack(
    messages: pa.Table, column: str = "records", kind: type = np.float64
) -> np.ndarray:
    """Decode a binary column into one array, sorted by sender to be shuffle-order independent."""
    order = np.argsort(messages["sender"].to_numpy())
    return np.frombuffer(
        bytearray().join(messages[column][i].as_buffer() for i in order), kind
    )


def relay_messages(messages: pa.Table, summing: bool) -> pa.Table:
    """Forward records to their receivers. If `summing`, first sum them by key (column 0)."""
    state = messages.filter([len(value.as_buffer()) > 0 for value in messages["held"]])
    receivers = unpack(messages, "receivers", np.int32)
    if not len(receivers):
        return state
    records = unpack(messages).reshape(len(receivers), -1)
    if summing:
        first_indices, records = sum_by_key(records)
        receivers = receivers[first_indices]
    forwarded = _build_messages(messages["block"][0].as_py(), receivers, records)
    return pa.concat_tables([state.cast(forwarded.schema), forwarded])


def sum_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum records by column 0. Return each key's first row index and totals, in key order."""
    keys, first_indices, inverse = np.unique(
        records[:, 0], return_index=True, return_inverse=True
    )
    totals = np.zeros((len(keys), records.shape[1]))
    np.add.at(totals, inverse, records)
    totals[:, 0] = keys
    return first_indices, totals


def _build_messages(
    sender: int,
    next_hops: np.ndarray,
    records: np.ndarray,
    receivers: np.ndarray | None = None,
) -> pa.Table:
    order = np.argsort(next_hops, kind="stable")
    blocks, starts = np.unique(next_hops[order], return_index=True)
    groups = np.split(order, starts)[1:]

    def serialize(values: np.ndarray | None) -> pa.Array:
        payloads = (
            b"" if values is None else values[group].tobytes() for group in groups
        )
        return pa.array(payloads, pa.binary())

    return pa.table(
        {
            "block": blocks.astype(np.int32),
            "sender": np.full(len(blocks), sender, np.int32),
            "receivers": serialize(receivers),
            "records": serialize(records),
            "held": serialize(None),
        }
    )
