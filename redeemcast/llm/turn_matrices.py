"""Prefix trie construction for one shard of conversations, using sorted matrices of turn ids.

After sorting, the conversations under each node are consecutive rows. A row starts a new node at
every column from the first one where it differs from the previous row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128

TURN_BYTES = 16
_PADDING = 0
_NARROWEST, _WIDEST = 8, 1024


def trie_nodes(shard: pa.Table) -> pa.Table:
    """Build the trie nodes for the paths in `shard`, each a band of one conversation's turns.

    A `path` begins with a prefix digest of the `start` turns before the band, followed by one
    digest per turn. `tokens` holds the size of each entry, and `later` holds what deeper bands
    contribute to the path's nodes.

    Only nodes on the first and last paths can have members in other shards, so only they get a
    `prefix` key for matching across shards. A path's leading digest becomes a node with no parent.
    """
    shard = shard.sort_by("conv_id")
    order, lcp_lengths = _sort_paths(shard)
    shard = shard.take(order).flatten()
    lengths = _path_lengths(shard)

    def repeat_per_cell(name: str) -> np.ndarray:
        return np.repeat(shard[name].to_numpy(), lengths)

    # A cell is one conversation at one depth. Cells are in row-major order, prefix digest first.
    row = np.repeat(np.arange(len(shard)), lengths)
    row_offsets = lengths.cumsum() - lengths
    column = np.arange(len(row)) - row_offsets[row]
    depth = repeat_per_cell("start") + column
    conv_ids = repeat_per_cell("conv_id")
    is_start = column >= lcp_lengths[row]
    is_last = column == lengths[row] - 1
    is_end = is_last & repeat_per_cell("has_end")
    # A cell's savings are the tokens its row shares with the previous row from that cell onward.
    tokens = pc.list_flatten(shard["tokens"]).to_numpy()
    cum_tokens = tokens.cumsum()
    saved_tokens = np.where(
        is_start,
        0,
        cum_tokens[(row_offsets + lcp_lengths - 1)[row]] - cum_tokens + tokens,
    )
    ends_in_leaf = np.append(lcp_lengths[1:], 0) < lengths

    by_depth = np.argsort(depth, kind="stable")
    node_starts = np.flatnonzero(is_start[by_depth])
    first_cells = by_depth[node_starts]
    cell_to_node = np.empty(len(row), np.int64)
    cell_to_node[by_depth] = is_start[by_depth].cumsum() - 1

    def sum_by_node(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[by_depth], node_starts, dtype=np.int64)

    min_conv_ids = np.minimum.reduceat(conv_ids[by_depth], node_starts)
    n_ends = sum_by_node(is_end)
    terminal_conv_ids = conv_ids[by_depth[is_end[by_depth]]]
    prefixes = np.full(len(node_starts), None)
    for boundary_row in (0, len(shard) - 1):
        prefixes[cell_to_node[row == boundary_row]] = _prefix_digests(
            shard["path"][boundary_row].as_py()
        )
    is_root = column[first_cells] == 0
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depth[first_cells],
            "parent_conv_id": pa.array(
                min_conv_ids[cell_to_node[first_cells - 1]], mask=is_root
            ),
            "tokens": tokens[first_cells],
            "n_convs": np.diff(node_starts, append=len(row)),
            "n_ends": n_ends,
            "n_children": sum_by_node(~is_last & (column + 1 >= lcp_lengths[row])),
            "n_leaves": sum_by_node(
                ends_in_leaf[row] + repeat_per_cell("later.leaves")
            ),
            "saved_tokens": sum_by_node(saved_tokens + repeat_per_cell("later.saved")),
            "later_children": sum_by_node(is_last * repeat_per_cell("later.children")),
            "members": pa.ListArray.from_arrays(
                np.append(0, n_ends.cumsum()), terminal_conv_ids
            ),
            "prefix": pa.array(prefixes, pa.string()),
            "shard": pa.repeat(shard["shard"][0], len(node_starts)),
        }
    )


def _sort_paths(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the paths' sort order and longest common prefix (LCP) lengths with the previous path.

    Deeper columns are sorted in additional matrices containing only the rows that reach them, which
    avoids padding every path to the length of the longest.
    """
    lengths = _path_lengths(shard)
    digests = np.frombuffer(b"".join(shard["path"].to_pylist()), f"S{TURN_BYTES}")
    turn_ids = np.unique(digests, return_inverse=True)[1] + _PADDING + 1
    row_offsets = lengths.cumsum() - lengths

    order = np.arange(len(shard))
    lcp_lengths = np.zeros(len(shard), np.int64)
    sorted_depth = 0
    while sorted_depth < lengths.max():
        active_positions = np.flatnonzero(lengths[order] >= sorted_depth)
        rows = order[active_positions]
        parents = (lcp_lengths[active_positions] < sorted_depth).cumsum()
        columns = sorted_depth + np.arange(np.clip(sorted_depth, _NARROWEST, _WIDEST))
        is_turn = columns < lengths[rows, None]
        matrix = np.full(is_turn.shape, _PADDING)
        matrix[is_turn] = turn_ids[(row_offsets[rows, None] + columns)[is_turn]]
        matrix = np.column_stack([parents, matrix])

        sort_indices = np.lexsort(matrix.T[::-1])
        order[active_positions], matrix = rows[sort_indices], matrix[sort_indices]
        is_start = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        lcp_lengths[active_positions[1:]] += (~is_start & (matrix[1:] != _PADDING))[
            :, 1:
        ].sum(axis=1)
        sorted_depth += len(columns)
    return order, lcp_lengths


def _path_lengths(shard: pa.Table) -> np.ndarray:
    return pc.list_value_length(shard["tokens"]).to_numpy().astype(np.int64)


def _prefix_digests(path: bytes) -> list[str]:
    hasher, digests = xxh3_128(), []
    for start in range(0, len(path), TURN_BYTES):
        hasher.update(path[start : start + TURN_BYTES])
        digests.append(hasher.hexdigest())
    return digests
