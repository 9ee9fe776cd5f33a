"""Portfolio overlap computations for a single tile: a pair of fund blocks from one fund house."""

import numpy as np
import pandas as pd


def overlaps(key: tuple[str, int, int], tile: pd.DataFrame) -> pd.DataFrame:
    """Compute the overlap of every pair of funds, one from each block, that share a stock."""
    fund_house, low_block, high_block = key
    blocks = tile["block"].to_numpy()
    weights = tile["weight"].to_numpy()
    codes, fund_idx = np.unique(tile["amfi_code"], return_inverse=True)
    overlap = np.zeros((len(codes), len(codes)))
    n_common = np.zeros(overlap.shape, np.int64)
    for row_idx in tile.groupby("stock").indices.values():
        if len(row_idx) > 1:
            left, right = (
                row_idx[blocks[row_idx] == block] for block in (low_block, high_block)
            )
            pair_idx = fund_idx[left, None], fund_idx[right]
            overlap[pair_idx] += np.minimum.outer(weights[left], weights[right])
            n_common[pair_idx] += 1
    a, b = np.nonzero(np.triu(n_common, 1) if low_block == high_block else n_common)
    return pd.DataFrame(
        {
            "code_a": codes[np.minimum(a, b)],
            "code_b": codes[np.maximum(a, b)],
            "fund_house": fund_house,
            "n_common": n_common[a, b],
            "overlap_pct": overlap[a, b],
        }
    )


def build_spanning_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Reduce ``edges`` to at most one per fund, linking it to the lowest code in its component."""
    codes, endpoints = np.unique(edges[["code_a", "code_b"]], return_inverse=True)
    a, b = endpoints.reshape(-1, 2).T
    labels = np.arange(len(codes))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    is_non_root = codes[labels] < codes
    return pd.DataFrame(
        {"code_a": codes[labels][is_non_root], "code_b": codes[is_non_root]}
    )
