"""Count 64-bit keys across the corpus and join the counts back to the blocks containing them.

One row per n-gram or shingle would shuffle many times the size of the corpus. Instead, each block
of documents pre-aggregates its keys, so even a hot key costs only one entry per block. Entries
are packed into one request row per block and shard of the key space. Each shard's task sums them
and responds with only the totals, about one byte per key, in request order.
Counts are never broadcast or collected, so there is no limit on the number of distinct keys.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    changes,
    decode_varints,
    encode_varints,
    flatten_bytes,
    to_binaries,
)
from fundloom.llm.batches import Columns, map_rows, map_shards
from fundloom.llm.staging import Workspace
from fundloom.operators.frames import union_all

KEYS_PER_SHARD = 1_500_000

# Returns a block's uniformly distributed keys and a mask of the occurrences to count.
KeyExtractor = Callable[[dict], tuple[np.ndarray, np.ndarray]]


def stage_blocks(blocks: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a ``block`` id and stage the blocks so they are stable across passes and retries."""
    return workspace.stage(blocks.withColumn("block", F.monotonically_increasing_id()))


def with_global_counts(
    blocks: DataFrame,
    keys_of: KeyExtractor,
    n_keys: int,
    workspace: Workspace,
    waves: int = 1,
) -> DataFrame:
    """Add the ``totals`` column read by ``lookup_global_counts`` to staged blocks.

    Every block must have at least one key. ``n_keys`` is the total number of keys across all
    blocks. Shards are processed in ``waves`` passes, which cuts peak shuffle storage by that factor.
    """
    n_shards = max(1, math.ceil(n_keys / KEYS_PER_SHARD))
    waves = min(waves, n_shards)
    staged_responses = []
    for wave in range(waves):
        request_fn = partial(_build_count_requests, keys_of, n_shards, wave, waves)
        requests = map_rows(
            blocks, request_fn, "block long, shard long, keys binary, counts binary"
        )
        responses = map_shards(
            requests, _build_count_responses, "block long, shard long, totals binary"
        )
        staged_responses.append(workspace.stage(responses))
    ordered_totals = F.sort_array(F.collect_list(F.struct("shard", "totals")))["totals"]
    block_totals = (
        union_all(staged_responses).groupBy("block").agg(ordered_totals.alias("totals"))
    )
    return blocks.join(block_totals, "block")


def lookup_global_counts(keys: np.ndarray, block: dict) -> np.ndarray:
    """Return the corpus-wide count of each key. ``keys`` must be all the keys of ``block``."""
    _, inverse = np.unique(keys, return_inverse=True)
    return decode_varints(b"".join(block["totals"]))[inverse]


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.uint32)


def _build_count_requests(
    keys_of: KeyExtractor, n_shards: int, wave: int, waves: int, block: dict
) -> Columns:
    keys, is_counted = keys_of(block)
    in_wave = np.flatnonzero(_get_shard_ids(keys, n_shards) % waves == wave)
    distinct, inverse = np.unique(keys[in_wave], return_inverse=True)
    counts, byte_offsets = encode_varints(
        np.bincount(inverse[is_counted[in_wave]], minlength=len(distinct))
    )
    shard_ids = _get_shard_ids(distinct, n_shards)
    shard_offsets = np.append(np.flatnonzero(changes(shard_ids)), len(shard_ids))
    return {
        "block": np.full(len(shard_offsets) - 1, block["block"]),
        "shard": shard_ids[shard_offsets[:-1]],
        "keys": to_binaries(distinct, shard_offsets),
        "counts": to_binaries(counts, byte_offsets[shard_offsets]),
    }


def _build_count_responses(questions: pa.Table) -> Columns:
    keys, key_offsets = flatten_bytes(questions["keys"].combine_chunks())
    counts, _ = flatten_bytes(questions["counts"].combine_chunks())
    distinct, inverse = np.unique(keys.view(np.uint64), return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, inverse, decode_varints(counts.tobytes()))
    totals, byte_offsets = encode_varints(sums[inverse])
    return {
        "block": questions["block"],
        "shard": questions["shard"],
        "totals": to_binaries(totals, byte_offsets[key_offsets // 8]),
    }
