"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Only the length histogram is collected to the driver. ``packing_plan`` turns it into layouts, and
each piece is assigned a slot based on its rank among pieces of the same length.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.llm.packing_plan import Layout, plan_layouts
from fundloom.llm.staging import stage
from fundloom.operators.frames import from_records
from fundloom.session import get_shuffle_partitions

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "each",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Every row gets
    its own slot, including duplicates and rows with a null doc_id; pieces of equal length are
    assigned in a deterministic, hash-based order. Existing columns with these two names are
    overwritten, and empty input yields empty output. Raises ``ValueError`` if a length is not
    between 1 and ``capacity``.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    counts = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(n, 0) for n in range(capacity + 1)])
    slots = _build_slots(pieces.sparkSession, plan_layouts(histogram))
    return (
        _rank_within_length(pieces)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, doc_ids, offsets and concatenated ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each length, salting the window to avoid partition skew."""
    salt = F.pmod(F.xxhash64("row"), F.lit(get_shuffle_partitions(pieces.sparkSession)))
    salted = pieces.select("length", F.struct("*").alias("row")).withColumn(
        "salt", salt
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_counts = salted.groupBy("length", "salt").count()
    starts = group_counts.select(
        "length", "salt", (running_count - F.col("count")).alias("before")
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    rank = F.col("before") + F.row_number().over(group_window) - 1
    return salted.join(starts, ["length", "salt"]).select(
        "length", "row", rank.alias("rank")
    )


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table of the rank range assigned to each length in each layout."""
    slots, next_rank, first_sequence = [], {}, 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in pieces.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * repeats
            slots.append(
                (length, first_rank, next_rank[length], first_sequence, count, offset)
            )
            offset += count * length
        first_sequence += repeats
    records = [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots]
    return from_records(spark, dict.fromkeys(_SLOT_COLUMNS, "bigint"), records)
