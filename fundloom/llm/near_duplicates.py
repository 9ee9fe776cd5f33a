"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets collapse into one graph node, and nodes that share a band
fall into the same LSH bucket. Any two matching nodes in a bucket end up in the same connected
component, without materialising all of the bucket's pairs:

1. Compare each member with the bucket's hub, its most central member. This resolves a bucket of
   near-identical documents, whatever its size.
2. In large buckets that still span several components, prune members with too few shingles
   occurring outside their component to match. This removes documents that only share a passage,
   as well as heavily edited copies.
3. Partition the remaining nodes into blocks of bounded size. Each pair of blocks that share a
   bucket (a tile) is compared in one task, which returns only the edges that merge components.

Every candidate pair is prefiltered by odd sketch, and each edge is verified on the full shingle
sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    combine_hashes,
    sizes_to_offsets,
    expand_ranges,
    segment_sums,
)
from fundloom.llm.batches import Columns, chunked_udf, map_chunks, map_rows
from fundloom.llm.documents import (
    ROW_KEY,
    beside_texts,
    to_keyed_rows,
    row_key,
    salted_left_join,
    sanitise_text,
)
from fundloom.llm.minhash import SKETCH_SCHEMA, Similarity
from fundloom.llm.staging import Workspace, stage
from fundloom.llm.tally import stage_blocks, lookup_global_counts, with_global_counts
from fundloom.operators.components import label_components
from fundloom.operators.frames import join_lookup, skewed_lookup

# Slots per block, where a block is one side of a tile. A bucket with more members counts as large.
TILE_SIDE = 256
# A text occupies one slot in its block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2_048


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Group near-duplicates, returning doc_id, n_shingles, component_id and kept per input row.

    ``component_id`` is the smallest doc_id in the row's connected component, and ``kept`` is true
    if that is the row's own doc_id. Full texts are compared; null or blank texts match nothing.
    Duplicate rows are preserved, and a null doc_id sorts last. Other columns are ignored, and
    empty input yields empty output. ``tile_side`` does not affect the result.
    """
    return _assign_representatives(docs, similarity, tile_side).select(
        "doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the ``near_duplicate_groups``, unchanged.

    Returns exactly one row per group, even if rows are duplicated or tie on doc_id.
    """
    groups = _assign_representatives(docs, similarity, TILE_SIDE)
    representatives = beside_texts(groups.filter("id = keeper.id AND tag = keeper.tag"))
    return (
        to_keyed_rows(docs)
        .join(representatives, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _assign_representatives(
    docs: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    """Return each row's key, doc_id, n_shingles and group representative (``keeper``)."""
    row_ref = F.struct(*ROW_KEY, "doc_id")
    with Workspace(docs.sparkSession) as workspace:
        sketch = chunked_udf(similarity.sketch, SKETCH_SCHEMA)(sanitise_text())
        sketched = docs.select(*row_key(), "doc_id", sketch.alias("sketched"))
        rows = workspace.stage(sketched.select(*ROW_KEY, "doc_id", "sketched.*"))
        shared_fields = [
            F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        ]
        shingle_sets = workspace.stage(
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(row_ref).alias("first"),
                F.count("*").alias("copies"),
                *shared_fields,
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _LinkSearch(
            docs, shingle_sets, similarity, tile_side, workspace
        ).component_labels()
        labelled_nodes = workspace.stage(
            shingle_sets.select("node", "first").join(labels, "node")
        )
        components = labelled_nodes.groupBy("label").agg(
            F.min("first").alias("keeper"), F.count("*").alias("n")
        )
        node_components = skewed_lookup(
            labelled_nodes.drop("first"), components, ["label"], "n"
        )
        representatives = workspace.stage(
            shingle_sets.join(node_components, "node", "left")
            .filter("copies > 1 OR keeper IS NOT NULL")
            .select("digest", "copies", F.coalesce("keeper", "first").alias("keeper"))
        )
        assigned = skewed_lookup(rows, representatives, ["digest"], "copies")
        representative = F.coalesce("keeper", row_ref).alias("keeper")
        return stage(assigned.select(*ROW_KEY, "doc_id", "n_shingles", representative))


class _LinkSearch:
    """Finds near-duplicate edges in multi-member LSH buckets using member texts and sketches."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_sets: DataFrame,
        similarity: Similarity,
        tile_side: int,
        workspace: Workspace,
    ) -> None:
        self._similarity = similarity
        self._tile_side = tile_side
        self._work = workspace
        entries = shingle_sets.select("node", F.explode("bands").alias("bucket"))
        sizes = workspace.stage(entries.groupBy("bucket").count().filter("count > 1"))
        self._members = workspace.stage(
            skewed_lookup(entries, sizes, ["bucket"], "count").dropna()
        )
        # Use summed bucket sizes as centrality: the original of many edited copies falls into the
        # largest bucket of every band.
        centralities = self._members.groupBy("node").agg(
            F.sum("count").alias("centrality")
        )
        self._nodes = workspace.stage(
            shingle_sets.select("node", "first.*", "n_shingles", "sketch")
            .join(centralities, "node")
            .transform(beside_texts)
            .join(docs.select(*row_key(), sanitise_text().alias("text")), ROW_KEY)
            .dropDuplicates(ROW_KEY)
        )

    def component_labels(self) -> DataFrame:
        """Return the connected component ``label`` of each member ``node``."""
        hub = F.max_by("node", F.struct("centrality", "node")).alias("hub")
        hubs = self._work.stage(
            self._members.join(self._nodes, "node").groupBy("bucket", "count").agg(hub)
        )
        members = skewed_lookup(self._members.drop("count"), hubs, ["bucket"], "count")
        spokes = self._work.stage(members.filter("node <> hub"))
        edges = self._confirmed(
            self._screened(spokes.selectExpr("hub a", "node b").distinct())
        )
        initial_labels = self._nodes.selectExpr("node", "node AS label")
        labels = self._work.stage(label_components(initial_labels, "label", edges))

        unresolved = self._unsettled(spokes.filter("count > 2").join(labels, "node"))
        if not unresolved.filter(F.col("size") > self._tile_side).isEmpty():
            unresolved = self._unsettled(self._able_to_link(unresolved))
        if unresolved.isEmpty():
            return labels
        return label_components(labels, "label", self._tile_links(unresolved))

    def _screened(self, pairs: DataFrame) -> DataFrame:
        """Prefilter node pairs (``a``, ``b``) by the Hamming distance of their odd sketches."""
        for side in "ba":
            sketches = self._nodes.selectExpr(
                f"node AS {side}", f"sketch AS sketch_{side}"
            )
            pairs = join_lookup(pairs, sketches, [side])
        bit_counts = F.zip_with(
            "sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))
        )
        distance = F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x)
        return pairs.filter(distance <= self._similarity.max_differing_bits).select(
            "a", "b"
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
        text_pairs = self._at_both_ends(pairs, self._nodes.select("node", "text"))
        is_match = chunked_udf(self._similarity.are_linked, "boolean")("of_a", "of_b")
        return self._work.stage(text_pairs.filter(is_match).select("a", "b"))

    def _at_both_ends(self, pairs: DataFrame, lookup: DataFrame) -> DataFrame:
        """Add ``of_a`` and ``of_b`` from a key-value lookup, salting the joins to handle skew."""
        pairs = self._work.stage(pairs)
        for side, other_side in ("ba", "ab"):
            pairs = salted_left_join(
                pairs, lookup.toDF(side, f"of_{side}"), side, other_side
            )
        return pairs

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with the bucket size and largest component."""
        members = members.select("bucket", "node", "label")
        buckets = (
            members.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max(F.struct("count", "label")).alias("largest"),
            )
        )
        mixed_buckets = self._work.stage(buckets.filter("size > largest.count"))
        return self._work.stage(
            skewed_lookup(members, mixed_buckets, ["bucket"], "size").dropna()
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Prune large-bucket members sharing too few shingles to match even the smallest member."""
        is_large = F.col("size") > self._tile_side
        large = members.filter(is_large).select("bucket", "node", "label")
        nodes = large.select("node", "label").distinct().join(self._nodes, "node")
        overlap_counts = self._work.stage(
            large.join(self._count_outside_shingles(nodes), "node")
        )
        buckets = overlap_counts.groupBy("bucket").agg(
            F.min("n_shingles").alias("smallest"), F.count("*").alias("size")
        )
        candidates = skewed_lookup(overlap_counts, buckets, ["bucket"], "size").filter(
            self._similarity.is_reached(
                *map(F.col, ("n_outside", "n_shingles", "smallest"))
            )
        )
        return (
            members.filter(~is_large)
            .select(*large.columns)
            .union(candidates.select(*large.columns))
        )

    def _count_outside_shingles(self, nodes: DataFrame) -> DataFrame:
        """Count each node's shingles that also occur in another component within ``nodes``."""
        packed = map_chunks(
            nodes.select("node", "label", "text"),
            partial(_pack_shingles, self._similarity),
            "nodes array<long>, labels array<long>, sizes array<long>, shingles binary, n long",
        )
        blocks = stage_blocks(packed, self._work)
        n_keys = 2 * blocks.agg(F.sum("n")).first()[0]
        counted_blocks = with_global_counts(blocks, _shingle_keys, n_keys, self._work)
        return map_rows(
            counted_blocks,
            _count_external_shingles,
            "node long, n_shingles long, n_outside long",
        )

    def _tile_links(self, members: DataFrame) -> DataFrame:
        """Return edges between component labels that connect all matching ``members``."""
        members = members.withColumn(
            "is_outsider", F.col("label") != F.col("largest.label")
        )
        node_blocks = self._deal_into_blocks(members)
        bucket_blocks = (
            members.join(node_blocks.select("node", "block"), "node")
            .groupBy("bucket", "block")
            .agg(F.bool_or("is_outsider").alias("has_outsider"))
        )
        # Skip a block pair if the bucket's members in both all belong to its largest component.
        tiles = (
            bucket_blocks.filter("has_outsider")
            .selectExpr("bucket", "block AS other")
            .join(bucket_blocks, "bucket")
            .selectExpr("least(block, other) AS a", "greatest(block, other) AS b")
        )
        payload = F.collect_list(F.struct("label", "sketch", "text"))
        blocks = node_blocks.join(self._nodes, "node").groupBy("block").agg(payload)
        block_pairs = self._at_both_ends(tiles.distinct(), blocks).select(
            "of_a", "of_b"
        )
        compare = partial(_compare_tiles, self._similarity)
        return self._work.stage(map_chunks(block_pairs, compare, "a long, b long"))

    def _deal_into_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each node a ``block`` by hash-partitioning nodes with the same largest bucket."""
        group_key = F.xxhash64(F.max(F.struct("size", "bucket", "is_outsider"))).alias(
            "home"
        )
        n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
        nodes = members.groupBy("node", "label").agg(group_key)
        nodes = self._work.stage(
            nodes.join(self._nodes.select("node", n_slots), "node")
        )
        group_sizes = nodes.groupBy("home").agg(F.sum("places").alias("total"))
        block = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / self._tile_side))
        nodes_with_sizes = skewed_lookup(nodes, group_sizes, ["home"], "total")
        return self._work.stage(
            nodes_with_sizes.withColumn("block", F.xxhash64("home", block))
        )


def _pack_shingles(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = similarity.shingle_sets(chunk["text"])
    return {
        "nodes": [chunk["node"].to_numpy()],
        "labels": [chunk["label"].to_numpy()],
        "sizes": [np.diff(offsets)],
        "shingles": [shingles.tobytes()],
        "n": [len(shingles)],
    }


def _shingle_keys(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build two count keys per shingle: one global and one scoped to its component label."""
    shingles = np.frombuffer(block["shingles"], np.uint64)
    keys = np.append(
        shingles, combine_hashes(np.repeat(block["labels"], block["sizes"]), shingles)
    )
    return keys, np.ones(len(keys), bool)


def _count_external_shingles(block: dict) -> Columns:
    total_counts, label_counts = lookup_global_counts(
        _shingle_keys(block)[0], block
    ).reshape(2, -1)
    n_outside = segment_sums(
        total_counts > label_counts, sizes_to_offsets(block["sizes"])
    )
    return {
        "node": block["nodes"],
        "n_shingles": block["sizes"],
        "n_outside": n_outside,
    }


def _compare_tiles(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    tiles = zip(chunk["of_a"], chunk["of_b"])
    edges = [
        edge
        for a, b in tiles
        for edge in _find_spanning_edges(similarity, a.values, b.values)
    ]
    return {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def _find_spanning_edges(
    similarity: Similarity, row_block: pa.Array, column_block: pa.Array
) -> Iterator[tuple[int, int]]:
    """Compare two blocks and yield one pair of labels for each component merge."""
    labels, sketches, texts = pa.concat_arrays([row_block, column_block]).flatten()
    labels = labels.to_numpy().copy()
    n_rows = len(row_block)
    sketches = sketches.flatten().to_numpy().view(np.uint64).reshape(len(labels), -1)
    distances = np.bitwise_count(sketches[:n_rows, None] ^ sketches[n_rows:]).sum(
        axis=2
    )
    is_candidate = distances <= similarity.max_differing_bits
    is_candidate &= labels[:n_rows, None] != labels[n_rows:]
    if not is_candidate.any():
        return
    shingles, offsets = similarity.shingle_sets(texts)
    unique_shingles, ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(unique_shingles), -1)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = n_rows + np.flatnonzero(
            is_candidate[row] & (labels[n_rows:] != labels[row])
        )
        last_seen_row[ids[offsets[row] : offsets[row + 1]]] = row
        is_common = (
            last_seen_row[ids[expand_ranges(offsets[candidates], sizes[candidates])]]
            == row
        )
        n_common = segment_sums(is_common, sizes_to_offsets(sizes[candidates]))
        matches = candidates[
            similarity.is_reached(n_common, sizes[row], sizes[candidates])
        ]
        for label in set(labels[matches].tolist()):
            yield int(labels[row]), label
            labels[labels == label] = labels[row]
