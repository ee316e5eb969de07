"""Near-duplicate document clustering using a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). The root of each tree
contains all documents. Each node has several branches with their own MinHash functions, and on every branch a document
is assigned to the child node keyed by its MinHash values. Similar documents are likely to share at least one path.
Small nodes are compared pairwise on the full shingle sets, and large nodes are split again. Enough independent trees
are built to find a pair at the similarity threshold with the target recall.

The output is groups rather than all similar pairs, which allows several optimizations for large groups:

* Documents with identical shingle sets are deduplicated to one representative.
* An initial shallow tree merges most of each dense group, after which each document carries its group's ``label``.
  A node with a single label is pruned, and a node counts as small if few documents fall outside its most common label.
* Nodes are compared in *tiles* (pairs of bounded-size blocks), and each tile emits at most one edge per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import GOLDEN, chunk_batches, mix64, rebatch_by_group
from tallyhouse.llm.frames import (
    partition_and_sort_by_key,
    salted_left_join,
    deduplicate_by_id,
    add_salt,
    materialize,
    select_valid_texts,
    aggregate_salted,
    join_salted_aggregates,
)
from tallyhouse.llm.shingles import ShingleSets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import union_all

NUM_BRANCHES = 4
TOKENS_PER_BRANCH = 3
SHINGLES_PER_STEP = 1 << 18


@dataclass(frozen=True)
class JoinOptions:
    """Similarity threshold and search limits for the near-duplicate join.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``
    percent. ``recall`` is the minimum probability of finding a pair exactly at that threshold, at any depth. A block
    holds about ``block_docs`` documents, or fewer if they exceed ``doc_shingles`` shingles each. Nodes that are still
    large at ``max_depth`` are compared block by block, so these limits never cause a missed match.
    """

    percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    block_docs: int = 256
    doc_shingles: int = 2048
    max_depth: int = 8

    @property
    def trees(self) -> int:
        """Number of trees needed to reach ``recall``, modelling a pair's shared paths as a branching process."""
        collision_prob = (self.percent / 100) ** TOKENS_PER_BRANCH
        extinction_prob = 0.0
        for _ in range(self.max_depth):
            extinction_prob = (
                1 - collision_prob * (1 - extinction_prob)
            ) ** NUM_BRANCHES
        return (
            math.ceil(math.log(1 - self.recall) / math.log(extinction_prob))
            if extinction_prob
            else 1
        )


def find_near_duplicate_groups(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    A ``text`` that is null or has no words has no shingles and never matches. Rows with a null ``doc_id`` are
    dropped; for duplicate ids, the maximum text is used.
    """
    texts = select_valid_texts(docs)
    digest_cols = ["high", "low"]
    schema = "doc_id long, n_shingles long, high long, low long, nodes array<long>"
    signatures = add_salt(
        materialize(
            texts.mapInArrow(partial(_assign_initial_nodes, options=options), schema)
        ),
        "doc_id",
    )
    set_aggs = (
        F.any_value("n_shingles").alias("size"),
        F.any_value("nodes").alias("nodes"),
    )
    distinct_sets = materialize(
        aggregate_salted(
            signatures.filter("n_shingles > 0"),
            digest_cols,
            F.min("doc_id").alias("leader"),
            *set_aggs,
        )
    )
    representatives = distinct_sets.selectExpr("leader AS doc_id", "size", "nodes")
    groups = _cluster_documents(representatives, texts, options).toDF(
        "leader", "component"
    )
    set_components = distinct_sets.join(groups, "leader", "left").selectExpr(
        *digest_cols, "salts", "coalesce(component, leader) AS least"
    )
    return join_salted_aggregates(
        signatures, set_components, digest_cols, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(least, doc_id) = doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_near_duplicate_groups` group, preserving all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = (
        find_near_duplicate_groups(unique_docs, options)
        .filter("NOT kept")
        .select("doc_id")
    )
    return unique_docs.join(
        duplicates.hint("shuffle_hash"),
        unique_docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _cluster_documents(
    representatives: DataFrame, texts: DataFrame, options: JoinOptions
) -> DataFrame:
    """Return ``doc_id`` and the group id for each representative document that shares a node with another."""
    # Weight is 1, or more for long documents, capped so that a block always fits two documents.
    weight_expr = f"least(ceil(size / {options.doc_shingles}), {max(1, options.block_docs // 2)}) AS weight"
    doc_nodes = add_salt(
        representatives.selectExpr(
            "doc_id", weight_expr, "posexplode(nodes) AS (branch, node)"
        ),
        "doc_id",
    )
    node_sizes = aggregate_salted(
        doc_nodes, ["node"], F.count("*").alias("docs"), F.sum("weight").alias("load")
    )
    members = materialize(
        join_salted_aggregates(
            doc_nodes, node_sizes.filter("docs > 1").drop("docs"), ["node"]
        )
    )
    texts = materialize(
        texts.join(
            members.select("doc_id").distinct().hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
    )

    block_expr = f"pmod(xxhash64(node, doc_id), ceil(load / {options.block_docs}))"
    initial_tiles = members.filter(f"branch < {NUM_BRANCHES}").selectExpr(
        "doc_id", "doc_id AS label", f"xxhash64(node, {block_expr}) AS tile"
    )
    initial_components = connected_components(
        _find_similarity_edges(initial_tiles, texts, options)
    ).toDF("doc_id", "label")
    labels = materialize(
        texts.join(initial_components, "doc_id", "left").selectExpr(
            "doc_id", "coalesce(label, doc_id) AS label"
        )
    )

    level = (
        members.filter(f"branch >= {NUM_BRANCHES}")
        .select("doc_id", "weight", "node")
        .join(labels, "doc_id")
    )
    components = connected_components(
        _find_similarity_edges(_build_leaf_tiles(level, texts, options), texts, options)
    ).toDF("label", "component")
    return salted_left_join(labels, components, "label").selectExpr(
        "doc_id", "coalesce(component, label)"
    )


def _build_leaf_tiles(
    level: DataFrame, texts: DataFrame, options: JoinOptions
) -> DataFrame:
    """Expand the trees level by level and return the tiles of all leaf nodes."""
    leaves = []
    for depth in range(1, options.max_depth + 1):
        nodes = materialize(_filter_unfinished_nodes(level, options))
        # Up to this size, tiling replicates a node's documents no more than splitting it would.
        is_leaf = (F.col("other_blocks") <= NUM_BRANCHES) | F.lit(
            depth == options.max_depth
        )
        leaves.append(nodes.filter(is_leaf & ~F.col("twin")))
        if nodes.filter(~is_leaf).isEmpty():
            break
        docs_to_expand = (
            nodes.filter(~is_leaf)
            .groupBy("doc_id", "weight", "label")
            .agg(F.collect_list("node").alias("nodes"))
        )
        expand = partial(_expand_nodes, options=options)
        level = materialize(
            docs_to_expand.join(texts, "doc_id").mapInArrow(
                expand, "doc_id long, weight long, label long, node long"
            )
        )
    # Blocks of the most common label are numbered last and need not be compared with each other.
    hash_expr = "xxhash64(node, doc_id)"
    block_expr = f"if(label = commonest, other_blocks + pmod({hash_expr}, own_blocks), pmod({hash_expr}, other_blocks))"
    partner_expr = (
        "explode(sequence(0L, other_blocks + if(label = commonest, 0, own_blocks) - 1))"
    )
    block_pairs = union_all(leaves).selectExpr(
        "doc_id",
        "label",
        "node",
        f"{block_expr} AS block",
        f"{partner_expr} AS partner",
    )
    tile_expr = (
        "xxhash64(node, least(block, partner), greatest(block, partner)) AS tile"
    )
    return block_pairs.filter("block <> partner").selectExpr(
        "doc_id", "label", tile_expr
    )


def _filter_unfinished_nodes(level: DataFrame, options: JoinOptions) -> DataFrame:
    """Keep members of nodes with multiple labels, adding block counts for the most common label and the rest.

    ``twin`` flags a node with the same members as another node, so comparing it would be redundant.
    """
    members = add_salt(level, "doc_id")
    label_stats = aggregate_salted(
        members,
        ["node", "label"],
        F.expr("sum(weight) AS load"),
        F.expr("bit_xor(xxhash64(doc_id)) AS who"),
    )
    node_stats = label_stats.groupBy("node").agg(
        F.expr("max(struct(load, label)).label AS commonest"),
        F.expr(f"ceil(max(load) / {options.block_docs}) AS own_blocks"),
        F.expr(f"ceil((sum(load) - max(load)) / {options.block_docs}) AS other_blocks"),
        F.bit_xor("who").alias("who"),
        F.bit_or("salts").alias("salts"),
    )
    is_duplicate = F.row_number().over(Window.partitionBy("who").orderBy("node")) > 1
    return join_salted_aggregates(
        members,
        node_stats.filter("other_blocks > 0")
        .withColumn("twin", is_duplicate)
        .drop("who"),
        ["node"],
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, options: JoinOptions
) -> DataFrame:
    tile_texts = partition_and_sort_by_key(
        tiles.join(texts, "doc_id").drop("doc_id"), "tile"
    )
    return tile_texts.mapInArrow(
        partial(_compare_tiles, options=options), "label long, least long"
    )


def _compute_child_nodes(shingle_sets: ShingleSets, parents: np.ndarray) -> np.ndarray:
    """Return the child node id for each shingle set on each branch of its parent node."""
    hashes = shingle_sets.hashes.astype(np.uint32)
    sizes = shingle_sets.sizes
    seeds = mix64(
        parents[:, None] + np.arange(1, NUM_BRANCHES + 1, dtype=np.uint64) * GOLDEN
    )
    children = seeds.copy()
    for _ in range(TOKENS_PER_BRANCH):
        seeds = mix64(seeds + GOLDEN)
        # Multiplying by an odd number permutes the 32-bit values.
        permutations = (seeds.astype(np.uint32) | 1).T
        minhashes = [
            shingle_sets.reduce(np.minimum, hashes * np.repeat(factors, sizes))
            for factors in permutations
        ]
        children = mix64(children + np.column_stack(minhashes))
    return children.view(np.int64)


def _assign_initial_nodes(
    batches: Iterable[pa.RecordBatch], options: JoinOptions
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, 128-bit shingle set digest and first-level nodes in every tree."""
    roots = mix64(np.arange(1, options.trees + 2, dtype=np.uint64))
    for chunk in chunk_batches(batches, 1 << 20):
        shingle_sets = ShingleSets.of(chunk["text"], options.shingle_words)
        nodes = np.hstack(
            [
                _compute_child_nodes(shingle_sets, np.full(len(chunk), root))
                for root in roots
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "high": shingle_sets.reduce(np.add, shingle_sets.hashes).view(np.int64),
                "low": shingle_sets.reduce(np.add, mix64(shingle_sets.hashes)).view(
                    np.int64
                ),
                "nodes": pa.ListArray.from_arrays(
                    np.arange(0, nodes.size + 1, nodes.shape[1]), nodes.ravel()
                ),
            }
        )


def _expand_nodes(
    batches: Iterable[pa.RecordBatch], options: JoinOptions
) -> Iterator[pa.RecordBatch]:
    """Assign each document to a child on every branch of the large nodes it belongs to."""
    for chunk in chunk_batches(batches):
        shingle_sets = ShingleSets.of(chunk["text"], options.shingle_words)
        rows = np.repeat(np.arange(len(chunk)), chunk["nodes"].value_lengths())
        parents = chunk["nodes"].flatten().to_numpy().view(np.uint64)
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(shingle_sets.sizes[rows]) // SHINGLES_PER_STEP)
            )
            + 1
        )
        for step_rows, step_parents in zip(
            np.split(rows, split_points), np.split(parents, split_points), strict=True
        ):
            members = chunk.select(["doc_id", "weight", "label"]).take(
                np.repeat(step_rows, NUM_BRANCHES)
            )
            yield members.append_column(
                "node",
                pa.array(
                    _compute_child_nodes(
                        shingle_sets.take(step_rows), step_parents
                    ).ravel()
                ),
            )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], options: JoinOptions
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile and emit an edge from each label to the minimum label connected to it there."""
    for batch, offsets in rebatch_by_group(batches, "tile"):
        labels = batch["label"].to_numpy()
        min_labels = labels.copy()
        for start, end in pairwise(offsets):
            is_similar = ShingleSets.of(
                batch["text"][start:end], options.shingle_words
            ).similar(options.percent)
            tile_labels = min_labels[start:end]
            while (
                (
                    propagated := np.where(
                        is_similar, tile_labels, tile_labels.max()
                    ).min(axis=1)
                )
                < tile_labels
            ).any():
                tile_labels[:] = propagated
        yield pa.record_batch(
            {
                "label": labels[min_labels < labels],
                "least": min_labels[min_labels < labels],
            }
        )
