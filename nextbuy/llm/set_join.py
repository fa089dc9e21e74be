"""Exact set similarity joins between texts and groups of texts, without creating a row per pair.

Each text is a row with ``node``, ``size`` (the number of shingles) and ``text`` columns.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from nextbuy.llm.batches import release_worker_memory, sizes_to_offsets
from nextbuy.llm.census import Census, assign_block_id
from nextbuy.llm.shingles import InvertedIndex, SimilarityParams
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize

# Approximate number of probes and member shingles that a task compares at a time.
TILE_PROBES = 256
TILE_SHINGLES = 200_000
_BYTES_PER_SHINGLE = 8
_POSTING_SCHEMA = """
    node long, standing struct<members: long, group: long>, size long, shingle long, room long
"""
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "group": pa.int64()})


def verify_candidates(
    probes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityParams,
) -> DataFrame:
    """Return the ``probes`` whose ``node`` matches any of the ``members`` of their ``group``.

    A group's probes and members are each hashed into buckets, and each pair of buckets forms a tile
    that one task compares. This spreads a large group across many tasks with bounded memory.
    """
    probe_buckets = probes.groupBy("group").agg(
        ceil(count("*") / TILE_PROBES).alias("rows")
    )
    member_buckets = members.groupBy("group").agg(
        ceil(F.sum("size") / TILE_SHINGLES).alias("columns")
    )
    grid_sizes = materialize(probe_buckets.join(member_buckets, "group"))

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_probe: bool
    ) -> DataFrame:
        return salted_lookup_join(df, grid_sizes, ["group"]).select(
            "node",
            "group",
            pmod(xxhash64("node"), col(hash_axis)).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            lit(is_probe).alias("is_probe"),
        )

    assignments = assign_tiles(probes, "rows", "columns", True)
    assignments = materialize(
        assignments.unionByName(assign_tiles(members, "columns", "rows", False))
    )
    tile_keys = ["group", "rows", "columns"]
    return (
        salted_lookup_join(assignments, texts.select("node", "text"), ["node"])
        .select(*tile_keys, "is_probe", "node", col("text").cast("binary"))
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "is_probe")
        .mapInArrow(partial(_compare_tiles, similarity), "node long, group long")
    )


def find_prefix_candidates(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Pair each ``node`` with the groups larger than its own ``group`` that it might match.

    Uses prefix and positional filtering (Xiao et al., 2008), which has no false negatives. With
    shingles sorted rarest first, matching sets share a shingle in their prefixes, after which both
    have enough left to reach the threshold. Boilerplate sorts last and so produces no candidates.
    Postings are aggregated per group, regardless of how many of its texts contain a shingle.
    """
    group_sizes = materialize(texts.groupBy("group").agg(count("*").alias("members")))
    group_sort_key = struct("members", "group").alias("standing")
    texts = materialize(
        salted_lookup_join(texts, group_sizes, ["group"]).select("*", group_sort_key)
    )
    postings = materialize(_build_prefix_postings(texts, similarity))
    group_bounds = materialize(
        postings.groupBy("shingle", col("standing").alias("target")).agg(
            F.min("size").alias("least_size"), F.max("room").alias("most_room")
        )
    )
    shingle_bounds = materialize(
        group_bounds.groupBy("shingle").agg(
            F.max("target").alias("target"),
            F.min("least_size").alias("least_size"),
            F.max("most_room").alias("most_room"),
        )
    )
    join_condition = (
        (col("standing") < col("target"))
        & (col("least_size") <= col("room"))
        & (col("size") <= col("most_room"))
    )
    filtered_postings = materialize(
        salted_lookup_join(
            postings, shingle_bounds, ["shingle"], "left_semi", join_condition
        )
    )
    matches = salted_lookup_join(
        filtered_postings, group_bounds, ["shingle"], "inner", join_condition
    )
    return matches.select("node", "target.group").distinct()


def _build_prefix_postings(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Build postings for each text's prefix (rarest) shingles that also occur in another text.

    ``room`` is the maximum size of a matching set whose first shared shingle is the posted one.
    """
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    block_id = assign_block_id(
        texts.sparkSession, total_shingles * _BYTES_PER_SHINGLE, "node"
    )
    blocks = texts.select(
        block_id.alias("block"), "node", "standing", col("text").cast("binary")
    )
    counter = Census(total_shingles)

    def build_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
        return list(map(similarity.shingles, rows["text"].to_pylist()))

    def build_block_postings(rows: pa.Table, block_counts: pa.Table) -> pa.Table:
        release_worker_memory()
        shingle_sets = build_shingle_sets(rows)
        postings = []
        sizes = np.array(list(map(len, shingle_sets)))
        all_counts = counter.counts(block_counts, np.concatenate(shingle_sets))
        for shingles, start in zip(shingle_sets, sizes_to_offsets(sizes), strict=False):
            size = len(shingles)
            counts = all_counts[start : start + size]
            prefix_idx = np.argsort(counts, kind="stable")[
                : similarity.prefix_length(size)
            ]
            ranks = np.flatnonzero(counts[prefix_idx] > 1)
            postings.append(
                (
                    shingles[prefix_idx[ranks]],
                    similarity.largest_partner(size - ranks, size),
                )
            )
        row_idx = np.repeat(
            np.arange(len(shingle_sets)), [len(max_sizes) for _, max_sizes in postings]
        )
        shingles, max_sizes = map(np.concatenate, zip(*postings, strict=True))
        columns = {name: rows[name].take(row_idx) for name in ("node", "standing")}
        return pa.table(
            columns
            | {
                "size": sizes[row_idx],
                "shingle": shingles.view(np.int64),
                "room": max_sizes,
            }
        )

    duplicate_counts = materialize(
        counter.repeats(blocks, lambda rows: np.concatenate(build_shingle_sets(rows)))
    )
    return (
        blocks.groupBy("block")
        .cogroup(duplicate_counts.groupBy("block"))
        .applyInArrow(build_block_postings, _POSTING_SCHEMA)
    )


def _compare_tiles(
    similarity: SimilarityParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    release_worker_memory()
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )
    matches = (
        {"node": node, "group": tile_key[0]}
        for tile_key, tile_rows in groupby(rows, itemgetter(0, 1, 2))
        for node in _find_matching_probes(similarity, tile_rows)
    )
    for match_batch in batched(matches, 10_000):
        yield pa.RecordBatch.from_pylist(list(match_batch), _LINK_SCHEMA)


def _find_matching_probes(
    similarity: SimilarityParams, tile_rows: Iterator[list]
) -> Iterator[int]:
    """Index a tile's members and yield each probe that matches one. Members must come first."""
    members, index = [], None
    for *_, is_probe, node, text in tile_rows:
        shingles = similarity.shingles(text)
        if not is_probe:
            members.append(shingles)
        elif members:
            index = index or InvertedIndex(members)
            if similarity.links(
                index.intersections(shingles), len(shingles), index.sizes
            ).any():
                yield node
