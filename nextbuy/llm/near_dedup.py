"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each text gets several *half keys*, each hashed from its own small collection of minhashes, and
every pair of half keys is the bucket key for one LSH table. The defaults give 378 tables of 6
minhashes from 84 minhashes, where independent bands would need 2,268. A half key unique to one text
cannot collide in any table, so most texts never generate a bucket key.

Buckets are never expanded into all pairs. Each member is compared with the bucket's leader, its
most central text, on their full shingle sets. If a bucket still spans several components, an exact
similarity join between them resolves it, so no candidate is skipped regardless of bucket size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_128_digest

from nextbuy.llm.batches import map_batches, mix64
from nextbuy.llm.components import connected_components
from nextbuy.llm.documents import (
    deduplicate_documents,
    document_key,
    min_by_doc_id,
    filter_documents_by_key,
    text_or_empty,
)
from nextbuy.llm.set_join import verify_candidates, find_prefix_candidates
from nextbuy.llm.shingles import SimilarityParams
from nextbuy.llm.staging import staged
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LshParams:
    """LSH banding parameters: the number of minhash collections and the minhashes in each."""

    collections: int = 28
    minhashes: int = 3

    def __post_init__(self):
        if self.collections < 2 or self.minhashes < 1:
            raise ValueError("a table key needs two collections with a minhash each")

    def miss_rate(self, jaccard: float) -> float:
        """Return the LSH false negative rate: 5e-6 at Jaccard 0.75 and 6e-8 at 0.8 by default."""
        match_prob = jaccard**self.minhashes
        num_others = self.collections - 1
        return (1 - match_prob) ** num_others * (1 + num_others * match_prob)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    banding: LshParams = LshParams(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component of verified matches, null only
    if all its ids are null. Exactly one row with that id is kept, even if the row is duplicated.
    Null texts and texts without words never match. Other columns are ignored, and empty input
    produces empty output.
    """
    marked = _resolve_duplicates(docs, similarity, banding)
    return marked.select(
        col("doc.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    banding: LshParams = LshParams(),
) -> DataFrame:
    """Return one row per document kept by ``mark_near_duplicates``, with all columns."""
    return filter_documents_by_key(
        docs, _resolve_duplicates(docs, similarity, banding).filter("kept")
    )


@staged
def _resolve_duplicates(
    docs: DataFrame, similarity: SimilarityParams, banding: LshParams
) -> DataFrame:
    sketch = map_batches(
        partial(_compute_minhash_sketches, similarity, banding),
        "struct<size: long, digest: binary, halves: array<long>>",
        text_or_empty(),
    )
    sketches = materialize(
        docs.select(document_key(), sketch.alias("sketch")).select(
            "doc", "sketch.*", monotonically_increasing_id().alias("row")
        )
    )
    # Collapse rows with identical shingle sets into one node, identified by the minimum row id.
    node_ids = (
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"))
    )
    rows = salted_lookup_join(sketches, materialize(node_ids), ["digest"], "left")
    rows = materialize(rows.withColumn("node", coalesce("node", "row")).drop("digest"))
    nodes = rows.filter(col("row") == col("node"))

    rows = salted_lookup_join(
        rows.drop("halves"),
        _cluster_candidates(docs, nodes, similarity),
        ["node"],
        "left",
    )
    rows = materialize(rows.withColumn("group", coalesce("group", "node")))
    canonical_rows = materialize(
        rows.groupBy("group").agg(min_by_doc_id("row").alias("keeper"))
    )
    return salted_lookup_join(rows, canonical_rows, ["group"]).select(
        "doc",
        col("size").alias("n_shingles"),
        col("keeper.doc.id").alias("component_id"),
        (col("row") == col("keeper.row")).alias("kept"),
    )


def _cluster_candidates(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Assign a component id, ``group``, to each ``node`` that shares a bucket with another."""
    members = materialize(_assign_bucket_leaders(nodes))
    pairs = members.select("node", col("leader").alias("group"))
    candidate_nodes = pairs.select(
        explode(array("node", "group")).alias("node")
    ).distinct()
    candidate_nodes = materialize(
        nodes.join(candidate_nodes, "node").select("node", "doc", "size")
    )
    texts = deduplicate_documents(docs.select("doc_id", "text")).join(
        candidate_nodes, "doc"
    )
    texts = materialize(texts.select("node", "size", "row.text"))

    singletons = candidate_nodes.select("node", "size", col("node").alias("group"))
    components = materialize(
        _merge_linked_groups(
            singletons, verify_candidates(pairs, singletons, texts, similarity)
        )
    )
    unresolved = materialize(
        components.join(_find_unresolved_nodes(members, components), "node")
    )
    prefix_candidates = materialize(
        find_prefix_candidates(texts.join(unresolved.drop("size"), "node"), similarity)
    )
    if not prefix_candidates.isEmpty():
        edges = verify_candidates(prefix_candidates, unresolved, texts, similarity)
        components = materialize(_merge_linked_groups(components, edges))
    return components.drop("size")


def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (most central node) of each of its LSH buckets.

    ``has_company`` is true if any bucket the pair shares contains a third node.

    Centrality is the total frequency of a node's shared half keys. The original of many edited
    copies therefore leads all its buckets, and one comparison per copy is enough to cluster them.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter(col("count") > 1)
    )
    tie_breaker = pmod(xxhash64("node"), lit(2**16))
    candidate_nodes = materialize(
        salted_lookup_join(half_keys, shared_keys, ["half"])
        .groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            (F.sum("count") * 2**16 + tie_breaker).alias("centrality"),
        )
        .filter(F.size("halves") > 1)
    )
    remaining_keys = F.slice("halves", col("place") + 2, F.size("halves"))
    entries = (
        candidate_nodes.select("*", posexplode("halves").alias("place", "first"))
        .withColumn("second", explode(remaining_keys))
        .select("node", "centrality", xxhash64("first", "second").alias("bucket"))
    )
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(max_by("node", "centrality").alias("leader"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    is_not_leader = col("node") != col("leader")
    return (
        salted_lookup_join(
            entries.drop("centrality"), buckets, ["bucket"], "inner", is_not_leader
        )
        .groupBy("node", "leader")
        .agg((F.max("nodes") > 2).alias("has_company"))
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Find nodes that may share a bucket with a non-leader node from a different component."""
    member_groups = materialize(members.filter("has_company").join(components, "node"))
    mixed_leaders = member_groups.groupBy("leader").agg(
        (F.min("group") != F.max("group")).alias("is_mixed")
    )
    mixed_leaders = materialize(mixed_leaders.filter("is_mixed"))
    return (
        salted_lookup_join(member_groups, mixed_leaders, ["leader"], "left_semi")
        .select("node")
        .distinct()
    )


def _merge_linked_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``nodes`` so that groups connected by node-to-group edges share one ``group``."""
    edges = edges.withColumnRenamed("group", "target").join(nodes, "node")
    roots = connected_components(edges.select("group", "target")).withColumnRenamed(
        "node", "group"
    )
    merged = salted_lookup_join(nodes, roots, ["group"], "left")
    return merged.withColumn("group", coalesce("root", "group")).drop("root")


def _compute_minhash_sketches(
    similarity: SimilarityParams, banding: LshParams, texts: pa.Array
) -> list[tuple]:
    """Return each text's shingle count, shingle set digest and half keys (none if no shingles)."""
    seeds = mix64(
        np.arange(1, banding.collections * banding.minhashes + 1, dtype=np.uint64)
    )
    masks = seeds.astype(np.uint32)[:, None]
    factors = (seeds >> 32 | 1).astype(np.uint32)[:, None]
    signatures = np.full((len(texts), len(seeds)), 2**32 - 1, np.uint32)
    sizes, digests = [], []
    for signature, text in zip(signatures, texts.to_pylist(), strict=True):
        shingles = similarity.shingles(text)
        sizes.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            hashes = (
                shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) ^ masks
            )
            hashes *= factors
            np.minimum(signature, hashes.min(axis=1), out=signature)

    half_keys = seeds[: banding.collections]
    for part in np.split(signatures, banding.minhashes, axis=1):
        half_keys = mix64(half_keys + part)
    sketches = zip(sizes, digests, half_keys.view(np.int64).tolist(), strict=True)
    return [(size, digest, keys if size else []) for size, digest, keys in sketches]
