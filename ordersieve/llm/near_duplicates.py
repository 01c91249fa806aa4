"""Cluster near-duplicate documents using circulant MinHash, LSH banding, and exact Jaccard verification.

Buckets are neither capped in size nor expanded into all pairs:

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Each bucket member is compared with the bucket's leader (smallest ID), and matches are merged into
   connected components. This resolves a duplicate group of any size with a few comparisons per member.
3. If a bucket's other members still span multiple components, an edge may be missing. Members that
   share too few shingles with other components are pruned; the rest are compared exactly,
   in tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.batches import make_vectorised_udf
from ordersieve.llm.circulant import SKETCH_SCHEMA, SimilarityConfig
from ordersieve.llm.corpus import (
    get_null_id_rows,
    sanitize_text,
    deduplicate_by_id,
    filter_by_ids,
    exclude_ids,
)
from ordersieve.llm.set_tiles import SHINGLES_PER_TILE, links_between_components
from ordersieve.operators.components import connected_components
from ordersieve.operators.lookup import LookupJoin, join_dimension
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage

DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the cluster's smallest ID) and ``kept``.

    A text shorter than the shingle size yields a single shingle of all its words. Null texts and texts without
    words have no shingles and match nothing. The similarity threshold is inclusive. Rows with a null ID are
    dropped, duplicate IDs are resolved by keeping the minimum text, and other columns are ignored.
    """
    sketches, duplicates = _compute_components(
        deduplicate_by_id(documents.select("doc_id", "text")), similarity, tile_shingles
    )
    clusters = _with_component(sketches.select("doc_id", "n_shingles"), duplicates)
    return clusters.toDF("doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one full row per ``cluster_near_duplicates`` cluster. Rows with a null ID pass through unchanged."""
    unique_docs = deduplicate_by_id(documents)
    _, duplicates = _compute_components(
        unique_docs.select("doc_id", "text"), similarity, SHINGLES_PER_TILE
    )
    return exclude_ids(unique_docs, duplicates.select("node")).unionByName(
        get_null_id_rows(documents)
    )


def _compute_components(
    texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return all sketches, and the ``component`` of each ``node`` that is not its cluster's representative."""
    sketch = make_vectorised_udf(similarity.sketches, SKETCH_SCHEMA)(
        sanitize_text()
    ).alias("sketch")
    sketches = stage(
        texts.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
    )
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_duplicates = _link_to_min_doc_id(
        non_empty.select("doc_id", "fingerprint"), "fingerprint"
    ).select("doc_id", "leader")
    distinct = exclude_ids(non_empty, exact_duplicates.select("doc_id"))
    bucket_members = _link_to_min_doc_id(
        distinct.select("doc_id", F.explode("buckets").alias("bucket")), "bucket"
    )

    pairs = stage(bucket_members.select("doc_id", "leader").distinct(), "candidates")
    candidate_texts = filter_by_ids(
        texts, pairs.select(F.explode(F.array("doc_id", "leader"))).distinct()
    )
    shingles = make_vectorised_udf(similarity.shingle_sets, "array<long>")(
        sanitize_text()
    ).alias("shingles")
    shingle_sets = stage(candidate_texts.select("doc_id", shingles), "shingle-sets")
    components = stage(
        connected_components(_verify_candidate_pairs(pairs, shingle_sets, similarity)),
        "components",
    )

    merge_candidates = _find_merge_candidates(
        _with_component(bucket_members.drop("leader"), components),
        shingle_sets,
        similarity,
    )
    if merge_candidates is not None:
        merged = connected_components(
            links_between_components(
                merge_candidates, shingle_sets, similarity, tile_shingles
            )
        )
        components = _compose_component_maps(components, merged)
    duplicates = _compose_component_maps(exact_duplicates, components).filter(
        F.col("node") != F.col("component")
    )
    return sketches, stage(duplicates, "duplicates")


def _link_to_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Add the minimum ``doc_id`` per ``key`` as ``leader``, and drop the leaders' own rows."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = stage(
        groups.filter(F.col("leader") < F.col("last")).drop("last"), "leaders"
    )
    with_leader = join_dimension(df, leaders, key, "inner", spread_by="doc_id")
    return stage(with_leader.filter(F.col("doc_id") != F.col("leader")), "followers")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = []
            for doc_shingles, leader_shingles in zip(
                batch["shingles"], batch["leader_shingles"], strict=True
            ):
                intersection = np.intersect1d(
                    doc_shingles.values.to_numpy(),
                    leader_shingles.values.to_numpy(),
                    assume_unique=True,
                )
                is_similar.append(
                    similarity.holds(
                        len(intersection), len(doc_shingles), len(leader_shingles)
                    )
                )
            yield batch.select(["doc_id", "leader"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    with_leader_shingles = LookupJoin.shuffled(pairs, "leader").join(
        pairs, shingle_sets.toDF("leader", "leader_shingles"), "inner", "doc_id"
    )
    return with_leader_shingles.join(shingle_sets, "doc_id").mapInArrow(
        filter_similar_pairs, pairs.schema
    )


def _find_merge_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return documents that may match another component, with their ``cluster`` of shared buckets, or None if none do."""
    unresolved = _filter_cross_component_buckets(members)
    if unresolved.isEmpty():
        return None
    unresolved_docs = stage(
        unresolved.select("doc_id", "component").distinct(), "suspects"
    )
    shingles = shingle_sets.join(broadcast_if_small(unresolved_docs), "doc_id").select(
        "doc_id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = LookupJoin.shuffled(shingles, "shingle").join(
        shingles, _find_cross_component_keys(shingles, "shingle"), "left_semi", "doc_id"
    )
    # Boilerplate puts otherwise unrelated documents in the same bucket; the overlap threshold prunes them.
    overlap_counts = shared_shingles.groupBy("doc_id", "component", "size").count()
    candidates = stage(
        overlap_counts.filter(
            100 * F.col("count") >= similarity.percent * F.col("size").cast("long")
        ),
        "rivals",
    )
    unresolved = _filter_cross_component_buckets(
        filter_by_ids(unresolved, candidates.select("doc_id"))
    )
    if unresolved.isEmpty():
        return None
    clusters = connected_components(
        _link_to_min_doc_id(unresolved, "bucket").select("doc_id", "leader")
    )
    return stage(
        candidates.drop("count").join(clusters.toDF("doc_id", "cluster"), "doc_id"),
        "clusters",
    )


def _find_cross_component_keys(members: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component."""
    key_flags = members.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return key_flags.filter("mixed").select(key)


def _filter_cross_component_buckets(members: DataFrame) -> DataFrame:
    buckets = stage(_find_cross_component_keys(members, "bucket"), "mixed-buckets")
    return stage(
        join_dimension(members, buckets, "bucket", "left_semi", spread_by="doc_id"),
        "contested",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(
        broadcast_if_small(components.toDF("doc_id", "component")), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _compose_component_maps(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings. ``later`` only remaps nodes that ``earlier`` leaves unchanged."""
    remapped = earlier.toDF("node", "via").filter(F.col("node") != F.col("via"))
    composed = join_dimension(
        remapped, later.toDF("via", "component"), "via", "left", spread_by="node"
    )
    return composed.select(
        "node", F.coalesce("component", "via").alias("component")
    ).unionByName(later)
