"""Group documents by an exact similarity join on their spot signatures, using only DataFrame operations.

Two similar sets fall in the same or adjacent length partitions and share one of their rarest signatures. Each such
(partition, signature) pair keys a posting list in an inverted index. Members are first compared with the shortest
member of their list, which merges a near-duplicate group with one comparison per member. After that, only members of
different groups are compared, using the prefix and positional filters of Xiao et al. (2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    row_number,
    size,
    struct,
    xxhash64,
)

from learnspark.llm.components import connected_components, label_duplicate_groups
from learnspark.llm.frames import salted_join
from learnspark.llm.spot_signatures import (
    SpotSettings,
    digest,
    fingerprint_documents,
    length_partition,
    pruned_jaccard,
)
from learnspark.session import materialize_and_free_shuffle

MIN_SIMILARITY = 0.8
_ROUNDING_TOLERANCE = 1e-9


def _build_inverted_index(originals: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index over each document's rarest signatures.

    The columns are `list` (the posting list key), `node`, `size` (of the signature set) and `left` (the number of
    signatures remaining in rarest-first order, including this one).
    """
    entries = originals.select(
        "node",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_counts = materialize_and_free_shuffle(
        entries.groupBy("signature").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    with_counts = salted_join(
        entries, shared_counts, ["signature"], "node", counts=shared_counts
    )
    ranked = with_counts.withColumn("left", row_number().over(frequency_window))
    # Prefix filter: if a pair's rarest shared signature came any later, too few would remain to reach the threshold.
    prefixes = ranked.filter(
        col("left") >= threshold * col("size") - _ROUNDING_TOLERANCE
    )
    partition = length_partition(col("size"), threshold)
    list_keys = array(
        xxhash64(partition, "signature"), xxhash64(partition + 1, "signature")
    )
    return prefixes.select(explode(list_keys).alias("list"), "node", "size", "left")


def _verified(
    candidates: DataFrame, originals: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate (`node`, `other`) pairs whose Jaccard similarity is at least `threshold`."""
    pairs = materialize_and_free_shuffle(candidates.select("node", "other").distinct())
    with_node_signatures = salted_join(
        pairs, originals.select("node", "signatures"), ["node"], "other"
    )
    other_signatures = originals.selectExpr("node as other", "signatures as others")
    signature_pairs = salted_join(
        with_node_signatures,
        other_signatures,
        ["other"],
        "node",
        counts=pairs.groupBy("other").count(),
    )
    matches = signature_pairs.filter(
        pruned_jaccard(col("signatures"), col("others"), threshold) >= threshold
    )
    return matches.select("node", "other")


def _filter_prefix_entries(index: DataFrame, threshold: float) -> DataFrame:
    """Keep the index entries that can be the shorter side of a pair. Pages that share only a template have none."""
    return index.filter(
        col("left")
        >= 2 * threshold / (1 + threshold) * col("size") - _ROUNDING_TOLERANCE
    )


def _pair_with_representatives(index: DataFrame, threshold: float) -> DataFrame:
    representatives = (
        _filter_prefix_entries(index, threshold)
        .groupBy("list")
        .agg(F.min(struct("size", "node"))["node"].alias("other"))
    )
    return salted_join(index, representatives, ["list"], "node").filter("node != other")


def _find_cross_group_candidates(
    index: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs from different groups that share a posting list and pass the positional filter."""
    labelled = index.join(components, "node", "left").withColumn(
        "group", coalesce("component", "node")
    )
    members = materialize_and_free_shuffle(
        labelled.select("list", "node", "size", "left", "group")
    )
    targets = _filter_prefix_entries(members, threshold).toDF(
        "list", "other", "other_size", "other_left", "rival"
    )
    probes = salted_join(
        members, targets.select("list", "rival").distinct(), ["list"], "node"
    ).filter("rival != group")
    pairs = salted_join(probes, targets, ["list", "rival"], "node").filter(
        "other_size <= size"
    )
    min_overlap = threshold / (1 + threshold) * (col("size") + col("other_size"))
    return pairs.filter(
        least("left", "other_left") >= min_overlap - _ROUNDING_TOLERANCE
    )


def find_similar_groups(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    settings: SpotSettings = SpotSettings(),
) -> DataFrame:
    """Return `doc_id`, a `fingerprint` digest and `component_id` (the smallest id in the component) for each row.

    Documents match if their Jaccard similarity is at least `threshold`. Identical fingerprints, such as those of null
    and empty texts, are deduplicated before the search. Rows that share an id are treated as one document. Rows with
    a null id match nothing and have a null component. Other columns are ignored, and empty input produces an empty
    result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    fingerprints = materialize_and_free_shuffle(
        fingerprint_documents(docs, settings).withColumn(
            "fingerprint", digest(col("signatures"))
        )
    )
    distinct = fingerprints.groupBy("fingerprint", "signatures").agg(
        expr("min(doc_id) node"), expr("count(*) count")
    )
    originals = materialize_and_free_shuffle(distinct.filter("node is not null"))
    index = materialize_and_free_shuffle(_build_inverted_index(originals, threshold))
    initial_components = connected_components(
        _verified(_pair_with_representatives(index, threshold), originals, threshold),
        "node",
        "other",
    )
    cross_group_edges = _verified(
        _find_cross_group_candidates(index, initial_components, threshold),
        originals,
        threshold,
    )
    components = connected_components(
        cross_group_edges.union(initial_components), "node", "other"
    )
    labelled = label_duplicate_groups(
        fingerprints.drop("signatures"), "fingerprint", originals, components
    )
    return labelled.select("doc_id", "fingerprint", "component_id")
