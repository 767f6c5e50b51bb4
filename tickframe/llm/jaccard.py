"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Prune sets that have too many shingles found in no other document to reach the threshold, and
   deduplicate identical sets.
2. Partition the remaining sets into size-bounded groups of similar sets, each stored with the
   union of its shingles. These unions form the matrix that maps tokens to groups.
3. Exclude groups that share too few tokens with other groups from cross-group comparison. Among
   the rest, groups that share one of their members' rarest tokens become candidate pairs.
4. For each pair, use a set's overlap with the other group's union as an upper bound on its
   similarity to every member. Only sets that pass this filter are compared with the members.
5. Emit one row per linked set, rather than per pair of sets, and compute connected components.

Unless link counts are requested, each group is first compared with just one group that shares its
tokens. Further comparisons run only for sets that are still in different components, so the cost of
a large near-duplicate cluster scales with its size rather than its number of pairs.

Every filter uses an upper bound, so there are no false negatives. Shingles are compared by their
64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from tickframe.llm.components import connected_components
from tickframe.llm.corpus import (
    broadcast_if_small,
    filter_by_key,
    join_aggregate,
    join_lookup,
    trigger_shuffle_cleanup,
    row_key,
    stored,
    text_or_empty,
)
from tickframe.llm.shingles import Group, shingle_sets
from tickframe.llm.tasks import apply_arrow_udf, limit_arrow_batch_size
from tickframe.operators.skew import repartition_by_keys
from tickframe.schemas import INT, LONG, struct_of

MAX_GROUP_SETS = 512
MAX_GROUP_SHINGLES = 1 << 17

_LONG_ARRAY = ArrayType(LONG)
_PROFILE_SCHEMA = struct_of(
    n_shingles=LONG, digest=BinaryType(), landmarks=_LONG_ARRAY, witnesses=_LONG_ARRAY
)
_GROUP_SCHEMA = struct_of(
    group=LONG,
    sets=_LONG_ARRAY,
    copies=_LONG_ARRAY,
    union=_LONG_ARRAY,
    entries=ArrayType(INT),
    sizes=_LONG_ARRAY,
)
_PROBE_SCHEMA = struct_of(group=LONG, label=LONG, token=LONG)
_LINK_SCHEMA = struct_of(set=LONG, peer=LONG, n_links=LONG)

# The first shingle hash above each pivot is a MinHash value (``landmarks``); similar sets share them.
_MINHASH_PIVOTS = np.array([-2, -1, 0, 1]) << 62
# Fraction of the hash range checked for exclusive tokens, on top of the fraction allowed to differ.
_PREFIX_MARGIN = Fraction(1, 8)


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    max_group_sets: int = MAX_GROUP_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two rows are linked if the Jaccard similarity of their full texts is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component. ``count_links`` adds ``n_links``,
    the number of directly linked rows including exact duplicates, which requires comparing all
    groups of a near-duplicate cluster.

    A text that is null or has no words has no shingles and is never linked. Repeated rows count as
    exact duplicates. Rows with duplicate or null ids are each compared by their own text, and a
    component with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    assignments = _assign_components(
        docs, words, threshold, max_group_sets, count_links
    )
    linked = assignments.where(col("n_links") > 0)
    min_doc_ids = linked.groupBy("component").agg(F.min("doc.doc_id").alias("smallest"))
    component_id = coalesce("smallest", "doc.doc_id").alias("component_id")
    labelled = assignments.join(
        broadcast_if_small(stored(min_doc_ids, "class-names")), "component", "left"
    )
    return labelled.select(
        "doc.doc_id", "n_shingles", component_id, *["n_links"] * count_links
    )


def keep_one_per_class(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping each component's row with the smallest id (nulls last) unchanged."""
    linked = _assign_components(docs, words, threshold, MAX_GROUP_SETS, False).where(
        col("n_links") > 0
    )
    sort_key = struct(col("doc.doc_id").isNull(), "doc")
    representatives = linked.groupBy("component").agg(
        min_by("doc", sort_key).alias("first")
    )
    doc_counts = join_aggregate(
        linked.groupBy("component", "doc").count(), representatives, "component"
    )
    is_representative = col("doc") == col("first")
    duplicate_keys = stored(
        doc_counts.where(~is_representative | (col("count") > 1)), "contested"
    )
    # Text only needs to be shuffled for representatives that are themselves repeated rows.
    repeated = filter_by_key(docs, duplicate_keys.where(is_representative), "semi")
    return filter_by_key(docs, duplicate_keys, "anti").union(
        repeated.dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame,
    words: int,
    threshold: float,
    max_group_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, ``n_links`` and ``component`` label.

    Without ``count_links``, ``n_links`` only indicates whether the row has any links.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key().alias("doc"), text_or_empty().alias("text"))
    profiles = stored(_build_set_profiles(texts, words, exact_threshold), "profiles")
    sets = stored(
        _deduplicate_sets(_filter_candidate_rows(profiles, exact_threshold)), "sets"
    )
    trigger_shuffle_cleanup(docs.sparkSession)
    groups = stored(_build_groups(texts, sets, words, max_group_sets), "groups")
    multi_set_groups = groups.where(F.size("sets") > 1).select(
        struct("*").alias("asking")
    )
    candidate_groups = _filter_cross_group_candidates(groups, exact_threshold)
    intra_group_links = stored(
        _find_links(multi_set_groups, exact_threshold), "inner-links"
    )
    trigger_shuffle_cleanup(docs.sparkSession)
    if count_links:
        candidate_groups = stored(candidate_groups, "outgoing")
        labelled_by_group = candidate_groups.withColumn(
            "sets", array_repeat("group", F.size("sets"))
        )
        group_pairs = _meetings(
            candidate_groups,
            _remaining_candidate_pairs(
                _build_probes(labelled_by_group, exact_threshold)
            ),
        )
        links = intra_group_links.union(
            stored(_find_links(group_pairs, exact_threshold), "outer-links")
        )
        roots = connected_components(links.select("set", "peer"))
    else:
        roots = _merge_components(
            candidate_groups, intra_group_links.select("set", "peer"), exact_threshold
        )
        endpoints = explode(array("node", "root")).alias("set")
        links = roots.select(endpoints, lit(1).alias("n_links"))

    set_summary = (
        sets.select("set", "digest", (col("copies") - 1).alias("n_links"))
        .unionByName(links.drop("peer"), allowMissingColumns=True)
        .unionByName(roots.withColumnRenamed("node", "set"), allowMissingColumns=True)
        .groupBy("set")
        .agg(F.max("digest"), F.sum("n_links"), coalesce(F.max("root"), "set"))
        .toDF("set", "digest", "n_links", "root")
    )
    assignments = profiles.join(set_summary, "digest", "left").select(
        "doc",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("root", "serial").alias("component"),
    )
    return stored(assignments, "linked-rows")


def _build_set_profiles(texts: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Assign each row a unique ``serial`` and summarise its shingle set.

    ``witnesses`` holds the lowest hashes, which are used for prefix filtering.
    """
    prefix_fraction = min(1 - threshold + _PREFIX_MARGIN, 1)
    max_prefix_hash = int(prefix_fraction * (2**64 - 1)) - 2**63
    arrow_type = pa.struct(to_arrow_schema(_PROFILE_SCHEMA))

    def build_profile(shingles: np.ndarray) -> tuple:
        pivot_indices = shingles.searchsorted(_MINHASH_PIVOTS)
        signature = shingles.take(pivot_indices, mode="wrap") if len(shingles) else []
        prefix = shingles[: shingles.searchsorted(max_prefix_hash, side="right")]
        return len(shingles), xxhash.xxh3_128_digest(shingles), signature, prefix

    def profile_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(build_profile, shingle_sets(batch, words)), arrow_type)

    profiled = texts.select(
        "doc",
        apply_arrow_udf(profile_batch, _PROFILE_SCHEMA, col("text")).alias("profile"),
    )
    return profiled.select(
        monotonically_increasing_id().alias("serial"), "doc", "profile.*"
    )


def _filter_candidate_rows(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep rows that can still reach the threshold after excluding prefix tokens unique to them."""
    size = col("n_shingles")
    max_overlap = size - coalesce("n_private", lit(0))
    return profiles.join(
        _count_exclusive_tokens(profiles, "serial", "witnesses"), "serial", "left"
    ).where(
        (size > 0) & (max_overlap * threshold.denominator >= size * threshold.numerator)
    )


def _count_exclusive_tokens(df: DataFrame, key_col: str, tokens: str) -> DataFrame:
    """Count the ``tokens`` that appear in no other row, as ``n_private`` per ``key_col``."""
    return (
        df.select(key_col, explode(tokens).alias("token"))
        .groupBy("token")
        .agg(F.max(key_col).alias(key_col), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy(key_col)
        .agg(count("*").alias("n_private"))
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its most common MinHash value as blocking key ``family``.

    An edit can remove any single MinHash value, but members of a large near-duplicate cluster then
    share another.
    """
    sets = profiles.groupBy("digest").agg(
        F.min("serial").alias("set"),
        count("*").alias("copies"),
        any_value("doc").alias("doc"),
        any_value("landmarks").alias("landmarks"),
    )
    exploded = stored(sets, "distinct-sets").withColumn(
        "landmark", explode("landmarks")
    )
    blocking_key = max_by("landmark", struct("count", "landmark")).alias("family")
    with_counts = join_aggregate(
        exploded, exploded.groupBy("landmark").count(), "landmark"
    )
    return with_counts.groupBy(*sets.columns).agg(blocking_key)


def _build_groups(
    texts: DataFrame, sets: DataFrame, words: int, max_group_sets: int
) -> DataFrame:
    """Split sets that share a blocking key into bounded groups. Large blocks span multiple tasks."""
    arrow_schema = to_arrow_schema(_GROUP_SCHEMA)

    def serialize_group(members: list[tuple]) -> dict:
        _, set_ids, copies, shingles = zip(*members)
        return {
            "group": set_ids[0],
            "sets": set_ids,
            "copies": copies,
            **vars(Group.of(shingles)),
        }

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, shingle_count = [], 0
        for batch in batches:
            completed_groups = []
            keys = [
                batch[col_name].to_pylist() for col_name in ("family", "set", "copies")
            ]
            for blocking_key, set_id, copies, shingles in zip(
                *keys, shingle_sets(batch["text"], words)
            ):
                if members and set_id == members[-1][1]:
                    continue
                is_full = (
                    len(members) >= max_group_sets
                    or shingle_count >= MAX_GROUP_SHINGLES
                )
                if members and (is_full or blocking_key != members[-1][0]):
                    completed_groups.append(serialize_group(members))
                    members, shingle_count = [], 0
                members.append((blocking_key, set_id, copies, shingles))
                shingle_count += len(shingles)
            yield pa.RecordBatch.from_pylist(completed_groups, arrow_schema)
        if members:
            yield pa.RecordBatch.from_pylist([serialize_group(members)], arrow_schema)

    # Duplicate rows match more than once in the join. Sorting makes them adjacent so they are skipped above.
    sort_cols = ["family", "landmarks", "set"]
    return (
        join_lookup(texts, sets.drop("digest"), "doc")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("family", "set", "copies", "text")
        .mapInArrow(group_partition, _GROUP_SCHEMA)
    )


def _filter_cross_group_candidates(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep groups that share enough tokens with all other groups combined to allow a cross-group link."""
    size_cols = [F.size("union").alias("width"), array_min("sizes").alias("least")]
    group_sizes = groups.select("group", *size_cols)
    max_overlap = col("width") - coalesce("n_private", lit(0))
    with_counts = group_sizes.join(
        _count_exclusive_tokens(groups, "group", "union"), "group", "left"
    )
    candidates = with_counts.where(
        max_overlap * threshold.denominator >= col("least") * threshold.numerator
    )
    candidates = broadcast_if_small(
        stored(candidates.select("group"), "outgoing-names")
    )
    return groups.join(candidates, "group", "semi")


def _merge_components(
    groups: DataFrame, intra_group_links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute connected components over all sets, given each set's smallest ``peer`` within its group."""
    members = groups.select("group", posexplode("sets").alias("place", "set"))
    indexed_label = struct("place", coalesce("peer", "set").alias("label"))
    labels = sort_array(collect_list(indexed_label))["label"].alias("sets")
    group_labels = (
        members.join(intra_group_links, "set", "left").groupBy("group").agg(labels)
    )
    labelled = stored(
        groups.drop("sets").join(stored(group_labels, "peers"), "group"), "labelled"
    )

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _find_links(_meetings(labelled, pairs), threshold).select("set", "peer")

    probes = _build_probes(labelled, threshold)
    roots = connected_components(
        intra_group_links.union(find_edges(_initial_candidate_pairs(probes)))
    )
    relabelled = probes.join(roots.toDF("label", "root"), "label", "left")
    relabelled = relabelled.select(
        "group", coalesce("root", "label").alias("label"), "token"
    )
    pairs = _remaining_candidate_pairs(relabelled)
    return (
        roots
        if pairs.isEmpty()
        else connected_components(roots.union(find_edges(pairs)))
    )


def _build_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tokens used to find candidate links for each group and each ``label`` in its ``sets``."""
    group_tokens = groups.select("group", explode("union").alias("token"))
    token_counts = group_tokens.groupBy("token").count().where(col("count") > 1)
    shared_col = collect_list(struct("token", "count")).alias("shared")
    shared_by_group = (
        join_aggregate(group_tokens, token_counts, "token")
        .groupBy("group")
        .agg(shared_col)
    )
    groups_with_counts = groups.join(shared_by_group, "group")

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_probes = []
            for row in batch.to_struct_array():
                group = _deserialize_group(row)
                shared_tokens = row["shared"].values
                frequencies = np.ones(len(group.union), np.int64)
                frequencies[group.union.searchsorted(shared_tokens.field("token"))] = (
                    shared_tokens.field("count")
                )
                batch_probes.append(
                    group.probes(frequencies, *_extract_arrays(row, "sets"), threshold)
                )
            group_ids = (
                batch["group"]
                .to_numpy()
                .repeat([probes.shape[1] for probes in batch_probes])
            )
            yield pa.record_batch(
                [group_ids, *np.hstack(batch_probes)], _PROBE_SCHEMA.names
            )

    return stored(
        groups_with_counts.drop("copies").mapInArrow(generate_probes, _PROBE_SCHEMA),
        "probes",
    )


def _initial_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Pair each group and label with the lowest-id group that shares its most frequent token."""
    token_stats = probes.groupBy("token").agg(
        count("*").alias("held"), F.min("group").alias("first")
    )
    candidates = join_aggregate(probes, token_stats, "token").where("first < group")
    target_group = max_by("first", struct("held", "token")).alias("partner")
    return stored(
        candidates.groupBy("group", "label").agg(target_group).drop("label").distinct(),
        "pairs",
    )


def _remaining_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Return the distinct group pairs that may contain a link between different labels."""
    unique_label = when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    group_tokens = stored(
        probes.groupBy("token", "group").agg(unique_label), "held-tokens"
    )
    # Two different labels cannot both be a token's most common one, so omit it from the query side.
    label_counts = group_tokens.dropna().groupBy("token", "label").count()
    top_labels = label_counts.groupBy("token").agg(
        F.max(struct("count", "label"))["label"].alias("usual")
    )
    queries = join_aggregate(group_tokens, top_labels, "token", "left").where(
        "(label = usual) IS NOT TRUE"
    )
    pairs = (
        queries.join(group_tokens.toDF("token", "other", "other_label"), "token")
        .where(
            "(label = other_label) IS NOT TRUE AND (group < other OR other_label = usual)"
        )
        .select(
            least("group", "other").alias("low"),
            greatest("group", "other").alias("high"),
        )
    )
    return stored(pairs.distinct(), "pairs")


def _meetings(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join stored id pairs to their query (``asking``) and target (``asked``) groups.

    Only groups referenced by ``pairs`` are shuffled.
    """
    joined = repartition_by_keys(pairs.toDF("query", "target"), "query", "target")
    for join_key, struct_col in (("query", "asking"), ("target", "asked")):
        group_structs = groups.select("group", struct("*")).toDF(join_key, struct_col)
        group_ids = pairs.toDF("query", "target").select(join_key)
        joined = joined.join(
            join_lookup(group_structs, group_ids, join_key, "semi"), join_key
        )
    return joined.select("asking", "asked")


def _find_links(comparisons: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a ``peer`` and ``n_links`` for each set linked within a group or across a group pair."""

    def compare_groups(
        query: pa.StructScalar, other: pa.StructScalar | None = None
    ) -> np.ndarray:
        query_group = _deserialize_group(query)
        is_self_join = other is None
        target = query if is_self_join else other
        adjacency = query_group.links(
            query_group if is_self_join else _deserialize_group(target), threshold
        )
        (rows, row_copies), (columns, column_copies) = (
            _extract_arrays(side, "sets", "copies") for side in (query, target)
        )
        same_set = rows[:, None] == columns
        row_peers, column_peers = _min_reachable_labels(
            adjacency | same_set, rows, columns
        )
        links = np.array([rows, row_peers, adjacency @ column_copies])
        if not is_self_join:
            links = np.hstack([links, [columns, column_peers, row_copies @ adjacency]])
        return links[:, links[2] > 0]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.hstack(list(map(compare_groups, *batch.columns)))),
                _LINK_SCHEMA.names,
            )

    return comparisons.mapInArrow(compare_batches, _LINK_SCHEMA)


def _min_reachable_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate labels to find the smallest one reachable from each row and column of ``adjacency``."""
    while True:
        min_labels = (
            np.where(adjacency, columns, rows[:, None]).min(axis=1).clip(max=rows)
        )
        columns = (
            np.where(adjacency, min_labels[:, None], columns)
            .min(axis=0)
            .clip(max=columns)
        )
        if not (adjacency & (min_labels[:, None] != columns)).any():
            return min_labels, columns
        rows = min_labels


def _deserialize_group(row: pa.StructScalar) -> Group:
    return Group(*_extract_arrays(row, "union", "entries", "sizes"))


def _extract_arrays(row: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [row[name].values.to_numpy() for name in names]
