"""Merkle manifest of a corpus, with one root hash and an inclusion proof for each row.

Each source has a tree over its rows, and a top tree combines their roots. A tree is stored as a log
of its nodes in postorder. Trees are built in aligned tiles of a few thousand nodes, so a source of
any size is distributed across tasks, and each task computes node positions without coordination.

Proofs are extracted top-down. Each tile receives the proof of its root as a single row and extends
it with the siblings at the computed positions, so texts and per-row proofs are never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    substr,
    when,
)
from pyspark.sql.types import ArrayType

from tickframe.functions.clock import floor_div
from tickframe.llm.corpus import stored
from tickframe.llm.postorder import ARITY, Node, append_nodes, extract_proofs, position
from tickframe.llm.tasks import stream_groups
from tickframe.operators.skew import join_lookup, with_row_numbers
from tickframe.schemas import INT, LONG, STRING, struct_of
from tickframe.sources.folders import Folder, escape_glob

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = ArrayType(struct_of(left=STRING, right=STRING))
# A leaf represents a ``doc_id`` or, in the top tree, a ``subtree`` of the given height.
_SUBJECT_SCHEMA = struct_of(doc_id=LONG, subtree=STRING, subtree_height=INT)
LOG_SCHEMA = struct_of(
    struct_of(tree=STRING, position=LONG, level=INT, last_leaf=LONG, digest=STRING),
    _SUBJECT_SCHEMA,
)

# Source trees are named "+<source>", or "" for a null source, so names preserve source sort order.
_TOP_TREE = "*"
_TILE_KEY = ["tree", "tile"]
_PASSTHROUGH_SCHEMA = struct_of(_SUBJECT_SCHEMA, digest=STRING, found=STRING)
_PROOF_ROW_SCHEMA = struct_of(
    struct_of(tree=STRING, node_no=LONG, proof=PROOF_TYPE, subroot=STRING),
    _PASSTHROUGH_SCHEMA,
)
_PROOFS_PER_BATCH = 256
_METADATA_NAME = "_manifest"


def leaf_digest() -> Column:
    """Return the SHA-256 digest of a row's ``LEAF_FIELDS``.

    Each field is encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null.
    """
    values = [col(name).cast(STRING) for name in LEAF_FIELDS]
    encoded = [
        concat(octet_length(value).cast(STRING), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in encoded]), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its ``PROOF_TYPE`` proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def write_manifest(docs: DataFrame, path: str, tile_levels: int = 3) -> "Manifest":
    """Hash every row of ``docs`` in full and write the node logs to the new directory ``path``.

    A source's leaves are sorted by ``doc_id``, nulls first, then by digest; duplicate rows get
    separate leaves. Sources are sorted bytewise, nulls first. Null and empty fields hash
    differently, other columns are ignored, and empty input has no root. Each tile is built from up
    to ``16**tile_levels`` nodes; the tile size does not affect digests or positions.
    """
    folder = Folder(docs.sparkSession, path)
    if tile_levels < 1:
        raise ValueError("A tile has at least one level")
    if folder.count("*"):
        raise FileExistsError(f"{path} is not empty")
    leaves = docs.select(
        _tree_name().alias("tree"), "doc_id", leaf_digest().alias("digest")
    )
    order_by = ["doc_id", "digest"]
    roots, tiers = _write_trees(
        stored(leaves, "leaves"), order_by, f"{path}/sources", tile_levels
    )
    subroots = roots.select(
        lit(_TOP_TREE).alias("tree"),
        col("tree").alias("subtree"),
        col("level").alias("subtree_height"),
        "digest",
    )
    top_root, top_tiers = _write_trees(
        subroots, ["subtree"], f"{path}/top", tile_levels
    )
    (root,) = top_root.agg(F.max("digest")).first()
    layout = {"tile_levels": tile_levels, "tiers": {"sources": tiers, "top": top_tiers}}
    folder.write_record(_METADATA_NAME, {"root": root, **layout})
    return Manifest(docs.sparkSession, path)


class Manifest:
    """Reader for a manifest completed by ``write_manifest``. ``root`` is the digest to publish."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        metadata = Folder(spark, path).read_record(_METADATA_NAME)
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no complete manifest")
        self.spark, self.path = spark, path
        self.root: str | None = metadata["root"]
        self._tile_levels = metadata["tile_levels"]
        self._tiers = metadata["tiers"]

    def log(self) -> DataFrame:
        """Return all nodes as ``LOG_SCHEMA`` rows. Positions in each tree are contiguous from 0."""
        tiers = [
            self._tier(part, i)
            for part, n_tiers in self._tiers.items()
            for i in range(n_tiers)
        ]
        return reduce(DataFrame.union, tiers)

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for all rows, or only for ``doc_ids`` if given.

        Output columns: ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``proof``. A proof has one
        step per level from the leaf to the root; both sides of a step are empty for a node without
        siblings. Only the tiles that contain the requested rows are processed.
        """
        leaves = self._leaves()
        if doc_ids is None:
            return self._prove(leaves).drop("found")
        requested_ids = doc_ids.select("doc_id").distinct()
        tiles = (
            self._tiled(leaves.join(requested_ids, "doc_id"), 0)
            .select(_TILE_KEY)
            .distinct()
        )
        flagged = leaves.join(
            requested_ids.withColumn("found", lit("")), "doc_id", "left"
        )
        return (
            self._prove(flagged, stored(tiles, "tiles"))
            .filter("found = ''")
            .drop("found")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify the current rows of ``docs`` against the manifest.

        Returns the columns of ``proofs`` plus ``folded_root``, the root recomputed from the current
        row, and ``verified``. Rows are matched on source and id. A missing row has a null root and
        fails verification. For duplicate ids, a leaf passes if any row still has its digest, and
        otherwise falls back to the smallest digest for that key.
        """
        current = stored(
            docs.select(_row_key(_tree_name()), leaf_digest().alias("digest")), "rows"
        )
        by_digest = current.select("digest", lit(True).alias("is_intact")).distinct()
        by_key = current.groupBy("key").agg(F.min("digest").alias("other"))
        leaves = self._leaves().select("*", _row_key(col("tree")))
        for lookup, key in ((by_digest, "digest"), (by_key, "key")):
            # Recomputing the join key forces a new shuffle, which lets AQE split skewed partitions.
            leaves = leaves.join(
                lookup.withColumn(key, substr(key, lit(1))), key, "left"
            )
        current_digest = when(col("is_intact"), col("digest")).otherwise(col("other"))
        return (
            self._prove(leaves.withColumn("found", current_digest))
            .withColumn("folded_root", root_from_proof(col("found"), col("proof")))
            .withColumn("verified", col("folded_root").eqNullSafe(self.root))
            .drop("found")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``source`` for the rows of ``docs`` that were added or changed."""
        rows = docs.select("doc_id", "source", leaf_digest().alias("digest")).distinct()
        return rows.join(self._leaves(), "digest", "left_anti").drop("digest")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``doc_id``, ``source`` and ``change`` for each row that differs from ``previous``.

        ``change`` is 'added', 'removed' or 'changed'; a row that moved between sources is removed
        from one and added to the other. Rows with the same source and id, including nulls, are
        reported once, even if only their count differs. No text is read, and leaves are compared
        only in tiles whose roots differ.
        """
        new_leaves = self._leaves_outside(previous).withColumn("surplus", lit(1))
        old_leaves = previous._leaves_outside(self).withColumn("surplus", lit(-1))
        change = when(F.min("surplus") > 0, "added").when(
            F.max("surplus") < 0, "removed"
        )
        return (
            new_leaves.union(old_leaves)
            .groupBy("doc_id", "tree", "digest")
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
            .groupBy("doc_id", _source_name())
            .agg(change.otherwise("changed").alias("change"))
        )

    def _leaves_outside(self, other: "Manifest") -> DataFrame:
        """Return the leaves of tiles that are missing or have a different root in ``other``."""
        tiles = self._tile_tops().join(
            other._tile_tops(), [*_TILE_KEY, "digest"], "left_anti"
        )
        leaves = self._tiled(self._leaves(), 0).select(*_TILE_KEY, "doc_id", "digest")
        return join_lookup(leaves, tiles.select(_TILE_KEY), _TILE_KEY, salts=1)

    def _tile_tops(self) -> DataFrame:
        nodes = _read_tier(self.spark, f"{self.path}/sources", 0)
        tile_roots = nodes.filter(
            isnull("position") | (col("level") == self._tile_levels)
        )
        return self._tiled(tile_roots, 0).select(*_TILE_KEY, "digest")

    def _tier(self, part: str, tier: int) -> DataFrame:
        return _read_tier(self.spark, f"{self.path}/{part}", tier).filter(
            isnotnull("position")
        )

    def _leaves(self) -> DataFrame:
        return self._tier("sources", 0).filter("level = 0")

    def _tiled(self, nodes: DataFrame, tier: int) -> DataFrame:
        return _with_tile(nodes, tier, self._tile_levels)

    def _prove(self, leaves: DataFrame, tiles: DataFrame | None = None) -> DataFrame:
        """Generate proofs for the source trees' ``leaves``, optionally restricted to ``tiles``."""
        root_cols = ["tree", col("node_no").alias("tile"), "proof", "subroot"]
        tile_roots = None
        for tier in reversed(range(self._tiers["top"])):
            subroots = stored(
                self._extend(self._siblings("top", tier), tile_roots, tier), "subroots"
            )
            tile_roots = subroots.select(root_cols)

        def get_source_roots(tier: int) -> DataFrame:
            in_tier = subroots.filter(
                floor_div(col("subtree_height"), self._tile_levels) == tier
            )
            return in_tier.select("subtree", lit(0), "proof", "digest")

        tile_roots = tile_roots.limit(0)
        for tier in range(self._tiers["sources"] - 1, 0, -1):
            nodes = self._siblings("sources", tier)
            tile_roots = self._extend(
                nodes, tile_roots.union(get_source_roots(tier)), tier
            ).select(root_cols)
        tile_roots, internal_nodes = tile_roots.union(
            get_source_roots(0)
        ), self._siblings("sources", 0).filter("level > 0")
        nodes = self._tiled(leaves, 0).unionByName(
            internal_nodes, allowMissingColumns=True
        )
        if tiles is not None:
            nodes, tile_roots = (
                df.join(tiles, _TILE_KEY, "left_semi") for df in (nodes, tile_roots)
            )
        return self._extend(nodes, tile_roots, 0).select(
            "doc_id",
            _source_name(),
            col("digest").alias("leaf"),
            "subroot",
            "proof",
            "found",
        )

    def _siblings(self, part: str, tier: int) -> DataFrame:
        """Return the nodes in a tier's tiles. The bottom level is read from the tier below."""
        logs = [self._tier(part, i) for i in range(max(tier - 1, 0), tier + 1)]
        is_in_tier = floor_div(col("level"), self._tile_levels) == tier
        return self._tiled(reduce(DataFrame.union, logs).filter(is_in_tier), tier)

    def _extend(
        self, nodes: DataFrame, tile_roots: DataFrame | None, tier: int
    ) -> DataFrame:
        """Extend the proof of each tile's root down to the tile's bottom-level nodes."""
        null_cols = {
            name: lit(None).cast(_PROOF_ROW_SCHEMA[name].dataType)
            for name in _PROOF_ROW_SCHEMA.names
        }
        df = (
            nodes
            if tile_roots is None
            else nodes.unionByName(tile_roots, allowMissingColumns=True)
        )
        df = df.withColumns(
            {name: null_cols[name] for name in null_cols if name not in df.columns}
        )
        df = df.select(
            *_TILE_KEY,
            "position",
            "level",
            "last_leaf",
            "proof",
            "subroot",
            *_PASSTHROUGH_SCHEMA.names,
        )
        proof_fn = partial(
            _generate_tile_proofs, tier * self._tile_levels, self._tile_levels
        )
        return stream_groups(
            df, _TILE_KEY, ["position"], proof_fn, _PROOF_ROW_SCHEMA, _PROOFS_PER_BATCH
        )


def _tree_name() -> Column:
    return coalesce(concat(lit("+"), "source"), lit(""))


def _source_name() -> Column:
    return when(col("tree") != "", substr("tree", lit(2))).alias("source")


def _row_key(tree: Column) -> Column:
    return concat_ws("", col("doc_id").cast(STRING), tree).alias("key")


def _with_tile(nodes: DataFrame, tier: int, tile_levels: int) -> DataFrame:
    leaves_per_tile = ARITY ** (tile_levels * (tier + 1))
    return nodes.withColumn("tile", floor_div(col("last_leaf"), leaves_per_tile))


def _read_tier(spark: SparkSession, path: str, tier: int) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(escape_glob(f"{path}/tier-{tier}"))


def _write_trees(
    leaves: DataFrame, order_by: list[str], path: str, tile_levels: int
) -> tuple[DataFrame, int]:
    """Write the log of each ``tree``, tier by tier; return the roots and the number of tiers."""
    missing_cols = {
        field.name: lit(None)
        for field in _SUBJECT_SCHEMA
        if field.name not in leaves.columns
    }
    nodes = with_row_numbers(leaves, ["tree"], order_by).withColumns(
        {"level": lit(0), "last_leaf": col("row_no") - 1, **missing_cols}
    )
    subject_cols = [col(field.name).cast(field.dataType) for field in _SUBJECT_SCHEMA]
    roots = []
    for tier in count():
        tiled = _with_tile(
            nodes.select("tree", *Node._fields, *subject_cols), tier, tile_levels
        )
        tier_nodes = stream_groups(
            tiled,
            _TILE_KEY,
            ["last_leaf"],
            partial(_build_tile, tile_levels),
            LOG_SCHEMA,
        )
        tier_nodes.write.parquet(f"{path}/tier-{tier}")
        log = _read_tier(leaves.sparkSession, path, tier)
        roots.append(log.filter(isnull("position")))
        nodes = log.filter(col("level") == tile_levels * (tier + 1))
        if nodes.isEmpty():
            return reduce(DataFrame.union, roots), tier + 1


def _build_tile(levels: int, key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the ``LOG_SCHEMA`` rows of one tile.

    If the tree ends inside the tile, an extra row with a null position records its root. The input
    nodes of a higher-tier tile are already in the log and are not written again.
    """
    inputs = {
        Node(row.level, row.last_leaf, row.digest): row[-len(_SUBJECT_SCHEMA) :]
        for row in rows
    }
    tree = key[0]
    base_level = next(iter(inputs)).level
    null_subject = (None,) * len(_SUBJECT_SCHEMA)
    for node in append_nodes(inputs, levels):
        if node.level == 0 or node not in inputs:
            yield tree, position(node.level, node.last_leaf), *node, *inputs.get(
                node, null_subject
            )
    if node.level < base_level + levels:
        yield tree, None, *node, *null_subject


def _generate_tile_proofs(
    level: int, levels: int, key: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the ``_PROOF_ROW_SCHEMA`` rows of one tile.

    The input row with the tile root's proof, if any, has a null position and sorts first.
    """
    nodes, root_proof, subroot = list(rows), [], None
    if nodes[0].position is None:
        root = nodes.pop(0)
        root_proof = [(step["left"], step["right"]) for step in root.proof]
        subroot = root.subroot
    digests = {node.position: node.digest for node in nodes}
    base_nodes = (node for node in nodes if node.level == level)
    proofs = extract_proofs(digests, level, levels, nodes[-1].last_leaf)
    for node, steps in zip(base_nodes, proofs, strict=True):
        node_no = node.last_leaf // ARITY**level
        yield key[0], node_no, steps + root_proof, subroot, *node[
            -len(_PASSTHROUGH_SCHEMA) :
        ]
