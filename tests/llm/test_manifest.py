"""Tests for manifest logs, roots and proofs against in-memory Merkle trees built level by level."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_multiset, documents
from tickframe.llm.manifest import Manifest, write_manifest
from tickframe.llm.postorder import Node, append_nodes, position
from tickframe.llm.queries import audit_against_manifest

# Source sizes near powers of 16, with enough sources for a two-level top tree.
SOURCE_SIZES = {
    "": 1,
    "*": 2,
    "a": 16,
    "é": 17,
    "\U0001f642": 256,
    "\uffee": 257,
    "big": 530,
}
SOURCE_SIZES |= {f"s{i}": 1 + i % 3 for i in range(12)}
ROWS = [
    *(
        (i * 7 - 40, f"Text {i}", "en", name, i)
        for name in SOURCE_SIZES
        for i in range(SOURCE_SIZES[name])
    ),
    *((*row, None, None, None) for row in EDGE_CASE_ROWS),
]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(doc_id, text, lang, source, n_chars):
    values = doc_id, source, lang, n_chars, text
    fields = [None if value is None else str(value) for value in values]
    return digest(
        *(
            "-" if field is None else f"{len(field.encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_levels(leaves):
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [digest(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)]
        )
    return levels


def postorder(levels, level, index):
    children = (
        range(16 * index, min(16 * index + 16, len(levels[level - 1]))) if level else ()
    )
    return [
        node for child in children for node in postorder(levels, level - 1, child)
    ] + [levels[level][index]]


def iter_proof_steps(levels, index):
    for nodes in levels[:-1]:
        start = index - index % 16
        yield "".join(nodes[start:index]), "".join(nodes[index + 1 : start + 16])
        index //= 16


def reference_manifest(rows):
    """Return the Merkle root, the postorder logs, and each row with its leaf hash, subroot and proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_hash(*row))
    ):
        rows_by_source[row[3]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_levels([leaf_hash(*row) for row in rows_by_source[source]])
        for source in sources
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    row_proofs = [
        (
            row,
            tree[0][leaf_idx],
            tree[-1][0],
            (*iter_proof_steps(tree, leaf_idx), *iter_proof_steps(top_tree, tree_idx)),
        )
        for tree_idx, (source, tree) in enumerate(zip(sources, trees))
        for leaf_idx, row in enumerate(rows_by_source[source])
    ]
    return (
        top_tree[-1][0],
        [postorder(tree, len(tree) - 1, 0) for tree in (*trees, top_tree)],
        row_proofs,
    )


def reference_audit(rows, modify_row):
    root, _, row_proofs = reference_manifest(rows)
    for row, leaf, subroot, proof in row_proofs:
        computed_hash = leaf_hash(*modify_row(row))
        for left, right in proof:
            computed_hash = digest(left, computed_hash, right)
        yield row[0], leaf, subroot, root, digest(
            *map("".join, proof)
        ), computed_hash, computed_hash == root


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    return write_manifest(
        documents(spark, ROWS), str(tmp_path_factory.mktemp("manifest")), 1
    )


@pytest.mark.parametrize("count", [1, 2, 15, 16, 17, 32, 255, 256, 257, 273, 4097])
def test_nodes_are_emitted_in_postorder_at_computed_positions(count):
    levels = build_merkle_levels([digest(str(i)) for i in range(count)])
    nodes = list(append_nodes((Node(0, *leaf) for leaf in enumerate(levels[0])), 4))
    assert [node.digest for node in nodes] == postorder(levels, len(levels) - 1, 0)
    assert [position(*node[:2]) for node in nodes] == list(range(len(nodes)))


def test_logs_and_proofs_are_independent_of_tile_size(spark, manifest, tmp_path):
    root, logs, row_proofs = reference_manifest(ROWS)
    large_tile_manifest = write_manifest(
        documents(spark, ROWS[::-1]).repartition(5), str(tmp_path), 2
    )
    for actual in (manifest, large_tile_manifest):
        logs_by_tree = defaultdict(list)
        for node in sorted(actual.log().select("tree", "position", "digest").collect()):
            assert node.position == len(logs_by_tree[node.tree])
            logs_by_tree[node.tree].append(node.digest)
        assert actual.root == root and sorted(logs_by_tree.values()) == sorted(logs)
        assert collect_multiset(actual.proofs(), "*") == Counter(
            (row[0], row[3], *rest) for row, *rest in row_proofs
        )

    expected = Counter(
        (row[0], row[3], *rest) for row, *rest in row_proofs if row[0] == 1752
    )
    filtered_proofs = Manifest(spark, manifest.path).proofs(
        spark.range(1752, 1754).toDF("doc_id")
    )
    assert collect_multiset(filtered_proofs, "*") == expected and len(expected) == 2


def test_distinguishes_changed_missing_and_added_rows(spark, manifest):
    changes = {
        (-40, "Text 0", "en", "a", 0): (-40, "Text 0", "de", "a", 0),
        (-40, "Text 0", "en", "big", 0): (-40, "Text 0", "en", "moved", 0),
        (1, None, None, None, None): (1, "", None, None, None),
        (5, "One id, first text", None, None, None): (5, "Altered", None, None, None),
    }
    updated_df = documents(spark, [changes.get(row, row) for row in ROWS])
    failed_df = manifest.verify(updated_df).filter("NOT verified")
    actual = collect_multiset(
        failed_df.selectExpr("doc_id", "source", "folded_root IS NULL"), "*"
    )
    assert actual == Counter((row[0], row[3], row[3] == "big") for row in changes)
    assert collect_multiset(manifest.unlisted(updated_df), "*") == Counter(
        (r[0], r[3]) for r in changes.values()
    )


@pytest.mark.parametrize("tile_levels", [1, 2])
def test_changes_since_reports_diff_between_manifests(
    spark, manifest, tmp_path, tile_levels
):
    removed = [ROWS[0], (-33, "Text 1", "en", "a", 1), (1, None, None, None, None)]
    added = [(-33, "Text 1", "en", "moved", 1), (1, "", None, None, None), ROWS[1]]
    added += [(9999, "Appended", "en", "big", 8), (None, "No id", "en", "é", 5)]
    rows = list((Counter(ROWS) - Counter(removed)).elements()) + added
    new_manifest = write_manifest(documents(spark, rows), str(tmp_path), tile_levels)
    assert collect_multiset(new_manifest.changes_since(manifest), "*") == Counter(
        [
            (-40, "", "removed"),
            (-33, "a", "removed"),
            (-33, "moved", "added"),
            (1, None, "changed"),
            (-40, "*", "added"),
            (9999, "big", "added"),
            (None, "é", "added"),
        ]
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()
    if tile_levels == 1:
        assert (
            new_manifest._leaves_outside(manifest).filter("tree = '+big'").count()
            == 531 % 16
        )


@pytest.mark.parametrize(
    "rows", [ROWS[:1], ROWS[:60]], ids=["a lone leaf", "several sources"]
)
def test_audit_matches_reference(spark, rows):
    def modify_row(row):
        return (row[0], row[1].lower(), *row[2:]) if row[0] % 5 == 0 else row

    result = audit_against_manifest(
        documents(spark, rows), documents(spark, map(modify_row, rows))
    )
    assert collect_multiset(result, "*") == Counter(reference_audit(rows, modify_row))


def test_empty_table_has_no_root_and_overwrite_is_rejected(empty, odd, tmp_path):
    manifest = write_manifest(empty, str(tmp_path))
    assert manifest.root is None and manifest.verify(odd).collect() == []
    assert manifest.changes_since(manifest).collect() == []
    with pytest.raises(FileExistsError):
        write_manifest(odd, str(tmp_path))
