"""Test the manifest against an in-memory Merkle tree. The documents and tampered rows are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from matchloom.llm.manifest import (
    Manifest,
    build_manifest,
    verify_proofs,
    load_manifest,
)
from matchloom.llm.queries import verification_report
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [sha256_hex(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)]
        )
    return levels


def sort_in_tree_order(rows: list[tuple]) -> list[list[tuple]]:
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(row)))
    return [[row for row in sorted_rows if row[2] == lang] for lang in languages]


def reference_report(rows: list[tuple], tamper_fn=lambda row: row) -> list[tuple]:
    groups = sort_in_tree_order(rows)
    trees = [build_merkle_levels(list(map(leaf_of, group))) for group in groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    report = []
    for tree_index, (group, tree) in enumerate(zip(groups, trees)):
        for leaf_index, row in enumerate(group):
            digest, siblings = leaf_of(tamper_fn(row)), []
            for levels, index in ((tree, leaf_index), (top_tree, tree_index)):
                for level in levels[:-1]:
                    children = level[index - index % 2 :][:2]
                    siblings += children[: index % 2] + children[index % 2 + 1 :]
                    children[index % 2] = digest
                    digest, index = sha256_hex(*children), index // 2
            root = top_tree[-1][0]
            report.append(
                (
                    row[0],
                    leaf_of(row),
                    tree[-1][0],
                    root,
                    sha256_hex(*siblings),
                    digest,
                    digest == root,
                )
            )
    return sort_rows(report)


def make_corpus(counts_by_lang: dict[str | None, int]) -> list[tuple]:
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (i * 37 % 1009 - 20, "web", lang, i, f"text é {i}")
        for i, lang in enumerate(languages)
    ]


def longer_every_third(row: tuple) -> tuple:
    return (*row[:3], row[3] + 1, row[4]) if row[0] % 3 == 0 else row


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_matches_reference_across_tree_shapes(spark, block_levels):
    rows = make_corpus(
        {
            None: 1,
            "": 2,
            "de": 3,
            "en": 17,
            "es": 4,
            "fr": 5,
            "z": 16,
            "～": 9,
            "😀": 21,
        }
    )
    tampered_df = make_documents_df(spark, map(longer_every_third, rows), SCHEMA)
    result_df = build_manifest(
        make_documents_df(spark, rows, SCHEMA), block_levels=block_levels
    ).verify(tampered_df)
    result_df = result_df.withColumn("proof", F.sha2(F.concat_ws("", "proof"), 256))
    actual = collect_sorted_rows(
        result_df,
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        "version_root",
        "verified",
    )
    assert actual == reference_report(rows, longer_every_third)
    assert all(verified == (doc_id % 3 > 0) for doc_id, *_, verified in actual)


def test_version_copies_one_path_and_shares_other_nodes(spark):
    rows = make_corpus({"de": 6, "en": 19, "fr": 1})
    manifest = build_manifest(make_documents_df(spark, rows, SCHEMA), block_levels=2)
    shared_nodes = {
        digest: (left, right) for digest, left, right in manifest.nodes.collect()
    }

    def get_subtree_leaves(digest: str, nodes: dict) -> list[str]:
        children = list(filter(None, nodes.get(digest, ())))
        return [
            leaf for child in children for leaf in get_subtree_leaves(child, nodes)
        ] or [digest]

    def compute_leaf_hashes(table: list[tuple]) -> list[str]:
        return [leaf_of(row) for group in sort_in_tree_order(table) for row in group]

    versions = manifest.verify(
        make_documents_df(spark, map(longer_every_third, rows), SCHEMA)
    ).collect()
    assert get_subtree_leaves(versions[0].root, shared_nodes) == compute_leaf_hashes(
        rows
    )
    for version in versions:
        copied_nodes = {
            digest: (left, right) for digest, left, right in version.copied_nodes
        }
        edited_rows = [
            longer_every_third(row) if row[0] == version.doc_id else row for row in rows
        ]
        assert get_subtree_leaves(
            version.version_root, shared_nodes | copied_nodes
        ) == compute_leaf_hashes(edited_rows)
        assert version.version_root == reference_report(edited_rows)[0][3]
        assert len(copied_nodes) == (
            0 if version.verified else {"=de": 6, "=en": 8, "=fr": 3}[version.tree]
        )
        assert not copied_nodes.keys() & shared_nodes.keys()


@pytest.mark.parametrize("count", [0, 1, None], ids=["empty", "lone leaf", "odd rows"])
def test_verification_report_matches_reference_on_edge_cases(spark, count):
    rows = [
        (
            doc_id,
            [None, "", "-", "1:a"][i % 4],
            [None, "en"][i // 8],
            [None, -3][i // 7],
            text,
        )
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    rows = (rows + rows[3:6])[:count]
    docs = with_colliding_columns(
        make_documents_df(spark, rows, SCHEMA),
        ["leaf", "tree", "place", "root", "row_id"],
    )
    assert collect_sorted_rows(verification_report(docs, docs)) == reference_report(
        rows
    )


def test_stored_manifest_detects_missing_changed_and_added_rows(spark, tmp_path):
    rows = [(1, "a"), (2, "b"), (3, "c"), (3, "d")]
    original = build_manifest(
        make_documents_df(spark, rows), by="kind", fields=["doc_id", "text"]
    )
    for name in ("leaves", "blocks", "nodes"):
        getattr(original, name).write.parquet(str(tmp_path / name))
    tables = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("leaves", "blocks", "nodes")
    )
    manifest = Manifest(*tables, original.fields)
    tampered_df = make_documents_df(spark, [(1, "a"), (3, "c"), (3, "x"), (4, "e")])
    status_by_leaf = {
        row.leaf: (row.verified, row.version_root is None)
        for row in manifest.verify(tampered_df).collect()
    }
    assert [status_by_leaf[leaf_of(row)] for row in rows] == [
        (True, False),
        (False, True),
        (True, False),
        (False, False),
    ]
    assert collect_sorted_rows(manifest.unlisted(tampered_df), "doc_id", "text") == [
        (3, "x"),
        (4, "e"),
    ]


def test_loaded_manifest_restores_settings_and_proves_corpus_subset(spark, tmp_path):
    rows = (
        make_corpus({None: 1, "de": 6, "en": 19})
        + [(None, None, "de", None, None), (7, "", "en", 0, "é" * 300_000)] * 3
    )
    docs = make_documents_df(spark, rows, SCHEMA)
    manifest_dir = str(tmp_path / "manifest")
    with pytest.raises(FileNotFoundError):
        load_manifest(spark, manifest_dir)
    build_manifest(docs, block_levels=2).save(manifest_dir)
    manifest = load_manifest(spark, manifest_dir)
    expected = reference_report(rows)
    assert (manifest.root(), manifest.block_levels) == (expected[0][3], 2)

    subset = [*map(longer_every_third, rows[:20]), *rows[-6:]]
    subset_df = with_colliding_columns(
        make_documents_df(spark, subset, SCHEMA),
        ["leaf", "proof_path", "verified", "tree", "slots"],
    )
    actual = verify_proofs(manifest.with_proofs(subset_df), manifest.root()).collect()
    assert sort_rows((*row[:5], row.verified) for row in actual) == sort_rows(
        (*row, row in rows) for row in subset
    )
    proofs = {(leaf, proof) for _, leaf, _, _, proof, *_ in expected}
    for row in actual:
        siblings = [step.before or step.after or "" for step in row.proof_path or ()]
        assert (
            ((leaf_of(row[:5]), sha256_hex(*siblings)) in proofs)
            == row.verified
            == (row.proof_path is not None)
        )


@pytest.mark.parametrize("count", [0, 1], ids=["empty", "lone leaf"])
def test_proofs_for_empty_and_single_row_corpora(spark, count):
    rows = make_corpus({"en": 2})
    manifest = build_manifest(make_documents_df(spark, rows[:count], SCHEMA))
    result_df = verify_proofs(
        manifest.with_proofs(make_documents_df(spark, rows, SCHEMA)), manifest.root()
    )
    assert collect_sorted_rows(result_df, "proof_path", "verified") == [
        ([], True)
    ] * count + [(None, False)] * (2 - count)
    assert manifest.with_proofs(make_documents_df(spark, [], SCHEMA)).isEmpty()


def test_rejects_forged_row_with_reused_proof_or_embedded_digest(spark):
    forged_row = (2, "forged")
    valid_row = (1, f"see {leaf_of(forged_row)} too")
    forged_proof = [("1:172:see ", " too")]
    assert sha256_hex(
        forged_proof[0][0], leaf_of(forged_row), forged_proof[0][1]
    ) == leaf_of(valid_row)
    rows = [
        (*valid_row, []),
        (*forged_row, []),
        (*forged_row, forged_proof),
        (*forged_row, None),
    ]
    docs = spark.createDataFrame(
        rows,
        "id long, text string, proof_path array<struct<before:string, after:string>>",
    )
    result_df = verify_proofs(docs, leaf_of(valid_row), ["id", "text"])
    assert collect_sorted_rows(result_df, "id", "verified") == [
        (1, True),
        *[(2, False)] * 3,
    ]


def test_revision_matches_full_rebuild_and_reports_changes(spark):
    duplicate_row = (2000, "web", "en", 0, "")
    null_row = (None, None, None, None, None)
    rows = [
        *make_corpus({"de": 9, "en": 19, "fr": 1, "it": 8}),
        *[duplicate_row] * 3,
        null_row,
    ]
    moved_row = (rows[12][0], "web", "es", 1, "é" * 300_000)
    added_rows = [(3000, "web", "en", 1, "new")] * 2
    upserts = [(*rows[4][:4], "edited"), moved_row, *added_rows, duplicate_row]
    deleted_ids = [rows[28][0], None, 3000, 4000, 4000]
    affected_ids = {*deleted_ids, *(row[0] for row in upserts)}
    next_rows = [row for row in rows if row[0] not in affected_ids] + upserts

    original = build_manifest(make_documents_df(spark, rows, SCHEMA), block_levels=2)
    docs = with_colliding_columns(
        make_documents_df(spark, upserts, SCHEMA), ["leaf", "tree", "row_id"]
    )
    revised = original.revised(
        docs,
        make_documents_df(spark, [(doc_id,) for doc_id in deleted_ids], "doc_id long"),
    )
    assert (original.root(), revised.root()) == (
        reference_report(rows)[0][3],
        reference_report(next_rows)[0][3],
    )
    count_deltas = {
        row: next_rows.count(row) - rows.count(row) for row in rows + next_rows
    }
    expected_changes = sort_rows(
        (row[0], leaf_of(row), delta) for row, delta in count_deltas.items() if delta
    )
    assert (
        collect_sorted_rows(revised.changes_since(original)) == expected_changes
        and original.changes_since(original).isEmpty()
    )


def test_loaded_manifest_revises_from_and_to_empty_using_saved_settings(
    spark, tmp_path
):
    rows = make_corpus({"de": 2, "en": 1})
    docs = make_documents_df(spark, rows, SCHEMA)
    empty_df = make_documents_df(spark, [], SCHEMA)
    build_manifest(empty_df, by="source").save(str(tmp_path / "empty"))
    empty_manifest = load_manifest(spark, str(tmp_path / "empty"))
    full_manifest = empty_manifest.revised(docs)
    assert (
        full_manifest.root()
        == build_merkle_levels(list(map(leaf_of, sorted(rows))))[-1][0]
    )
    assert (
        collect_sorted_rows(empty_manifest.changes_since(full_manifest), "copies")
        == [(-1,)] * 3
    )
    assert full_manifest.revised(empty_df, removed=docs).root() is None
    with pytest.raises(ValueError, match="different fields"):
        full_manifest.changes_since(replace(full_manifest, fields=["text"]))
