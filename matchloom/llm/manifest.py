"""A Merkle manifest of a corpus, stored as a persistent tree.

Every document is a leaf. Each language has a binary tree over its leaves ordered by id, and a top-level tree combines
these *subroots* into the root. A node is the SHA-256 of its children's hex digests, so it is content-addressed and
immutable. Updating a leaf creates a new *version* by path copying (Driscoll, Sarnak, Sleator and Tarjan, 1989): only
the leaf's ancestors are new, and each of them references one copied node and one node of the original tree.

A task holds at most one *block* of a tree: an aligned range of nodes and the levels above them. The block roots of one
tier are the bottom nodes of the next. Path copying runs within the leaf's block and then along that block's own copy
of the path to the root, which avoids the skew of joining every version to the few nodes near the root.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.documents import document_key, let, unused_column_name
from matchloom.llm.steps import checkpoint_and_release_shuffle, with_running_total
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import union_all
from matchloom.sources import filesystem

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 10

_TABLES = ("leaves", "blocks", "nodes")
_SETTINGS_FILE = "settings.json"
_BLOCK_KEYS = ["tree", "block"]
# A proof path has one step per level, bottom-up, holding the left (`before`) or right (`after`) sibling, if any.
_PROOF_PATH_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `-` if null and as `<number of bytes>:<text>` otherwise."""
    texts = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def _parent_digest(*children: Column) -> Column:
    return F.sha2(F.concat_ws("", *children), 256)


def _last(values: Column | str) -> Column:
    return F.element_at(values, -1)


def _block_root_digest() -> Column:
    return _last("levels")[0]


def _make_node(digest: Column, left: Column, right: Column) -> Column:
    return F.struct(digest.alias("digest"), left.alias("left"), right.alias("right"))


def _build_blocks(bottom_nodes: DataFrame, height: int) -> DataFrame:
    """Group each `digest` into a block by its `tree` and position (`place`), and hash the `levels` of each block.

    An unpaired node is hashed alone as long as its level has other nodes, so every block but the first reaches the
    full height. `below` identifies the leaf or lower block that each bottom node represents.
    """

    def add_level(levels: Column, _: Column) -> Column:
        nodes = _last(levels)
        left_indices = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
        parents = F.transform(
            left_indices, lambda i: _parent_digest(nodes[i], F.get(nodes, i + 1))
        )
        return F.when(
            (F.size(nodes) > 1) | (F.col("block") > 0), F.array_append(levels, parents)
        ).otherwise(levels)

    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("place", "digest", "below"))
    ).alias("run")
    grouped = bottom_nodes.groupBy(
        "tree", F.shiftright("place", height).alias("block")
    ).agg(sorted_nodes)
    levels = F.aggregate(F.lit(list(range(height))), F.array("run.digest"), add_level)
    return checkpoint_and_release_shuffle(
        grouped.select(*_BLOCK_KEYS, "run.below", levels.alias("levels"))
    )


def _get_block_roots(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "tree",
        F.col("block").alias("place"),
        _block_root_digest().alias("digest"),
        F.struct(_BLOCK_KEYS).alias("below"),
    )


def _build_tiers(bottom_nodes: DataFrame, height: int) -> list[DataFrame]:
    """Build tiers of blocks from `bottom_nodes` upwards, until each tree is a single block."""
    tiers = [_build_blocks(bottom_nodes, height)]
    while not tiers[-1].filter("block > 0").isEmpty():
        tiers.append(_build_blocks(_get_block_roots(tiers[-1]), height))
    return tiers


def _assign_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return with_running_total(df, "place", F.lit(1), order_by, ["tree"]).withColumn(
        "place", F.col("place") - 1
    )


def _hash_leaves(docs: DataFrame, by: str, fields: Sequence[str]) -> DataFrame:
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias(
        "tree"
    )
    return docs.select("doc_id", leaf_digest(fields).alias("leaf"), tree)


def _path_in_block(slot: Column) -> Column:
    """Return the proof path from the bottom node at index `slot` to the block root."""

    def build_step(nodes: Column, level: Column) -> Column:
        index = F.call_function("shiftright", slot.cast("int"), level)
        before = F.when(index % 2 == 1, F.get(nodes, index - 1))
        after = F.when(index % 2 == 0, F.get(nodes, index + 1))
        return F.struct(before.alias("before"), after.alias("after"))

    return F.slice(F.transform("levels", build_step), 1, F.size("levels") - 1)


def _propagate_proof_paths(
    upper_tier: DataFrame, tiers: Sequence[DataFrame], *inherited_cols: str
) -> DataFrame:
    """Return the lowest of `tiers` with its `upper_path` and the `inherited_cols` propagated from `upper_tier`."""
    for lower_tier in reversed(tiers):
        paths = F.transform(
            "below", lambda block, slot: block.withField("path", _path_in_block(slot))
        )
        per_block = upper_tier.select(F.inline(paths), "upper_path", *inherited_cols)
        upper_tier = lower_tier.join(
            per_block.withColumn("upper_path", F.concat("path", "upper_path")).drop(
                "path"
            ),
            _BLOCK_KEYS,
        )
    return upper_tier


def _get_internal_nodes(blocks: DataFrame) -> DataFrame:
    def with_children(nodes: Column, child_level: Column) -> Column:
        children = F.col("levels")[child_level]
        return F.transform(
            nodes,
            lambda digest, i: _make_node(
                digest, children[2 * i], F.get(children, 2 * i + 1)
            ),
        )

    return blocks.select(
        F.inline(
            F.flatten(
                F.transform(F.slice("levels", 2, F.size("levels")), with_children)
            )
        )
    )


def _copy_path(copied_nodes: Column, path: Column | str) -> Column:
    """Extend the copied nodes along `path`. Each new parent has the last copy and a shared sibling as children."""

    def add_parent(acc: Column, step: Column) -> Column:
        before = step["before"]
        digest = _last(acc)["digest"]
        after = step["after"]
        return F.array_append(
            acc,
            _make_node(
                _parent_digest(before, digest, after),
                F.coalesce(before, digest),
                F.nvl2(before, digest, after),
            ),
        )

    return F.aggregate(path, copied_nodes, add_parent)


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree produced by `build_manifest`, stored as three tables.

    - `leaves`: each row's `doc_id` and `leaf` digest, with its position (`place`) in its `tree`
    - `blocks`: the lowest tier of blocks, with their `levels`, `upper_path`, `subroot` and `root`
    - `nodes`: the `digest` of every internal node, with its `left` child and optional `right` child
    """

    leaves: DataFrame
    blocks: DataFrame
    nodes: DataFrame
    fields: Sequence[str] = LEAF_FIELDS
    block_levels: int = BLOCK_LEVELS
    by: str = "lang"

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        return next((root for (root,) in self.blocks.select("root").take(1)), None)

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = json.dumps(
            {
                "fields": list(self.fields),
                "block_levels": self.block_levels,
                "by": self.by,
            }
        )
        filesystem.write_bytes(
            self.leaves.sparkSession, f"{path}/{_SETTINGS_FILE}", settings.encode()
        )

    def versions(self, edits: DataFrame) -> DataFrame:
        """Create one tree version per row of `edits`, which holds rows of `leaves` with a replacement `new_leaf`.

        Adds the original `subroot` and `root`, the `proof` (the leaf's siblings from the bottom up), the
        `version_root`, and the `copied_nodes` from the new leaf to that root. Everything else in the version is
        shared with `nodes`. An unchanged leaf copies no nodes, and a null leaf has neither copied nodes nor a root.
        """

        def copy_in_block(edit: Column) -> Column:
            def copy_along_path(path: Column) -> Column:
                null_digest = F.lit(None).cast("string")
                initial = F.when(
                    edit["new_leaf"].isNotNull(),
                    F.array(_make_node(edit["new_leaf"], null_digest, null_digest)),
                )
                return F.struct(
                    edit.alias("edit"),
                    path.alias("path"),
                    _copy_path(initial, path).alias("copies"),
                )

            return let(
                _path_in_block(edit["place"] % 2**self.block_levels), copy_along_path
            )

        per_block = edits.groupBy(
            "tree", F.shiftright("place", self.block_levels).alias("block")
        )
        edited_blocks = per_block.agg(
            F.collect_list(F.struct("*")).alias("edits")
        ).join(self.blocks, _BLOCK_KEYS)
        block_copies = edited_blocks.select(
            F.inline(F.transform("edits", copy_in_block)),
            "upper_path",
            "subroot",
            "root",
        )
        full_copies = block_copies.withColumn(
            "copies", _copy_path(F.col("copies"), "upper_path")
        )
        siblings = F.transform(
            F.concat("path", "upper_path"),
            lambda step: F.coalesce(step["before"], step["after"]),
        )
        version_root = _last("copies")["digest"]
        return full_copies.select(
            "edit.*",
            "subroot",
            "root",
            F.array_compact(siblings).alias("proof"),
            version_root.alias("version_root"),
            F.when(version_root != F.col("root"), F.col("copies"))
            .otherwise(F.array())
            .alias("copied_nodes"),
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a later copy of the corpus, returning the `versions` its rows produce with a `verified` flag.

        Returns one row per leaf. A leaf is verified if hashing the row of `docs` with its id along its proof gives the
        root. If several rows share that id, an unchanged row is preferred, then the one with the smallest digest. A
        leaf whose id is missing is not verified. See `unlisted` for rows that were added.
        """
        doc_key, _ = document_key()
        current = checkpoint_and_release_shuffle(
            docs.select(doc_key, leaf_digest(self.fields).alias("leaf")).distinct()
        )
        unchanged = current.withColumn("unchanged", F.col("leaf"))
        fallbacks = current.groupBy("doc_key").agg(F.min("leaf").alias("stand_in"))
        joined = lookup_join(
            self.leaves.select("*", doc_key), unchanged, ["doc_key", "leaf"]
        )
        joined = lookup_join(joined, fallbacks, ["doc_key"])
        edits = joined.select(
            *self.leaves.columns, F.coalesce("unchanged", "stand_in").alias("new_leaf")
        )
        return self.versions(edits).withColumn(
            "verified", F.col("version_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that are not in the manifest because they were added or changed."""
        leaf_col = unused_column_name(docs, "leaf")
        known_leaves = self.leaves.select(F.col("leaf").alias(leaf_col)).distinct()
        return (
            docs.withColumn(leaf_col, leaf_digest(self.fields))
            .join(known_leaves, leaf_col, "left_anti")
            .drop(leaf_col)
        )

    def revised(self, docs: DataFrame, removed: DataFrame | None = None) -> "Manifest":
        """Return the next release's manifest, with `docs` upserted by id and the `removed` ids deleted.

        The result equals `build_manifest` on that release, but only the texts of `docs` are read; all other rows reuse
        their stored leaves. This manifest is not modified. An upsert replaces all rows with that id, including a null
        id. An id in both tables is upserted, and unknown or duplicate ids in `removed` have no effect.
        """
        doc_key, _ = document_key()
        stale_keys = union_all(
            df.select(doc_key) for df in (docs, removed) if df is not None
        ).distinct()
        unchanged = lookup_join(
            self.leaves.select("doc_id", "leaf", "tree", doc_key),
            stale_keys,
            ["doc_key"],
            "left_anti",
        )
        hashed = unchanged.drop("doc_key").unionByName(
            _hash_leaves(docs, self.by, self.fields)
        )
        return Manifest(
            *_build_merkle_tables(hashed, self.block_levels),
            self.fields,
            self.block_levels,
            self.by,
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each `doc_id` and `leaf` whose count differs from `previous`, with the difference in `copies`.

        A changed row appears as its old leaf with -1 and its new leaf with 1. No text is read, and blocks with the same
        root in both manifests are skipped. Null ids and duplicate rows count normally, and either side may be empty.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("Manifests over different fields share no leaves")

        def get_changed_block_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            roots, other_roots = (
                side.blocks.select(*_BLOCK_KEYS, _block_root_digest().alias("top"))
                for side in (manifest, other)
            )
            changed_blocks = roots.join(other_roots, roots.columns, "left_anti")
            leaves = manifest.leaves.withColumn(
                "block", F.shiftright("place", manifest.block_levels)
            )
            return leaves.join(changed_blocks, _BLOCK_KEYS, "left_semi").select(
                "doc_id", "leaf", F.lit(sign).alias("sign")
            )

        deltas = get_changed_block_leaves(self, previous, 1).union(
            get_changed_block_leaves(previous, self, -1)
        )
        return (
            deltas.groupBy("doc_id", "leaf")
            .agg(F.sum("sign").alias("copies"))
            .filter("copies <> 0")
        )

    def with_proofs(self, docs: DataFrame) -> DataFrame:
        """Add a `proof_path` to any subset of the corpus, so `verify_proofs` can check it using only the root.

        The path is null for an unlisted row, and empty for a single-row corpus. Duplicate rows all get the path of
        their first leaf. An existing column of the same name is replaced, and empty input gives empty output.
        """
        leaf_col = unused_column_name(docs, "leaf")
        hashed = docs.withColumn(leaf_col, leaf_digest(self.fields)).drop("proof_path")
        first_positions = self.leaves.groupBy("leaf").agg(
            F.min(F.struct("tree", "place")).alias("first")
        )
        matched_positions = first_positions.join(
            hashed.select(F.col(leaf_col).alias("leaf")).distinct(), "leaf"
        ).select("first.*")
        per_block = matched_positions.groupBy(
            "tree", F.shiftright("place", self.block_levels).alias("block")
        )
        slots = per_block.agg(
            F.collect_list(F.col("place") % 2**self.block_levels).alias("slots")
        )

        def build_proof(slot: Column) -> Column:
            path = F.concat(_path_in_block(slot), "upper_path")
            return F.struct(
                F.col("levels")[0][slot].alias(leaf_col), path.alias("proof_path")
            )

        proofs = slots.join(self.blocks, _BLOCK_KEYS).select(
            F.inline(F.transform("slots", build_proof))
        )
        return lookup_join(hashed, proofs, [leaf_col]).drop(leaf_col)


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest that `Manifest.save` wrote to `path`."""
    settings = json.loads(filesystem.read_bytes(spark, f"{path}/{_SETTINGS_FILE}"))
    return Manifest(
        *(spark.read.parquet(f"{path}/{name}") for name in _TABLES), **settings
    )


def verify_proofs(
    docs: DataFrame, root: str | None, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Add `verified`: whether hashing each row along its `proof_path` gives the published `root`. Needs no shuffle.

    Paths are untrusted, so a step may hold at most one digest. Otherwise a listed text containing the digest of a
    forged row could pass as that row's parent. A null path or root fails verification. Fields are hashed as in
    `build_manifest`, an existing column of the same name is replaced, and empty input gives empty output.
    """

    def apply_proof_step(digest: Column, step: Column) -> Column:
        siblings = F.concat_ws(
            "|", *(F.coalesce(step[side], F.lit("")) for side in ("before", "after"))
        )
        is_valid = digest.isNotNull() & siblings.rlike(
            r"\A(?:[0-9a-f]{64}\||\|[0-9a-f]{64}|\|)\z"
        )
        return F.when(is_valid, _parent_digest(step["before"], digest, step["after"]))

    matches_root = F.aggregate(
        "proof_path", leaf_digest(fields), apply_proof_step
    ) == F.lit(root)
    return docs.withColumn("verified", F.coalesce(matches_root, F.lit(False)))


def _build_merkle_tables(
    hashed: DataFrame, block_levels: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the manifest's leaves, blocks and nodes tables from rows with `doc_id`, `leaf` and `tree` columns."""
    doc_key, _ = document_key()
    hashed = checkpoint_and_release_shuffle(
        hashed.select("*", doc_key, F.monotonically_increasing_id().alias("row_id"))
    )
    leaves = checkpoint_and_release_shuffle(
        _assign_positions(hashed, ["doc_key", "leaf", "row_id"]).drop(
            "doc_key", "row_id"
        )
    )

    tiers = _build_tiers(
        leaves.withColumns({"digest": F.col("leaf"), "below": F.col("place")}),
        block_levels,
    )
    subroots = _get_block_roots(tiers[-1]).select(
        F.lit("").alias("tree"), "digest", "below"
    )
    top_tiers = _build_tiers(_assign_positions(subroots, ["below"]), block_levels)

    root_block = top_tiers[-1].withColumns(
        {"upper_path": F.array().cast(_PROOF_PATH_TYPE), "root": _block_root_digest()}
    )
    per_tree = _propagate_proof_paths(
        root_block, [tiers[-1], *top_tiers[:-1]], "root"
    ).withColumn("subroot", _block_root_digest())
    blocks = _propagate_proof_paths(per_tree, tiers[:-1], "subroot", "root").drop(
        "below"
    )
    return leaves, blocks, union_all(map(_get_internal_nodes, tiers + top_tiers))


def build_manifest(
    docs: DataFrame,
    by: str = "lang",
    fields: Sequence[str] = LEAF_FIELDS,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Hash the `fields` of every row into one Merkle tree per value of `by`, and combine the trees under one root.

    Subroots are ordered bytewise with nulls first, and a single leaf is its own subroot. A block has
    `2 ** block_levels` leaves; block size does not affect the digests. There may be any number of trees, of any size.

    Any field may be null, which hashes differently from an empty string, and texts are never truncated. Null ids
    sort last, ties on id are broken by digest, and duplicate rows become separate leaves. Other columns are
    ignored regardless of their names, and empty input gives empty tables.
    """
    if block_levels < 1:
        raise ValueError("A block needs at least one level")
    return Manifest(
        *_build_merkle_tables(_hash_leaves(docs, by, fields), block_levels),
        tuple(fields),
        block_levels,
        by,
    )
