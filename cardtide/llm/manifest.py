"""Merkle manifest: a root hash that commits to a dataset, with an inclusion proof for each row.

Each group of rows, such as a language, has a tree over its rows in id order. A top-level tree over
the group roots (*subroots*) gives the root hash. Trees are split into aligned subtrees of bounded
height, called blocks, which are stored in van Emde Boas order. The roots of one tier of blocks are
the leaves of the next, so no group has to fit in a single task and the number of groups is
unbounded.

::

    <path>/leaves           each row's id, tree, position and digest
    <path>/subroots         each group's tree, position in the top-level tree and digest
    <path>/blocks/tier=n    the group tiers from the bottom up, then the top-level tree's tiers
    <path>/manifest.json    the root hash and layout, written last

Texts are hashed map-side; only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide import files
from cardtide.llm import veb_tree
from cardtide.llm.batches import Batches, map_batches, iter_rows
from cardtide.llm.frames import releasing_shuffles, with_running_total
from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize, staged

_BLOCK_SCHEMA = "tree binary, block long, width long, digest binary, nodes binary"
_POSITION_KEY = ["tree", "position"]


@dataclass(frozen=True)
class ManifestLayout:
    """The columns hashed into each leaf, the grouping column and the integer id used for ordering.

    A block has at most ``2 ** block_height`` leaves. The block height does not affect any digest.
    """

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    id: str = "doc_id"
    block_height: int = 11

    def __post_init__(self) -> None:
        if not self.columns or not 1 <= self.block_height <= 16:
            raise ValueError("a layout needs columns, and a block_height from 1 to 16")


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the values, each encoded as ``<byte count>:<text>``, or ``-`` if null."""
    return F.sha2(F.concat(*map(_encode_length_prefixed, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its proof, for comparison with a published root."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


class Manifest:
    """A persisted Merkle manifest. ``root`` is None if the dataset was empty."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = files.read_json(spark, f"{path}/manifest.json")
        self.spark, self.path = spark, path
        self.root: str | None = metadata["root"]
        self.layout = ManifestLayout(**metadata["layout"])
        self._group_tiers = metadata["group_tiers"]
        self._tiers = metadata["tiers"]

    @classmethod
    def build(
        cls, df: DataFrame, path: str, layout: ManifestLayout = ManifestLayout()
    ) -> Manifest:
        """Build a manifest of all rows and write it to a new directory.

        Values are hashed in full, and null is distinct from the empty string. Groups are sorted
        bytewise by their string value, nulls first. Rows are sorted by id, nulls last, with ties
        broken by digest. Each duplicate row gets its own leaf. Columns outside the layout are
        ignored.
        """
        return cls._of_leaves(_build_leaves(df, layout), path, layout)

    def revised(
        self, path: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> Manifest:
        """Write the next release's manifest to a new directory, hashing only the changed rows.

        ``upserts`` replace all leaves with matching ids, in any group. Ids in ``deletes`` are
        removed unless they also appear in ``upserts``. Ids are matched null-safely, and deleting an
        unknown id is a no-op. All other leaves are reused, so their texts are not needed. The
        result is the same as running :meth:`build` on the full release.
        """
        with staged(_build_leaves(upserts, self.layout)) as new_leaves:
            changed_ids = new_leaves.select("id")
            if deletes is not None:
                changed_ids = changed_ids.union(
                    deletes.select(F.col(self.layout.id).cast("long"))
                )
            leaves = self._read("leaves").selectExpr("*", "struct(id) AS key")
            changed_keys = changed_ids.distinct().selectExpr("struct(id) AS key")
            unchanged_leaves = join_skewed(
                leaves, changed_keys, ["key"], "anti"
            ).select(*new_leaves.columns)
            return self._of_leaves(
                unchanged_leaves.union(new_leaves), path, self.layout
            )

    @classmethod
    def _of_leaves(
        cls, unsorted_leaves: DataFrame, path: str, layout: ManifestLayout
    ) -> Manifest:
        spark = unsorted_leaves.sparkSession
        indexed_leaves = unsorted_leaves.withColumn(
            "origin", F.monotonically_increasing_id()
        )
        leaf_order = [F.asc_nulls_last("id"), "digest", "origin"]
        group_name = F.expr(
            "substring(nullif(tree, binary('-')), instr(string(tree), ':') + 1)"
        )
        with releasing_shuffles(spark), staged(indexed_leaves) as digests:
            leaves = _write_and_reload(
                _with_position(digests, leaf_order, ["tree"]).drop("origin"),
                f"{path}/leaves",
            )
            subroots, group_tiers = _write_tiers(leaves, path, 0, layout.block_height)
            subroots = _write_and_reload(
                _with_position(subroots, [group_name]), f"{path}/subroots"
            )
            top_leaves = subroots.withColumn("tree", F.lit(b""))
            root_df, tiers = _write_tiers(
                top_leaves, path, group_tiers, layout.block_height
            )
        root = next((row.digest.hex() for row in root_df.take(1)), None)
        metadata = {
            "root": root,
            "layout": asdict(layout),
            "group_tiers": group_tiers,
            "tiers": tiers,
        }
        files.write_json(spark, f"{path}/manifest.json", metadata)
        return cls(spark, path)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify rows against the root hash, from a single row up to a full copy of the dataset.

        Returns each row's ``id`` with the ``leaf``, ``subroot`` and ``proof`` stored for that id.
        The proof has a ``left`` and ``right`` sibling per level, at least one of which is empty.
        ``folded_root`` is computed from the row's own digest and the proof, and ``verified`` is
        true if it equals ``root``. If several leaves share an id, the first with a matching digest
        is used, falling back to the first with that id. Rows with an unknown id get nulls and fail
        verification.
        """
        row_digests = df.select(
            F.struct(F.col(self.layout.id).cast("long").alias("id")).alias("key"),
            F.unhex(leaf_digest(self.layout.columns)).alias("claimed"),
        )
        located = self._locate(row_digests)
        with_proofs = join_skewed(located, self._proofs(located), _POSITION_KEY, "left")
        root = F.lit(self.root).cast("string")
        return (
            with_proofs.select(
                "key.id",
                _to_hex(F.col("digest")).alias("leaf"),
                _to_hex(F.col("subroot")).alias("subroot"),
                root.alias("root"),
                _format_steps(F.col("steps")).alias("proof"),
                "claimed",
            )
            .withColumn("folded_root", fold(_to_hex(F.col("claimed")), F.col("proof")))
            .withColumn("verified", (F.col("folded_root") == root).eqNullSafe(True))
            .drop("claimed")
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the ``id``, ``leaf`` and number of ``copies`` of rows missing or altered in ``df``.

        A proof only shows inclusion. A copy of the dataset is intact if every row verifies and
        none are missing.
        """
        actual_leaves = df.select(
            F.col(self.layout.id).cast("long").alias("id"),
            F.unhex(leaf_digest(self.layout.columns)).alias("digest"),
        )
        return _diff_leaf_counts(self._read("leaves"), actual_leaves).where(
            "copies > 0"
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff two releases, returning each changed ``id`` and ``leaf`` and the net ``copies`` added.

        An updated row appears as one removed leaf and one added leaf. No text is read, and only
        leaves in bottom-tier blocks whose roots differ are compared.
        """
        if previous.layout != self.layout:
            raise ValueError("only manifests of one layout can be compared")
        return _diff_leaf_counts(
            self._leaves_apart_from(previous), previous._leaves_apart_from(self)
        )

    def _leaves_apart_from(self, other: Manifest) -> DataFrame:
        own_blocks, other_blocks = (
            manifest._read("blocks")
            .where("tier = 0")
            .select("tree", "block", "width", "digest")
            for manifest in (self, other)
        )
        block_index = F.shiftright("position", self.layout.block_height)
        leaves = self._read("leaves").withColumn("block", block_index)
        return join_skewed(
            leaves, own_blocks.subtract(other_blocks), ["tree", "block"], "semi"
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _locate(self, row_digests: DataFrame) -> DataFrame:
        """Add the ``tree``, ``position`` and ``digest`` of the leaf to verify each row against."""
        leaves = self._read("leaves").selectExpr(
            "*", "struct(id) AS key", "digest AS claimed"
        )
        first_leaf = F.min(F.struct(*_POSITION_KEY, "digest"))
        for name, join_keys in (("same", ["key", "claimed"]), ("namesake", ["key"])):
            row_digests = join_skewed(
                row_digests,
                leaves.groupBy(*join_keys).agg(first_leaf.alias(name)),
                join_keys,
                "left",
            )
        matched_leaf = F.coalesce("same", "namesake").alias("leaf")
        located = row_digests.select("key", "claimed", matched_leaf).select(
            "key", "claimed", "leaf.*"
        )
        return materialize(located, "claims")

    def _proofs(self, leaf_positions: DataFrame) -> DataFrame:
        """Return the ``subroot`` and the packed proof ``steps`` to the root for each given leaf."""
        height = self.layout.block_height

        def extract_leaf_proofs(batches: Batches) -> Batches:
            for row in iter_rows(batches, 1):
                positions = np.array(row["positions"])
                block_proofs = veb_tree.Subtree(row["nodes"], row["width"]).proofs(
                    positions % 2**height
                )
                yield pa.record_batch(
                    {
                        "tree": pa.repeat(row["tree"], len(block_proofs)),
                        "position": positions,
                        "subroot": pa.repeat(row["subroot"], len(block_proofs)),
                        "steps": [
                            b"".join([steps, *row["above"]]) for steps in block_proofs
                        ],
                    }
                )

        positions_by_block = leaf_positions.groupBy(
            "tree", F.shiftright("position", height).alias("block")
        ).agg(F.collect_set("position").alias("positions"))
        blocks = self._read("blocks").where("tier = 0").hint("merge")
        requested_blocks = blocks.join(
            self._with_steps_above(positions_by_block), ["tree", "block"]
        )
        schema = "tree binary, position long, subroot binary, steps binary"
        return map_batches(requested_blocks, extract_leaf_proofs, schema)

    def _with_steps_above(self, blocks: DataFrame) -> DataFrame:
        """Add each bottom-tier block's ``subroot`` and the proof steps ``above`` it, in tier order.

        All leaves in a block share these steps, so they are looked up once per block.
        """
        height = self.layout.block_height

        def extract_tier_proofs(batches: Batches) -> Batches:
            for row in iter_rows(batches, 1):
                offsets = np.arange(row["width"])
                yield pa.record_batch(
                    {
                        "tier": np.full(len(offsets), row["tier"], np.int32),
                        "within": pa.repeat(row["tree"], len(offsets)),
                        "at": (row["block"] << height) + offsets,
                        "steps": veb_tree.Subtree(row["nodes"], row["width"]).proofs(
                            offsets
                        ),
                    }
                )

        def build_ancestor_key(tier: int) -> Column:
            tree = F.col("tree")
            position = F.shiftright("block", height * (tier - 1))
            if tier >= self._group_tiers:
                tree = F.lit(b"")
                position = F.shiftright("slot", height * (tier - self._group_tiers))
            return F.struct(
                F.lit(tier).alias("tier"), tree.alias("within"), position.alias("at")
            )

        upper_blocks = self._read("blocks").where("tier > 0")
        steps = map_batches(
            upper_blocks,
            extract_tier_proofs,
            "tier int, within binary, at long, steps binary",
        )
        subroots = self._read("subroots").selectExpr(
            "tree", "digest AS subroot", "position AS slot"
        )
        ancestors = join_skewed(
            blocks.select("tree", "block"), subroots, ["tree"]
        ).select(
            "tree",
            "block",
            "subroot",
            F.inline(F.array(*map(build_ancestor_key, range(1, self._tiers)))),
        )
        upper_steps = (
            join_skewed(ancestors, steps.hint("merge"), ["tier", "within", "at"])
            .groupBy("tree", "block", "subroot")
            .agg(F.expr("sort_array(collect_list(struct(tier, steps))).steps AS above"))
        )
        return blocks.join(upper_steps, ["tree", "block"])


def _build_leaves(df: DataFrame, layout: ManifestLayout) -> DataFrame:
    return df.select(
        F.col(layout.id).cast("long").alias("id"),
        _encode_length_prefixed(layout.group).cast("binary").alias("tree"),
        F.unhex(leaf_digest(layout.columns)).alias("digest"),
    )


def _encode_length_prefixed(column: str) -> Column:
    text = F.col(column).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _diff_leaf_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each leaf's count in ``left`` minus its count in ``right`` as ``copies``, if nonzero."""
    signed_counts = left.selectExpr("id", "digest", "1 AS n")
    signed_counts = signed_counts.union(right.selectExpr("id", "digest", "-1 AS n"))
    net_counts = (
        signed_counts.groupBy("id", "digest")
        .agg(F.sum("n").alias("copies"))
        .where("copies != 0")
    )
    return net_counts.select("id", _to_hex(F.col("digest")).alias("leaf"), "copies")


def _format_steps(steps: Column) -> Column:
    def decode_step(index: Column) -> Column:
        side = F.substring(steps, index * veb_tree.STEP_BYTES + 1, 1)
        sibling = _to_hex(
            F.substring(steps, index * veb_tree.STEP_BYTES + 2, veb_tree.DIGEST_BYTES)
        )
        return F.struct(
            F.when(side == bytes([veb_tree.ON_THE_LEFT]), sibling)
            .otherwise("")
            .alias("left"),
            F.when(side == bytes([veb_tree.ON_THE_RIGHT]), sibling)
            .otherwise("")
            .alias("right"),
        )

    levels = F.array_repeat(
        F.lit(0), (F.length(steps) / veb_tree.STEP_BYTES).cast("int")
    )
    return F.transform(levels, lambda _, index: decode_step(index))


def _with_position(
    df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = ()
) -> DataFrame:
    numbered = with_running_total(df, "position", F.lit(1), order_by, partition_by)
    return numbered.withColumn("position", F.col("position") - 1)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_tiers(
    nodes: DataFrame, path: str, first_tier: int, height: int
) -> tuple[DataFrame, int]:
    """Write tiers until each tree has a single block; return the roots and the next tier number.

    A block may be shorter than ``height`` only if it is its tree's sole block in that tier. In any
    other block, a trailing unpaired node is hashed on its own up to the full height, because the
    tree still has nodes to its left.
    """

    def build_blocks(batches: Batches) -> Batches:
        for row in iter_rows(batches, 1):
            subtree = veb_tree.Subtree.build(
                b"".join(row["leaves"]), height if row["block"] else 0
            )
            values = (
                row["tree"],
                row["block"],
                subtree.width,
                subtree.root,
                subtree.nodes.tobytes(),
            )
            names = ["tree", "block", "width", "digest", "nodes"]
            yield pa.record_batch([[value] for value in values], names)

    max_position = nodes.agg(F.max("position")).first()[0] or 1
    tiers = range(first_tier, first_tier + -(-max_position.bit_length() // height))
    for tier in tiers:
        leaves_by_block = nodes.groupBy(
            "tree", F.shiftright("position", height).alias("block")
        ).agg(
            F.expr(
                "sort_array(collect_list(struct(position, digest))).digest AS leaves"
            )
        )
        blocks = _write_and_reload(
            map_batches(leaves_by_block, build_blocks, _BLOCK_SCHEMA),
            f"{path}/blocks/tier={tier}",
        )
        nodes = blocks.selectExpr("tree", "block AS position", "digest")
    return nodes.drop("position"), tiers.stop
