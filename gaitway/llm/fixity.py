"""Audit the fixity of WARC replicas using Merkle trees.

Each leaf covers a fixed offset range of an archive and hashes, in order, the records that start in it. Each parent
hashes a fixed number of adjacent ranges, up to one root per archive. The tree shape depends only on offsets, so a
node covers the same byte range in every replica. The audit compares roots, descends only into differing branches,
and compares records only in differing leaves. Each group is limited to one range or one node's children.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaitway.llm.staging import Stage, materialize, workspace
from gaitway.llm.warc import read_records

_NODE = ["archive", "node"]
_PLACE = ["archive", "offset"]
_IDENTITY_COLUMNS = ("length", "record_id", "target_uri")


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree dimensions: stored bytes per leaf and children per parent."""

    leaf_bytes: int = 1 << 16
    fan_out: int = 16

    def __post_init__(self) -> None:
        if self.leaf_bytes < 1 or self.fan_out < 2:
            raise ValueError(
                "a leaf needs at least one byte, and a parent two children"
            )

    def height(self, archive_bytes: int) -> int:
        """Return the number of levels needed above the leaves for an archive of this size."""
        return next(
            level
            for level in range(64)
            if self.leaf_bytes * self.fan_out**level >= archive_bytes
        )


def audit(
    spark: SparkSession,
    trusted_dir: str,
    replica_dir: str,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Report differences between the archives in ``replica_dir`` and those with the same names in ``trusted_dir``.

    Returns ``archive``, ``offset``, ``length``, ``record_id``, ``target_uri`` and ``fault``. A trusted record is
    ``moved`` if the replica archive contains it intact at another offset. Otherwise it is ``altered`` if the replica
    has a different record at its offset, ``unreadable`` if the bytes there are corrupt, and ``missing`` if no new
    record starts there. Anything else found only in the replica is ``unexpected``. Identical directories, including
    empty ones, produce no rows. Duplicate records are matched in offset order.
    """
    with workspace(spark, "fixity") as stage:
        trusted_df, replica_df = (
            stage(read_records(spark, directory))
            for directory in (trusted_dir, replica_dir)
        )
        height = shape.height(
            (trusted_df.union(replica_df).agg(F.max("offset")).first()[0] or 0) + 1
        )
        trees = (
            build_merkle_tree(records_df, shape, height, stage)
            for records_df in (trusted_df, replica_df)
        )
        leaves_df = find_differing_leaves(*trees, shape, stage)
        trusted_df, replica_df = (
            _filter_by_parents(leaves_df, records_df, "offset", shape.leaf_bytes)
            for records_df in (trusted_df, replica_df)
        )
        return materialize(
            _classify_faults(
                stage(_find_unmatched_records(trusted_df, replica_df)),
                stage(_find_unmatched_records(replica_df, trusted_df)),
            ),
            "fixity-faults",
        )


def build_merkle_tree(
    records_df: DataFrame, shape: TreeShape, height: int, stage: Stage
) -> list[DataFrame]:
    """Build all archives' trees as one DataFrame of ``archive``, ``node`` and ``digest`` per level, leaves first."""
    levels = [stage(_hash_parents(records_df, "offset", shape.leaf_bytes, "leaf"))]
    for _ in range(height):
        levels.append(stage(_hash_parents(levels[-1], "node", shape.fan_out, "branch")))
    return levels


def find_differing_leaves(
    left_tree: list[DataFrame],
    right_tree: list[DataFrame],
    shape: TreeShape,
    stage: Stage,
) -> DataFrame:
    """Descend from the roots, comparing only the children of nodes that differ or are missing on one side."""
    diff_df = None
    for left_df, right_df in zip(
        reversed(left_tree), reversed(right_tree), strict=True
    ):
        if diff_df is not None:
            left_df, right_df = (
                _filter_by_parents(diff_df, nodes_df, "node", shape.fan_out)
                for nodes_df in (left_df, right_df)
            )
        joined_df = left_df.join(
            right_df.withColumnRenamed("digest", "other"), _NODE, "full"
        )
        diff_df = stage(
            joined_df.where(~F.col("digest").eqNullSafe(F.col("other"))).select(_NODE)
        )
        if diff_df.isEmpty():
            break
    return diff_df


def _parent_index(position_col: str, width: int) -> Column:
    return F.expr(f"`{position_col}` div {width}")


def _hash_parents(
    children_df: DataFrame, position_col: str, width: int, node_type: str
) -> DataFrame:
    """Hash each parent's children with their positions. ``node_type`` domain-separates leaf and branch hashes."""
    sorted_children = F.sort_array(F.collect_list(F.struct(position_col, "digest")))
    entries = F.transform(
        sorted_children,
        lambda child: F.concat_ws(":", child[position_col], F.hex(child["digest"])),
    )
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.lit(node_type), entries), 256))
    return children_df.groupBy(
        "archive", _parent_index(position_col, width).alias("node")
    ).agg(digest.alias("digest"))


def _filter_by_parents(
    parents_df: DataFrame, children_df: DataFrame, position_col: str, width: int
) -> DataFrame:
    with_parent_df = children_df.withColumn(
        "parent", _parent_index(position_col, width)
    )
    return with_parent_df.join(
        parents_df.withColumnRenamed("node", "parent"),
        ["archive", "parent"],
        "left_semi",
    ).drop("parent")


def _find_unmatched_records(records_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return records with no match at the same offset in ``other_df``. ``copy`` numbers duplicates per archive."""
    copy_number = F.row_number().over(
        Window.partitionBy("archive", "digest").orderBy("offset")
    )
    return records_df.join(other_df, [*_PLACE, "digest"], "left_anti").withColumn(
        "copy", copy_number
    )


def _classify_faults(
    trusted_only_df: DataFrame, replica_only_df: DataFrame
) -> DataFrame:
    join_keys = ["archive", "digest", "copy"]
    trusted_record = F.col("ours")
    replica_record = F.col("theirs")
    moved_df = trusted_only_df.join(replica_only_df, join_keys, "left_semi").select(
        *_PLACE, *_IDENTITY_COLUMNS, F.lit("moved").alias("fault")
    )
    removed_df = trusted_only_df.join(replica_only_df, join_keys, "left_anti").select(
        *_PLACE, F.struct("*").alias("ours")
    )
    added_df = replica_only_df.join(trusted_only_df, join_keys, "left_anti").select(
        *_PLACE, F.struct("*").alias("theirs")
    )
    fault = (
        F.when(trusted_record.isNull(), "unexpected")
        .when(replica_record.isNull(), "missing")
        .when(replica_record["readable"], "altered")
        .otherwise("unreadable")
    )
    identity_cols = (
        F.coalesce(trusted_record, replica_record)[name] for name in _IDENTITY_COLUMNS
    )
    return moved_df.union(
        removed_df.join(added_df, _PLACE, "full").select(*_PLACE, *identity_cols, fault)
    )
