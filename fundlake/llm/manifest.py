"""Merkle manifest of a dataset, with proofs by octopus multiproofs.

Every row is a leaf, the hash of its fields.  The leaves of a group ascend by id, and every ``FANOUT``
consecutive nodes become their hash until one node is left, the group's root.  The groups' roots, ordered by
group, likewise give the root of the dataset.  Hashes are SHA-256 over the joined texts, written in hexadecimal.

Proofs are made for blocks of neighbouring leaves instead of single ones.  A block first finds the coordinates
of all nodes that its leaves need and that don't follow from the leaves themselves, each once.  These are fetched
by one join.  The block then derives the interior nodes that its leaves share and writes out every leaf's own proof.

Edge cases: null fields, groups and ids are values of their own, and null comes first; rows with the same id are
ordered by their hash; an empty table has no manifest rows; a dataset of one row has its leaf as root.  Only the
named fields are read, so other columns can't clash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import new_run_dir

FANOUT = 16
BLOCK = 4096
# Number of the tree over all groups' roots; groups are numbered from 0.
TOP = -1


class Manifest(NamedTuple):
    leaves: DataFrame
    """Of every row: ``id``, ``group``, ``place`` (among all rows), ``tree`` (its group's number), ``position`` (in its
    group) and ``leaf``."""
    nodes: DataFrame
    """Of every node: ``tree``, ``level`` (0 for leaves), ``position`` and ``digest``."""
    trees: DataFrame
    """Of every tree: ``tree``, its ``size`` in leaves and its root's ``digest``."""


def row_digest(fields: Sequence[Column]) -> Column:
    """Hash of a row: every field as ``-`` if null, else its length in bytes, a colon and its value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _in_order(df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``df`` with every row's ``place`` in the given order, from 0 without gaps."""
    sorted_rows = _stored(df.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), path)
    part = F.shiftright("at", 33)
    # One row per sorted partition.
    parts = sorted_rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (sorted_rows.withColumn("part", part).join(F.broadcast(parts), "part")
            .withColumn("place", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "before", "at"))


def _grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes above leaves of ``tree``, ``size`` (the tree's), ``position`` and ``digest``, and the trees' roots."""
    level = leaves.select("tree", F.lit(0).alias("level"), "position", "digest", F.col("size").alias("width"))
    levels = [level]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        children = F.array_sort(F.collect_list(F.struct("position", "digest")))
        level = (levels[-1].where("width > 1").groupBy("tree", F.floor(F.col("position") / FANOUT).alias("parent"))
                 .agg(F.sha2(F.array_join(children["digest"], "").cast("binary"), 256).alias("digest"), F.max("width").alias("width"))
                 .select("tree", F.lit(len(levels)).alias("level"), F.col("parent").alias("position"), "digest",
                         F.ceil(F.col("width") / FANOUT).alias("width")))
        levels.append(_stored(level, f"{folder}/{len(levels)}"))
        most = -(-most // FANOUT)
    nodes = reduce(DataFrame.unionByName, levels)
    return nodes.drop("width"), nodes.where("width = 1").select("tree", "digest")


def build(docs: DataFrame, fields: Sequence[str], *, id_col: str, group_col: str, claimed: Column | None = None) -> Manifest:
    """The manifest of all rows over the given fields.

    With ``claimed``, a hash that ``prove`` is to check for every row, the leaves have a column of that name.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    hashed = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_digest([F.col(f"`{name}`") for name in fields]).alias("leaf"),
                         *([] if claimed is None else [claimed.alias("claimed")]))
    ordered = _in_order(hashed, ["group", "id", "leaf"], f"{folder}/ordered")
    groups = ordered.groupBy("group").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    groups = _in_order(groups, ["group"], f"{folder}/groups").withColumnRenamed("place", "tree")
    same = ordered["group"].eqNullSafe(groups["group"])
    leaves = _stored(ordered.join(groups, same).select(
        "id", ordered["group"], "place", "tree", (F.col("place") - F.col("start")).alias("position"), "size",
        *hashed.columns[2:]), f"{folder}/leaves")
    nodes, roots = _grow(leaves.withColumnRenamed("leaf", "digest"), f"{folder}/nodes")
    roots = _stored(roots, f"{folder}/roots")
    count = roots.count()
    top, root = _grow(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"),
                                   F.col("tree").alias("position"), "digest"), f"{folder}/top")
    trees = (groups.select("tree", "size").join(roots, "tree")
             .unionByName(root.select("tree", F.lit(count).cast("long").alias("size"), "digest")))
    return Manifest(leaves.drop("size"), nodes.unionByName(top), trees)


def _widths(size: int) -> list[int]:
    """Number of nodes on every level of a tree below its root."""
    widths = []
    while size > 1:
        widths.append(size)
        size = -(-size // FANOUT)
    return widths


def missing_nodes(positions: np.ndarray, size: int) -> list[np.ndarray]:
    """On every level, the fewest nodes that must be known besides the given leaves to derive the root."""
    needed, known = [], np.unique(positions)
    for width in _widths(size):
        parents = np.unique(known // FANOUT)
        run = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        needed.append(np.setdiff1d(run[run < width], known, assume_unique=True))
        known = parents
    return needed


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class _Tree:
    """The nodes that a block knows of one tree."""

    def __init__(self, size: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        self.runs: list[dict[int, list[str]]] = []
        known = leaves
        for level, width in enumerate(_widths(size)):
            runs = {}
            for parent in {position // FANOUT for position in known}:
                run = range(parent * FANOUT, min(parent * FANOUT + FANOUT, width))
                runs[parent] = [known[k] if k in known else fetched[level, k] for k in run]
            self.runs.append(runs)
            known = {parent: _hash(run) for parent, run in runs.items()}
        self.root = known[0] if size > 1 else leaves[0]

    def climb(self, position: int, digest: str) -> tuple[list[str], str]:
        """The siblings on a leaf's way to the root, and the root that follows from ``digest`` in its place."""
        siblings = []
        for runs in self.runs:
            position, own = divmod(position, FANOUT)
            run = runs[position]
            left, right = run[:own], run[own + 1:]
            siblings += left + right
            digest = _hash([*left, digest, *right])
        return siblings, digest


def prove(manifest: Manifest, claims: DataFrame, *, with_siblings: bool = False) -> DataFrame:
    """Check claimed rows against the manifest.

    ``claims`` has the columns of ``manifest.leaves``, for all leaves or some, and ``claimed``: the hash of the
    row as it is now.  Returns for each the ``id``, ``leaf``, ``subroot`` (its group's root), ``root``,
    ``proof_sha256`` (hash of all siblings from the leaf to the root), ``folded_root`` (the root that follows from
    ``claimed`` and the siblings) and, if asked for, the ``siblings`` themselves.
    """
    spark = claims.sparkSession
    claims = claims.withColumn("block", F.floor(F.col("place") / BLOCK)).join(manifest.trees.select("tree", "size"), "tree")
    claims = _stored(claims.select("block", "id", "tree", "position", "size", "leaf", "claimed"), new_run_dir(spark, "claims"))
    top_size = manifest.trees.where(F.col("tree") == TOP).select("size").first()
    top_size = top_size[0] if top_size else 0

    def coordinates(key: tuple, table: pa.Table) -> pa.Table:
        tree, position, size = (table[name].to_numpy() for name in ("tree", "position", "size"))
        trees, first = np.unique(tree, return_index=True)
        needed = [(t, missing_nodes(position[tree == t], size[k])) for t, k in zip(trees.tolist(), first.tolist(), strict=True)]
        needed.append((TOP, missing_nodes(trees, top_size)))
        found = [(t, level, positions) for t, levels in needed for level, positions in enumerate(levels)]
        n = [len(positions) for *_, positions in found]
        return pa.table({"block": np.full(sum(n), key[0].as_py()), "tree": np.repeat([f[0] for f in found], n).astype(np.int64),
                         "level": np.repeat([f[1] for f in found], n).astype(np.int32),
                         "position": np.concatenate([np.empty(0, np.int64), *(f[2] for f in found)]).astype(np.int64)})

    needed = claims.select("block", "tree", "position", "size").groupBy("block").applyInArrow(
        coordinates, "block long, tree long, level int, position long")
    # Group roots that a block derives itself are not fetched either.
    fetched = needed.join(manifest.nodes, ["tree", "level", "position"])
    kind = claims.schema["id"].dataType.simpleString()

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        if not own.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in zip(names, own_types(own), strict=True)})
        nodes: dict[int, dict[tuple[int, int], str]] = {}
        for t, level, position, digest in zip(*(others[name].to_pylist() for name in ("tree", "level", "position", "digest")), strict=True):
            nodes.setdefault(t, {})[level, position] = digest
        rows = list(zip(*(own[name].to_pylist() for name in ("tree", "position", "size", "leaf", "claimed")), strict=True))
        leaves: dict[int, dict[int, str]] = {}
        sizes = {}
        for t, position, size, leaf, _ in rows:
            leaves.setdefault(t, {})[position] = leaf
            sizes[t] = size
        trees = {t: _Tree(sizes[t], known, nodes.get(t, {})) for t, known in leaves.items()}
        top = _Tree(top_size, {t: tree.root for t, tree in trees.items()}, nodes.get(TOP, {}))
        out = []
        for t, position, _, leaf, claimed in rows:
            siblings, subroot = trees[t].climb(position, claimed)
            above, folded = top.climb(t, subroot)
            siblings += above
            out.append((leaf, trees[t].root, top.root, _hash(siblings), folded, siblings if with_siblings else None))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), own_types(own)[1:], strict=True)]
        return pa.table([own["id"], *columns], names)

    def own_types(own: pa.Table) -> list[pa.DataType]:
        return [own.schema.field("id").type, *[pa.string()] * 5, pa.list_(pa.string())]

    names = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "siblings"]
    proofs = claims.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        expand, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, siblings array<string>")
    return proofs if with_siblings else proofs.drop("siblings")
