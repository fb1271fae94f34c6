"""K-d tree partitioning: shards of near-equal bytes that keep similar metadata together.

The tree splits every node at a weighted median along the metadata dimension in
which the node is widest, until each leaf holds about the target bytes. All nodes
of one level are split together: a histogram of bytes per node is computed by
Spark and narrowed until the split point is close enough. Only split points, at
most one per shard, reach the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.operators.ranking import add_position
from reviewlake.session import materialize

BINS = 4096
COORDINATE_BITS = 30  # of a metadata value; as many again break ties between rows
TOLERANCE = 0.002  # of a leaf's bytes, by which a split may miss its median


@dataclass
class Split:
    """One node being split: `left` of its `leaves` go below the key searched for."""

    node: int
    leaves: int
    total: float
    dimension: int
    low: int
    high: int
    below: float = 0.0
    key: int | None = None

    @property
    def left(self) -> int:
        return self.leaves // 2

    @property
    def wanted(self) -> float:
        return self.total * self.left / self.leaves

    @property
    def width(self) -> int:
        return max(1, -(-(self.high - self.low) // BINS))


def _coordinates(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as an integer below 2**30: numbers by their place between the
    smallest and the largest value, other types by hash. NULL counts as the smallest."""
    numeric = {c for c, kind in docs.select(*dimensions).dtypes
               if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal")}
    top = (1 << COORDINATE_BITS) - 1
    bounds = docs.agg(F.lit(0).alias("none"), *[f(F.col(c).cast("double")).alias(f"{c} {f.__name__}")
                                               for c in numeric for f in (F.min, F.max)]).first()
    out = []
    for c in dimensions:
        if c in numeric:
            low, high = bounds[f"{c} min"] or 0.0, bounds[f"{c} max"] or 0.0
            place = (F.col(c).cast("double") - low) / ((high - low) or 1.0)
            out.append(F.coalesce((place * top).cast("long"), F.lit(0)))
        else:
            out.append(F.when(F.col(c).isNull(), 0).otherwise(F.pmod(F.xxhash64(c), F.lit(top))))
    return out


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few rows, made inside the plan."""
    names = [c.split()[0] for c in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    kind = ", ".join(f"{n}: {c.split()[1]}" for n, c in zip(names, schema.split(", "), strict=True))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{kind}>>")))


def _find_splits(rows: DataFrame, splits: list[Split], tolerance: float) -> None:
    """Narrow every split's bracket until the bytes inside it no longer matter."""
    keys = F.array(*[F.col(c) for c in rows.columns if c.startswith("key")])
    while open_splits := [s for s in splits if s.key is None]:
        table = _small_table(
            rows.sparkSession, [(s.node, s.dimension, s.low, s.high, s.width, s.wanted - s.below) for s in open_splits],
            "node long, dimension int, low long, high long, width long, rest double")
        key = F.get(keys, F.col("dimension"))
        bins = (rows.join(table, "node").where((key >= F.col("low")) & (key < F.col("high")))
                .groupBy("node", "rest", F.floor((key - F.col("low")) / F.col("width")).alias("bin"))
                .agg(F.sum("bytes").alias("bytes")))
        order = Window.partitionBy("node").orderBy("bin")
        before = F.sum("bytes").over(order) - F.col("bytes")
        found = (bins.withColumn("before", before).where(F.col("before") <= F.col("rest"))
                 .groupBy("node").agg(F.max_by(F.struct("bin", "before", "bytes"), "bin").alias("at")).collect())
        at = {r.node: r["at"] for r in found}
        for s in open_splits:
            b = at[s.node]
            low, width, rest = s.low + b.bin * s.width, s.width, s.wanted - s.below - b.before
            if b.bytes <= tolerance or width == 1:
                s.key = low if rest < b.bytes / 2 else low + width
            else:
                s.low, s.high, s.below = low, min(s.high, low + width), s.below + b.before


def kd_tree_shards(docs: DataFrame, dimensions: list[str], bytes_column: str, target_bytes: float | None = None,
                   shards: int | None = None) -> DataFrame:
    """Add `shard` (int, from 0) to every row of `docs`.

    Give either the bytes a shard should hold or the number of shards. Rows equal
    in every dimension are told apart by a hash of the whole row, so a hot value or
    a large group of copies is split like any other. Only rows equal in every column
    always share a shard. NULL sizes count as 0, NULL metadata as the smallest value;
    an empty table stays empty.
    """
    tie = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << COORDINATE_BITS))
    keys = [F.shiftleft(c, COORDINATE_BITS) + tie for c in _coordinates(docs, dimensions)]
    names = [f"key{i}" for i in range(len(keys))]
    rows = materialize(docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(bytes_column), F.lit(0)).cast("double").alias("bytes"),
        F.lit(0).cast("long").alias("node"), *[k.alias(n) for k, n in zip(keys, names, strict=True)]), "shards")
    leaves = {0: shards}
    if shards is None:
        total = rows.agg(F.sum("bytes")).first()[0] or 0.0
        leaves = {0: max(1, math.ceil(total / target_bytes))}
    spread: list[int] = []
    tolerance = 0.0
    while max(leaves.values()) > 1:
        ranges = [f(n).alias(f"{n} {f.__name__}") for n in names for f in (F.min, F.max)]
        stats = {r.node: r for r in rows.groupBy("node").agg(F.sum("bytes").alias("bytes"), *ranges).collect()}
        splits = []
        for node, n in leaves.items():
            if n < 2 or node not in stats:
                continue
            widths = [(stats[node][f"{k} max"] >> COORDINATE_BITS) - (stats[node][f"{k} min"] >> COORDINATE_BITS)
                      for k in names]
            spread = spread or [max(1, w) for w in widths]
            tolerance = tolerance or TOLERANCE * stats[node].bytes / n
            widest = max(range(len(names)), key=lambda i: widths[i] / spread[i])
            splits.append(Split(node, n, stats[node].bytes, widest, stats[node][f"{names[widest]} min"],
                                stats[node][f"{names[widest]} max"] + 1))
        if not splits:
            break
        _find_splits(rows, splits, tolerance)
        # A node is numbered by its first shard, so that the leaves end as the shards.
        table = _small_table(
            rows.sparkSession, [(s.node, s.dimension, s.key, s.node + s.left) for s in splits],
            "node long, dimension int, split long, upper long")
        key = F.get(F.array(*names), F.col("dimension"))
        rows = materialize(rows.join(table, "node", "left").select(
            "row", "bytes", F.when(key >= F.col("split"), F.col("upper")).otherwise(F.col("node")).alias("node"),
            *names), "shards")
        leaves = {k: v for s in splits for k, v in ((s.node, s.left), (s.node + s.left, s.leaves - s.left))} | {
            k: 1 for k, v in leaves.items() if v < 2}
    return rows.select("row.*", F.col("node").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document in one of `shards` shards of near-equal bytes.

    Size is the text's UTF-8 bytes plus 16 for the row itself; a NULL text has none
    and a NULL checksum. The tree's dimensions are the id, the text's length (by
    its logarithm), the source and the language. `slot` numbers a shard's rows from
    0 without gaps, by ascending id.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
                       F.log2(size).alias("length"), "source", "lang")
    placed = kd_tree_shards(rows, ["doc_id", "length", "source", "lang"], "size", shards=shards)
    placed = placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard")
    order = [F.col(c).asc_nulls_last() for c in ("doc_id", "size", "text_crc32")]
    return add_position(placed, ["shard"], order, "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
