"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles. Equal sets are one node from the start.
Bands of MinHash samples bring similar nodes together; an odd sketch, the parity of
all samples folded into a small bitmap, estimates their similarity from the bits in
which two sketches differ; what may reach the threshold is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.graphs import connected_components
from reviewlake.session import materialize

# A pair with a similarity of 0.8 misses all 32 bands of 5 samples 3 times in a million.
BANDS, ROWS = 32, 5
SAMPLES = 3 * BANDS * ROWS  # all go into the sketch, the first third into the bands
SKETCH_BITS = 1024
# Estimates spread by about 0.022 around a similarity of 0.8; four times that may not be lost.
SPREAD = 0.1
LAST_ID = (1 << 63) - 1  # stands for a NULL id, which comes after all others

SET_KIND = "id long, n_shingles long, node binary, bands array<long>, sketch array<long>"


def _mix(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(n: int, seed: int) -> np.ndarray:
    """n odd pseudorandom 64-bit integers."""
    return _mix(np.arange(1, n + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = _stream(256, 1)
MULTIPLIERS = (_stream(SAMPLES, 2) >> np.uint64(32)).astype("u4") | np.uint32(1)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles, A-Z in lower case.

    A text with fewer words is a single shingle; one without words has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), "u1")
    solid = ~BLANK[data]
    edge = np.diff(solid.astype("i1"), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    firsts = np.searchsorted(starts, np.cumsum([0] + [len(r) + 1 for r in raw]))
    if not len(starts):
        return [np.zeros(0, "u8") for _ in texts]
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(before, sizes)
    hashes = _mix(np.add.reduceat(BYTE_VALUES[data[solid]] * _stream(int(sizes.max()), 3)[place], before)
                  + sizes.astype("u8"))
    factors = _stream(words, 4)
    whole = len(hashes) - words + 1
    joined = _mix(sum(hashes[i:i + whole] * factors[i] for i in range(words))) if whole > 0 else hashes[:0]
    out = []
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(joined[a:b - words + 1]))
        else:
            out.append(_mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else hashes[:0])
    return out


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the MinHash functions."""
    short = (shingles >> np.uint64(32)).astype("u4")
    low = np.full(SAMPLES, 0xFFFFFFFF, "u4")
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at:at + 2048, None] * MULTIPLIERS).min(axis=0), out=low)
    return low


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """For each row its set's size, digest, band keys and odd sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, factors = np.arange(SAMPLES, dtype="u8") << np.uint64(32), _stream(ROWS, 5)
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            sets = shingle_sets(batch["text"].to_pylist(), words)
            bands, sketches = [], []
            for s in sets:
                if not len(s):
                    bands.append(None)
                    sketches.append(None)
                    continue
                samples = _mix(numbers + _samples(s))
                bands.append(_mix((samples[:BANDS * ROWS].reshape(BANDS, ROWS) * factors).sum(axis=1)).view("i8"))
                odd = np.bincount((samples % np.uint64(SKETCH_BITS)).astype("i8"), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(odd.astype(bool)).view("i8"))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "node", "bands", "sketch"])

    return docs.select("id", "text").mapInArrow(sign, SET_KIND)


def _may_reach(percent: int) -> Column:
    """Whether two sets may be similar enough, by `size_a`, `size_b`, `sketch_a` and `sketch_b`.

    The smaller set has at least that share of the larger one. Each of the samples in
    which two sets differ flips one bit in either sketch.
    """
    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    differing = sum(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i))))
                    for i in range(SKETCH_BITS // 64))
    samples = SAMPLES * (1 - (percent / 100 - SPREAD))
    return sizes & (differing <= SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * samples)))


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _full_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The shingles of every node in `wanted`."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            found = shingle_sets(batch["text"].to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in found], pa.binary()),
                 pa.array([s.view("i8") for s in found], pa.list_(pa.int64()))], names=["node", "shingles"])

    ids = wanted.join(nodes, "node").select("id")
    return materialize(docs.join(ids, "id", "left_semi").select("text")
                       .mapInArrow(sets, "node binary, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (`a`, `b`) whose full sets are similar enough."""
    a, b = (full.select(F.col("node").alias(x), F.col("shingles").alias(f"shingles_{x}")) for x in "ab")
    common, both = F.size(F.array_intersect("shingles_a", "shingles_b")), F.size("shingles_a") + F.size("shingles_b")
    return materialize(pairs.join(a, "a").join(b, "b").where(100 * common >= percent * (both - common))
                       .select("a", "b"), "links")


def _pairs_across(mixed: DataFrame, full: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes of different components (`node`, `root`) that may be similar enough.

    Two such sets share one of their rarest shingles, those that remain when a set
    gives up as many as it must share. Texts around a common passage differ in just
    these, so they do not meet, however many there are.
    """
    shingles = full.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times"))
    by_rarity = shingles.join(times, "shingle").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("shingles"))
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int")
    rare = materialize(by_rarity.select("node", F.posexplode(F.slice("shingles", F.lit(1), spare + 1)).alias("at", "rare"))
                       .where("rare.times > 1").select("node", "at", "rare.shingle").join(mixed, "node"), "rare-shingles")
    # Two nodes of different components are not both in the largest one that has the shingle.
    largest = (rare.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max_by("root", "n").alias("largest"), F.count("*").alias("roots")).where("roots > 1").select("shingle", "largest"))
    rare = materialize(rare.join(largest, "shingle").join(nodes.select("node", "size", "sketch"), "node"), "rare-shingles")
    a, b = (rare.select("shingle", "largest", *[F.col(c).alias(f"{c}_{x}") for c in ("root", "at", "size", "sketch")],
                        F.col("node").alias(x)) for x in "ab")
    # Sets share no shingle before the first common one, so at most all from there on.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    return (a.where("root_a <> largest").drop("largest").join(b, "shingle")
            .where("root_a <> root_b AND (root_b = largest OR root_a < root_b)")
            .where((100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))).where(_may_reach(percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of `words`-word shingles have a Jaccard similarity of at
    least `percent` / 100, and return for each row `doc_id`, `n_shingles` (long), the group
    `component_id` (the smallest doc_id reachable over links) and `kept` (whether it is the
    row's own).

    In a band's bucket every node is first compared with the one that meets most others
    and with the lowest, which joins a large group of copies without comparing all its
    pairs. Nodes that still share a bucket with other components are then compared with
    all nodes there with which they share a rare shingle, so no link is lost.

    Texts without words, empty and NULL ones have no shingles and no links. Rows that
    repeat a doc_id are linked by their own texts. A NULL doc_id comes after all others;
    a group of such rows alone has a NULL component_id and is kept.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "text")
    signed = materialize(_signatures(docs, words), "signatures")
    nodes = materialize(signed.where("n_shingles > 0").groupBy("node")
                        .agg(F.min(F.struct("id", F.col("n_shingles").alias("size"), "bands", "sketch")).alias("first")).select("node", "first.*"), "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    full = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(materialize(full, "buckets"), "band"), "bucket-members")
    # The original of a group of copies meets more of them than they meet each other.
    met = materialize(shared.groupBy("node").agg(F.sum("n").alias("met")), "bucket-members")
    centres = materialize(shared.join(met, "node").groupBy("band").agg(
        F.max_by("node", F.struct("met", "node")).alias("centre"), F.min("node").alias("low")), "buckets")
    a, b = (nodes.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("size", "sketch")]) for x in "ab")

    stars = (shared.join(centres, "band").select(F.explode(F.array("centre", "low")).alias("end"), "node").where("end <> node")
             .select(F.least("end", "node").alias("a"), F.greatest("end", "node").alias("b")).distinct()
             .join(a, "a").join(b, "b").where(_may_reach(percent)).select("a", "b"))
    stars = materialize(stars, "similar-pairs")
    ends = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _confirmed(stars, _full_sets(ends, nodes, docs, words), percent)
    linked = materialize(connected_components(links), "components")

    placed = materialize(shared.select("band", "node").join(linked, "node", "left").select(
        "band", "node", F.coalesce("root", "node").alias("root")), "bucket-members")
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    mixed = materialize(placed.join(several, "band", "left_semi").select("node", "root").distinct(), "mixed-nodes")
    full = _full_sets(mixed, nodes, docs, words)
    more = _confirmed(materialize(_pairs_across(mixed, full, nodes, percent), "similar-pairs"), full, percent)
    stars = linked.select(F.col("node").alias("a"), F.col("root").alias("b"))
    components = materialize(connected_components(stars.unionByName(more)), "components")

    grouped = materialize(signed.select("id", "n_shingles", "node").join(components, "node", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root")), "groups")
    first = materialize(grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("first")), "groups")
    component = F.coalesce("first", "id")
    return grouped.join(first, "root", "left").select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "n_shingles", F.nullif(component, F.lit(LAST_ID)).alias("component_id"),
        (component == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    The rows that repeat a doc_id are one document and stay or go together. Rows without
    a doc_id go only where a group has a document with one.
    """
    groups = near_duplicate_groups(docs, words, percent)
    gone = groups.where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_anti")
