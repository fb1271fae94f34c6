"""Fingerprints that keep edit distance: texts that differ by few edits differ in few symbols.

A random walk reads each text: at every step it emits the character below its pointer,
and a bit that depends on the step and the character alone says whether the pointer
moves on. All texts share these bits, so the walks of two texts meet again soon after
an edit, and their outputs differ in few places. The fingerprint samples 128 of these
places, spread evenly over the whole walk; texts of like length sample the same ones.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.graphs import connected_components
from reviewlake.session import materialize

SLOTS = 128  # sampled places; each gives one byte of the fingerprint
BLOCK_ROWS = 1000  # fingerprints of a group, about, that one step compares with as many others
BUCKET_BYTES = 32 << 20  # of text, about, that one task walks through at once
LAST_ID = (1 << 63) - 1  # stands for a NULL id, which comes after all others
RANDOM = np.random.default_rng(20_240_601)
MOVES = RANDOM.integers(0, 2, 1 << 16, dtype="u1")
SLOT_ORDER = RANDOM.permutation(SLOTS)  # bands take their slots in this order


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _sampled_places(steps: int) -> list[np.ndarray]:
    """For each slot the places it may sample, in order. A walk of n steps uses the last
    one below n, which is spread evenly over the walk, and stays the same while n grows
    a little: a place p follows the last one with the chance that it is the n-th record."""
    places = []
    for slot in range(SLOTS):
        draws, own = np.random.default_rng(slot), [0]
        while (following := int(np.ceil((own[-1] + 1) / (1 - draws.random())))) < steps:
            own.append(max(own[-1] + 1, following))
        places.append(np.array(own))
    return places


def _symbols_of(code: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One byte, never 0, for a character and the one after it."""
    return (_mix(code.astype("u8") << np.uint64(16) | following.astype("u8")) % np.uint64(255)).astype("u1") + 1


class _Walks:
    """Walks over many texts at a time, one array element for each."""

    def __init__(self, steps: int):
        self.slots = _sampled_places(steps)
        self.places = np.unique(np.concatenate(self.slots))
        self.column = np.full(steps + 1, -1, "i4")
        self.column[self.places[self.places <= steps]] = np.arange(len(self.places))
        self.turn = (_mix(np.arange(steps + 1, dtype="u8")) & np.uint64(0xFFFF)).astype("u2")

    def run(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray, step: np.ndarray, out: np.ndarray,
            watch: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Walk from `start` to `end` in `codes` and write sampled symbols into the rows of `out`.

        Returns how many steps each walk has, and the step at which it first stood on `watch` (-1: never)."""
        seen, steps = np.full(len(start), -1, "i8"), step.copy()
        lane = np.flatnonzero(start < end)
        at, step = start[lane], step[lane]
        stop, see = end[lane], watch[lane] if watch is not None else None
        together = len(step) > 0 and bool((step == step[0]).all())
        now = int(step[0]) if together else 0
        while len(lane):
            if see is not None:
                new = at == see
                if new.any():
                    hit = lane[new]
                    seen[hit] = np.where(seen[hit] < 0, now if together else step[new], seen[hit])
            code = codes[at]
            if together:
                if self.column[now] >= 0:
                    out[lane, self.column[now]] = self._symbols(code, codes, at, stop)
                at = at + MOVES[code ^ self.turn[now]]
                now += 1
                going = at < stop
            else:
                column = self.column[step]
                sampled = np.flatnonzero(column >= 0)
                if len(sampled):
                    out[lane[sampled], column[sampled]] = self._symbols(code[sampled], codes, at[sampled], stop[sampled])
                at = at + MOVES[code ^ self.turn[step]]
                step = step + 1
                going = at < stop
            if not going.all():
                steps[lane[~going]] = now if together else step[~going]
                lane, at, stop = lane[going], at[going], stop[going]
                step = step if together else step[going]
                see = see[going] if see is not None else None
        return steps, seen

    @staticmethod
    def _symbols(code: np.ndarray, codes: np.ndarray, at: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _symbols_of(code, np.where(at + 1 < stop, codes[np.minimum(at + 1, len(codes) - 1)], 0))

    def fingerprints(self, out: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """The sampled byte of each slot for walks of that many steps."""
        marks = np.zeros((len(out), SLOTS), "u1")
        for i, places in enumerate(self.slots):
            place = places[np.maximum(np.searchsorted(places, steps) - 1, 0)]
            marks[:, i] = np.where(steps > 0, out[np.arange(len(out)), self.column[place]], 0)
        return marks


def _codes(text: str) -> np.ndarray:
    """A 16-bit hash of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "u4")
    return (points ^ (points >> np.uint32(16)) * np.uint32(0x9E37)).astype("u2")


def fingerprint_with_edits(texts: list[str], tails: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of `texts`, and of `texts` whose last quarter is replaced by `tails`.

    Both walks are the same up to the edit, so the second starts from there.
    """
    codes = [_codes(t) for t in texts]
    n = np.array([len(c) for c in codes])
    keep = n - n // 4
    ends = np.cumsum(n)
    shared = np.maximum(keep - 1, 0)  # a symbol covers two characters
    edits = [np.concatenate([c[s:k], _codes(t)]) for c, s, k, t in zip(codes, shared, keep, tails, strict=True)]
    edited = np.array([len(e) for e in edits]) + shared
    # A walk moves on at every other step. That it takes twice as many, and 200 more, is out of the question.
    walks = _Walks(4 * int(max(n.max(initial=0), edited.max(initial=0))) + 200)
    out = np.zeros((len(texts), len(walks.places)), "u1")
    start = ends - n
    steps, seen = walks.run(np.concatenate([*codes, np.zeros(1, "u2")]), start, ends, np.zeros(len(n), "i8"), out, start + shared)
    marks = walks.fingerprints(out, steps)
    out[(walks.places[None, :] >= seen[:, None]) & (seen[:, None] >= 0)] = 0
    ends = np.cumsum([len(e) for e in edits])
    begin = ends - [len(e) for e in edits]
    steps, _ = walks.run(np.concatenate([*edits, np.zeros(1, "u2")]), begin, ends, np.maximum(seen, 0), out)
    return marks, walks.fingerprints(out, steps)


def _neighbours(docs: DataFrame) -> DataFrame:
    """The texts in ranges of ascending ids, each with the first text of the next range.

    Only the ids at which ranges begin, 8 bytes for each 32 MB of text, are sent to tasks.
    """
    n_bytes, low = docs.agg(F.sum(F.octet_length("text")), F.min("id")).first()
    ranges = max(1, -(-(n_bytes or 0) // BUCKET_BYTES))
    starts = docs.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    starts = sorted({int(x) for x in starts} - {low})
    if any(x > 2 ** 53 for x in starts):  # the quantiles are doubles
        starts = [r.id for r in docs.where(F.col("id").cast("double").isin(*map(float, starts)))
                  .groupBy(F.col("id").cast("double").alias("near")).agg(F.min("id").alias("id")).orderBy("id").collect()
                  if r.id != low]
    bounds = np.array(starts, "i8")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            own = np.searchsorted(bounds, ids, "right")
            ahead = np.flatnonzero(np.isin(ids, bounds) | (ids == low))
            before = np.where(ids[ahead] == low, len(bounds), own[ahead] - 1)
            rows = pa.RecordBatch.from_arrays([pa.array(own.astype("i4")), pa.array(np.zeros(len(own), bool)),
                                               batch["id"], batch["text"]], names=["range", "ahead", "id", "text"])
            yield rows
            if len(ahead):
                first = rows.take(pa.array(ahead))
                yield pa.RecordBatch.from_arrays([pa.array(before.astype("i4")), pa.array(np.ones(len(ahead), bool)),
                                                  first["id"], first["text"]], names=rows.schema.names)

    order = ["range", "ahead", "id", "text"]
    return (docs.select("id", "text").mapInArrow(deal, "range int, ahead boolean, id long, text string")
            .repartitionById(ranges, "range").sortWithinPartitions(*order))


def _bytes(marks: np.ndarray) -> pa.Array:
    return pa.array([m.tobytes() for m in marks], pa.binary())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text after an edit of known size: its last
    quarter gives way to the beginning of the next document by `doc_id` (after the last, of
    the first).

    Returns `doc_id`, `n_chars`, `edited_sha256`, `fingerprint` and `edited_fingerprint` (binary),
    `near_edited` and `near_next`: the share of equal symbols in the fingerprint and that of
    the edited text or of the next document. A NULL text counts as empty; empty texts are
    alike. Rows that repeat a doc_id follow each other by text; a NULL doc_id comes last.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def whole_range(ids: list[int], texts: list[str], ahead: str) -> pa.RecordBatch:
        following = [*texts[1:], ahead]
        cut = [len(t) // 4 for t in texts]
        tails = [f[:c] for f, c in zip(following, cut, strict=True)]
        marks, edited = fingerprint_with_edits([*texts, ahead], [*tails, ""])
        marks, after, edited = marks[:-1], marks[1:], edited[:-1]
        digests = [hashlib.sha256((t[:len(t) - c] + tail).encode("utf-8", "surrogatepass")).hexdigest()
                   for t, c, tail in zip(texts, cut, tails, strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(digests), _bytes(marks),
             _bytes(edited), pa.array((marks == edited).mean(1)), pa.array((marks == after).mean(1))],
            names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, texts, ahead = None, [], [], None
        for batch in batches:
            for number, is_ahead, i, text in zip(*(batch[c].to_pylist() for c in ("range", "ahead", "id", "text")), strict=True):
                if number != now and now is not None:
                    yield whole_range(ids, texts, ahead)
                    ids, texts, ahead = [], [], None
                now = number
                if is_ahead:
                    ahead = text if ahead is None else ahead
                else:
                    ids.append(i)
                    texts.append(text)
        if now is not None:
            yield whole_range(ids, texts, ahead)

    walked = _neighbours(rows).mapInArrow(
        walk, "id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double")
    return walked.select(F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), *walked.columns[1:])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows that `a` and `b` link the same root, in place."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while ((above := root[root]) != root).any():
            root[:] = above


def _compare_groups(rows: pa.Table, least: int) -> pa.RecordBatch:
    """Compare the fingerprints of each `place` in full, if their blocks are to meet there.

    Two fingerprints can meet in several bands; only the first band that they share counts them.
    """
    place, band, own, other, ids = (rows[c].to_numpy() for c in ("place", "band", "own", "other", "id"))
    marks = np.frombuffer(b"".join(rows["fingerprint"].to_pylist()), "u1").reshape(-1, SLOTS)[:, SLOT_ORDER]
    begins = np.cumsum([0, *map(len, np.array_split(SLOT_ORDER, SLOTS - least + 1)[:-1])])
    links, lowest, root = np.zeros(len(ids), "i8"), np.full(len(ids), LAST_ID), np.arange(len(ids))
    left = np.searchsorted(place, place, "right") - root  # rows of the same place from here on
    first, ahead = root[left > 1], 1
    while len(first):
        a = first[own[first] == other[first + ahead]]
        same = marks[a] == marks[a + ahead]
        alike = same.sum(1) >= least
        a, same = a[alike], same[alike]
        a = a[(np.logical_and.reduceat(same, begins, axis=1).argmax(1) == band[a]) & (band[a] == band[a + ahead])]
        b = a + ahead
        for one, two in (a, b), (b, a):
            links[one] += 1
            lowest[one] = np.minimum(lowest[one], ids[two])
        _unite(root, a, b)
        ahead += 1
        first = first[left[first] > ahead]
    linked = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, links, lowest, ids[root])], names=["id", "links", "lowest", "root"])


def _links(members: DataFrame, least: int) -> DataFrame:
    """For fingerprints at their places: `id`, `links`, `lowest` of the ids linked with it, and `root`, one that it can reach."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held else rows
            place = rows["place"].to_numpy()
            whole = int(np.searchsorted(place, place[-1])) if len(place) else 0  # the last place may go on
            if whole:
                yield _compare_groups(rows.slice(0, whole), least)
            held = rows.slice(whole)
        if held:
            yield _compare_groups(held, least)

    return (members.repartition("place").sortWithinPartitions("place")
            .mapInArrow(compare, "id long, links long, lowest long, root long"))


def similar_documents(prints: DataFrame, likeness: float = 0.8) -> DataFrame:
    """Link fingerprinted documents that have at least `likeness` of all symbols equal.

    Adds `similar_to`, the lowest doc_id linked with the document, if it is lower than its own;
    `n_similar`, the number of other fingerprints linked with its own; and `similar_group`, the
    lowest doc_id that links lead to, itself included. Rows without a doc_id get NULL.

    No link is missed: the symbols are dealt to one band more than two linked fingerprints can
    have differences, so these agree in a whole band. All that agree in one are compared in
    full, large groups block by block in many tasks. Equal fingerprints are compared once.
    """
    least = math.ceil(likeness * SLOTS)
    nodes = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    bands = [F.xxhash64(F.lit(i), *[F.substring("fingerprint", int(slot) + 1, 1) for slot in slots])
             for i, slots in enumerate(np.array_split(SLOT_ORDER, SLOTS - least + 1))]
    grouped = nodes.select("id", F.posexplode(F.array(*bands)).alias("band", "group"))
    blocks = (grouped.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
              .select("group", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    members = (grouped.join(blocks, "group")
               .select("id", "band", "group", F.pmod(F.xxhash64("id"), "blocks").alias("own"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
               .withColumn("place", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))).drop("group"))
    found = materialize(_links(members.join(nodes, "id"), least), "fingerprint-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"), F.min("lowest").alias("lowest"))
    answers = (nodes.join(linked, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("fingerprint", F.least("id", "lowest").alias("lowest"), F.coalesce("links", F.lit(0)).alias("n_similar"),
                       F.coalesce("root", "id").alias("similar_group")))
    known = F.col("doc_id").isNotNull()
    return prints.join(answers, "fingerprint", "left").select(
        *prints.columns, F.when(F.col("lowest") < F.col("doc_id"), F.col("lowest")).alias("similar_to"),
        *[F.when(known, F.col(c)).alias(c) for c in ("n_similar", "similar_group")])
