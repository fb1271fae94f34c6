"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

Such runs come from templates, scraped lists and generators that got stuck. A run of
period q is at least two periods long, so its first period holds a whole aligned block
of B words for the power of two with 2B - 1 <= q <= 4B - 2, and the block occurs again q
words later. At each scale, number-theoretic transforms give the exact sums of squared
differences between every block and all places of the window that follows it; a sum of
zero is an occurrence. Its distance seeds a run, which prefix hashes extend to both sides
and a comparison of the words confirms. Periods under 15 need blocks of up to four words,
for which the differences are taken directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.batches import by_text_size

# 15 * 2**27 + 1: products fit 64 bits, and transforms of up to 2**27 words exist.
PRIME, GENERATOR = 2013265921, 31
P = np.uint64(PRIME)

MIN_LENGTH = 12  # words of the shortest run
GRAM = 8  # also the smallest block that is transformed
SLICE_BYTES = 4 << 20  # text handled at once, unless a single one is longer
ROWS_BYTES = 32 << 20  # of one batch of transforms


@lru_cache(maxsize=64)
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * `half`."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(max(n, 1), "u8")
    size = 1
    while size < n:
        more = min(size, n - size)
        out[size:size + more] = out[:more] * np.uint64(pow(base, size, PRIME)) % P
        size += more
    return out


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order; `rows` is overwritten."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        gap = (low + P - high) * _twiddles(half, False) % P
        pairs[:, :, 0] = (low + high) % P
        pairs[:, :, 1] = gap
        half //= 2
    return rows


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of `_transform`."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * _twiddles(half, True) % P
        pairs[:, :, 0] = (low + high) % P
        pairs[:, :, 1] = (low + P - high) % P
        half *= 2
    return rows * np.uint64(pow(rows.shape[1], -1, PRIME)) % P


def _occurrences(words: np.ndarray, squares: np.ndarray, starts: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Block starts and the distances from 2 * `block` - 1 on, 2 * `block` in all, at which the
    block occurs again. `words` must go on for five blocks after each start."""
    span = np.arange(3 * block - 1)
    step = max(1, ROWS_BYTES // (32 * block))
    for at in range(0, len(starts), step):
        i = starts[at:at + step, None]
        own, following = np.zeros((2, len(i), 4 * block), "u8")
        own[:, :block] = words[i + span[:block][::-1]]
        following[:, :3 * block - 1] = words[i + 2 * block - 1 + span]
        products = _transform_back(_transform(own) * _transform(following) % P)[:, block - 1:3 * block - 1]
        there = i + 2 * block - 1 + span[:2 * block]
        total = (squares[i + block] - squares[i]) + (squares[there + block] - squares[there])
        row, distance = np.nonzero((total + 2 * (P - products)) % P == 0)
        yield starts[at + row], distance + 2 * block - 1


class _Extender:
    """Extends pairs of equal words to both sides by prefix hashes."""

    def __init__(self, words: np.ndarray):
        self.words, self.n = words, len(words)
        self.powers = _powers(48271, self.n + 1)
        mixed = (words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % P
        self.sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(mixed * self.powers[:-1] % P)])

    def _equal(self, i: np.ndarray, gap: np.ndarray, size: int) -> np.ndarray:
        """Whether `size` words from `i` on recur `gap` words later; False beyond the ends."""
        inside = (i >= 0) & (i + gap + size <= self.n)
        i, j = np.where(inside, i, 0), np.where(inside, i + gap, 0)
        end, other_end = np.where(inside, i + size, 0), np.where(inside, j + size, 0)
        one = (self.sums[end] - self.sums[i]) % P * self.powers[gap] % P
        return inside & (one == (self.sums[other_end] - self.sums[j]) % P)

    def stretches(self, i: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Rows (start, equal words, gap) of the longest stretches around `i` that recur `gap` later."""
        left, right = np.zeros((2, len(i)), "i8")
        for size in 1 << np.arange(self.n.bit_length())[::-1]:
            right += size * self._equal(i + right, gap, size)
            left += size * self._equal(i - left - size, gap, size)
        found = np.stack([i - left, left + right, gap], axis=1)
        long = (found[:, 1] >= gap) & (found[:, 1] + gap >= MIN_LENGTH)
        exact = []
        for row in np.unique(found[long], axis=0):
            start, size, q = row
            same = np.array_equal(self.words[start:start + size], self.words[start + q:start + q + size])
            exact.append(row[None] if same else _stretches(self.words, q))  # two hashes can be equal by chance
        return np.concatenate([found[:0], *exact])


def _stretches(words: np.ndarray, q: int) -> np.ndarray:
    """Rows (start, equal words, `q`) of all long stretches that recur `q` later, word by word."""
    equal = np.flatnonzero(words[q:] == words[:-q])
    need = max(q, MIN_LENGTH - q)
    if len(equal) < need or not (equal[need - 1:] - equal[:len(equal) - need + 1] == need - 1).any():
        return np.zeros((0, 3), "i8")
    breaks = np.flatnonzero(np.diff(equal) != 1)
    starts, ends = equal[np.r_[0, breaks + 1]], equal[np.r_[breaks, len(equal) - 1]] + 1
    long = ends - starts >= need
    return np.stack([starts[long], ends[long] - starts[long], np.full(long.sum(), q)], axis=1)


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How far after each word the GRAM words from there on recur."""
    grams = words * np.uint64(0x9E3779B97F4A7C15)
    for size in (1, 2, 4):
        grams = grams[:-size] * np.uint64(pow(0xBF58476D1CE4E5B9, size, 1 << 64)) + grams[size:]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    out = np.full(len(words), 1 << 62, "i8")
    out[order[:-1][same]] = np.diff(order)[same]
    return out


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in `words` (whole numbers below 2**31) as sorted rows (start, length, period).

    A run is a stretch of at least 12 words and two of its smallest periods that no neighbouring
    word extends. `longest` bounds the length of runs, if the caller knows a bound.
    """
    words = words.astype("u8")
    found = [np.zeros((0, 3), "i8"), *(_stretches(words, q) for q in range(1, min(2 * GRAM - 1, len(words))))]
    longest = min(longest or len(words), len(words))
    block = GRAM
    if longest >= 2 * (2 * block - 1):
        distance, extender = _next_distance(words), _Extender(words)
    while longest >= 2 * (2 * block - 1):
        # Only blocks whose every part recurs soon enough can occur in the window.
        n = len(words) // block
        starts = np.flatnonzero(distance[:n * block].reshape(n, block)[:, :block - GRAM + 1].max(axis=1) <= 4 * block - 2) * block
        # A stretch inside a run of a period up to the block's length adds no run of its own.
        known = np.concatenate(found)
        known = known[known[:, 2] <= block]
        covered = np.zeros(len(words), "i8")  # where the furthest such run ends that began by then
        np.maximum.at(covered, known[:, 0], known.sum(axis=1))
        covered = np.maximum.accumulate(covered)
        starts = starts[covered[starts] < starts + 5 * block - 2]
        if len(starts):
            padded = np.concatenate([words, np.zeros(5 * block, "u8")])
            squares = np.concatenate([np.zeros(1, "u8"), np.cumsum(padded * padded % P)])
            for i, gap in _occurrences(padded, squares, starts, block):
                end = i + gap + block
                new = (end <= len(words)) & (covered[i] < end)
                found.append(extender.stretches(i[new], gap[new]))
        block *= 2
    runs = np.concatenate(found)
    runs[:, 1] += runs[:, 2]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has the multiples of its smallest period.
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)][:len(runs)]]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches, SLICE_BYTES):
        # Without arguments, bytes are split at space, tab, LF, VT, FF and CR.
        split = [(x or b"").split() for x in batch["text"].cast(pa.binary()).to_pylist()]
        sizes = np.array([len(x) for x in split], "i8")
        starts = np.cumsum(sizes + 1) - sizes - 1
        ids = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
        # A number of its own after each text keeps runs within it.
        joined = np.arange(len(ids) + len(split), dtype="i8")[::-1] + len(ids)
        inside = np.ones(len(joined), bool)
        inside[starts + sizes] = False
        joined[inside] = ids
        runs = find_runs(joined, sizes.max(initial=0))
        text = np.searchsorted(starts, runs[:, 0], side="right") - 1
        depth = np.zeros(len(joined) + 1, "i8")
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(depth) == 0
        collapsed = [b" ".join(words) for words in split]
        for k in np.unique(text):
            collapsed[k] = b" ".join([w for w, keep in zip(split[k], kept[starts[k]:starts[k] + sizes[k]], strict=True) if keep])
        fields = [pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
        ends = np.searchsorted(text, np.arange(len(split) + 1)).astype("i4")
        listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes), listed, pa.array(collapsed, pa.binary()).view(pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text with one period left of each.

    Words are separated by space, tab, LF, VT, FF and CR and numbered from 0. Returns
    `doc_id`, `n_words`, `runs` (array of `start`, `length` and `period`, ordered by start
    and period) and `collapsed`: the words that no run holds after its first period, joined
    by one space. A NULL or empty text has no words. Each row is handled by itself, so
    repeated rows give repeated results; other columns are left out.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line for each text of `find_periodic_runs`, to compare corpora without keeping texts.

    `start`, `length`, `period` and `exponent_milli` (thousandths of periods) tell of the longest
    run, the first of equals, and are NULL without one. `runs_sha256` is the digest of all runs,
    one `start,length,period` a line, and `collapsed_sha256` that of the collapsed text.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
