"""Periodic runs equal those that a plain search finds."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reviewlake.llm import periodic_runs
from tests.llm.corpus import frame, odd_documents


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, period by period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(12, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((start, length, q) for (start, length), q in found.items())


def looped_words(rng: random.Random) -> list[int]:
    kinds, words = rng.choice([1, 2, 3, 5, 50]), []
    while len(words) < rng.choice([5, 30, 120, 400]):
        words += [rng.randrange(kinds) for _ in range(rng.randint(1, rng.choice([3, 40, 90])))] * rng.choice([1, 1, 2, 3, 7])
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        words = looped_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words)).tolist()] == plain_runs(words)


def test_equal_hashes_of_different_words_change_nothing(monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(periodic_runs._Extender, "_equal", lambda self, i, gap, size: (i >= 0) & (i + gap + size <= self.n))
    for _ in range(50):
        words = looped_words(rng)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words)).tolist()] == plain_runs(words)


@pytest.mark.parametrize("block", [8, 64, 512])
def test_transforms_count_every_occurrence(block):
    rng = np.random.default_rng(block)
    words = rng.integers(0, 2, 40 * block).astype("u8")
    words[3 * block:20 * block] = np.tile(words[:block], 17)
    padded = np.concatenate([words, np.zeros(5 * block, "u8")])
    squares = np.concatenate([np.zeros(1, "u8"), np.cumsum(padded * padded)])
    starts = np.arange(0, len(words), block)
    got = {(int(i), int(d)) for a, b in periodic_runs._occurrences(padded, squares, starts, block) for i, d in zip(a, b, strict=True)}
    want = {(int(i), d) for i in starts for d in range(2 * block - 1, 4 * block - 1)
            if np.array_equal(padded[i:i + block], padded[i + d:i + d + block])}
    assert got == want and want


def test_runs_and_collapsed_texts_of_odd_documents(spark):
    loop = "a b c d e " * 9
    texts = [f"x y {loop}z", "same " * 5000, " ".join(f"w{i}" for i in range(900)) * 3, "no\tblank\x0bbut\x1cone"]
    rows = odd_documents() + [(1000 + i, t, "en", None, 1, None, None, None) for i, t in enumerate(texts)]
    found = periodic_runs.find_periodic_runs(frame(spark, rows)).cache()
    got = sorted((r.doc_id is None, r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed, r.n_words) for r in found.collect())
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((doc_id is None, doc_id or 0, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words)))
    assert got == sorted(want)
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(found).collect()}
    first = summary[1000]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 2, 45, 5, 9000)
    assert first.runs_sha256 == hashlib.sha256(b"2,45,5\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x y a b c d e z").hexdigest()
    assert summary[1003].start is None and summary[1003].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert periodic_runs.summarise_runs(periodic_runs.find_periodic_runs(frame(spark, []))).collect() == []
