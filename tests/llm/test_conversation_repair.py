"""Repairs cost no more than the best that a plain search finds. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from reviewlake.llm.conversation_repair import (
    AFTER,
    ALLOWED,
    AT_END,
    ENDS,
    NEXT,
    ROLE,
    TURNS,
    cheapest_edits,
    conversation_digests,
    repair_conversations,
)

KIND = "conv_id long, turn long, role string, text string, at int, first string, piece string"


def search(turns: str) -> tuple[str, int]:
    """Cheapest edits, least letters first, by trying all edits in order of their cost."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return edits, cost
        heapq.heappush(heap, (cost + 2, edits + "I", i, NEXT[state]))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state))
            if turns[i] not in "bd":
                extra = turns[i].isupper()
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, NEXT[state]))
                if state in ALLOWED[turns[i].lower()]:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, AFTER[turns[i].lower()]))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(6)
    for _ in range(3000):
        turns = "".join(rng.choice(TURNS) for _ in range(rng.randint(0, 13)))
        edits, end, cost = cheapest_edits(turns)
        assert (edits + AT_END[end], cost + ENDS[end]) == search(turns)


def conversations() -> list[tuple]:
    rng, rows = random.Random(7), []
    for conv in [*range(60), None]:
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            text = rng.choice(["Hello there.", "How so?", "It breaks off", "", " \n\t", "Yes!  ", None, f"Answer {turn}."])
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            rows += [(conv, None if rng.random() < 0.05 else 3 * turn, role, text, 1, "x", None)] * rng.choice([1, 1, 1, 2])
    return rows + [(99, i, ("user", "assistant")[i % 2], f"Line {i}.", 1, None, None) for i in range(3000)] + [(98, 5, "user", "Again.", 1, None, None)] * 500


def expected(rows: list[tuple]) -> dict:
    out, grouped = {}, {}
    for conv, turn, role, text, *_ in rows:
        grouped.setdefault(conv, []).append((turn is not None, turn or 0, (" " if role is None else role), (" " if text is None else text)))
    for conv, turns in grouped.items():
        turns.sort()
        numbers = {t[1] for t in turns if t[0]}
        seen, letters = set(), ""
        for *_, role, text in turns:
            initial, bare = role[:1] if role[:1] in ("s", "u", "a") else "o", text.strip()
            letters += "b" if not bare else "d" if (role, text) in seen else initial if bare[-1] in ".!?" else initial.upper()
            seen.add((role, text))
        edits, cost = search(letters) if len(letters) < 400 else ("K" * 3000, 0) if conv == 99 else ("K" + "D" * 499 + "I", 1499)
        lines, state, left = [], 0, iter(turns)
        for edit in edits:
            *_, role, text = (None, None, "", "") if edit == "I" else next(left)
            if edit != "D":
                lines.append(f"{role if edit == 'K' else ROLE[state]}:{text}")
                state = AFTER[role[0]] if edit == "K" else NEXT[state]
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:], strict=False)]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, letters.count("b"), letters.count("d"),
                     sum(x.isupper() for x in letters), sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


def test_report_and_turns_do_not_depend_on_the_pieces(spark):
    rows = conversations()
    want = expected(rows)
    for bits in (2, 12):
        report, turns = repair_conversations(spark.createDataFrame(rows, KIND).repartition(4), bits)
        digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
        got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id)) for r in report.collect()}
        assert got == want


def test_no_conversations(spark):
    report, turns = repair_conversations(spark.createDataFrame([], KIND))
    assert report.collect() == [] and conversation_digests(turns).collect() == []
