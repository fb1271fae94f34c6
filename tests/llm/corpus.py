"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import random

KIND = "doc_id long, text string, lang string, source string, n_chars int, id long, size string, row int"


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared lines, NULL and empty texts, a repeated row, a NULL id, a very
    long text, and columns whose names the operators use themselves."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, line = prose(120), "  A line that several documents share "
    texts = [base, base, base.replace(base.split()[60], "changed", 1), base.upper(), prose(80), None, "", " \n\t ", "one two",
             "One  TWO", f"{prose(20)}\n{line}\n{prose(5)}", f"{line.lower()}\n\n{prose(9)}", prose(9000), "x" * 3000, line,
             f"{line}\n{line}", "é漢🙂 \x1c mixed\r\nends"]
    rows = [(10 * i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 1, "big", i) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, "a text without an id", None, "s1", 20, None, None, None)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, KIND)
