"""Toxicity of texts whose insults may be disguised.

A disguised word is taken as a plain word sent through a noisy channel that writes
digits and signs for letters, repeats letters or puts blanks and signs between them.
Its spelling is a lattice of possible letters; the Viterbi path under a trigram model
of the corpus's own characters restores it. Restored texts are then scored by the
beginnings of words that labelled toxic documents have and others lack.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reviewlake.session import materialize

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i"}
FILLERS = ".-_*'~^`,:;/\\#"
LIKE_COST, DROP_COST = 0.5, 2.0  # in nats, for a lookalike and for a sign that is left out
BREAK_COST = 2.0  # for a blank or filler that parts words although a single letter stands beside it, or else joins them
SPACED = re.compile(r"(?<!\S)(?:\S[ \t]+){2,}\S(?!\S)")
DISGUISED = re.compile(r"(.)\1\1|[^\W\d_](?:[^\w\s]|_)+[^\W\d_]|[^\W\d_][\d@$!|+(€£¡]|[\d@$!|+(€£¡][^\W\d_]")
# Latin letters that stand single and mean themselves, or a run of one character.
RUNS = re.compile(r"((?:([a-z\u00df-\u00f6\u00f8-\u024f])(?!\2))+)|(.)\3*", re.S)
DOUBLED = re.compile(r"([^\W\d_])\1")
MARKS = string.punctuation + "«»„“”‘’…¿¡"

CLASSES = 64  # of characters: none, a to z, and 37 for all other letters
TRAINING_DOCUMENTS = 16_000  # labelled documents to learn from, drawn by hash
MIN_DOCUMENTS = 4  # toxic ones that hold a word beginning
LONGEST_BEGINNING = 12
SHORTEST_WITHIN = 4  # letters of a word that counts anywhere in a stretch
WORD_LENGTH = 6  # characters that count as one word in a text's length
# Letters of scripts that set no blanks between words; any of them may begin one.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                      "\uff66-\uff9f\U00020000-\U0003ffff]+")
UNSPACED_WORD = 4  # characters of such a word that are looked at, two at least
REMEMBERED = 500_000  # words a worker keeps; a full memory starts anew
LONGEST_REMEMBERED = 100
THRESHOLD = 0.7

_letters = [chr(i) for i in range(0x250)]
CLASS_OF = np.array([0 if not c.isalpha() else ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 37 for c in _letters], "u1")
CLASS_OF_LETTER = dict(zip(_letters, CLASS_OF.tolist(), strict=True))


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "u4")
    return np.where(points < len(CLASS_OF), CLASS_OF[np.minimum(points, len(CLASS_OF) - 1)], 63).astype("i4")


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a character class after the two before it, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, "i8")
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            c = _classes("  ".join([t.lower() for t in batch["text"].to_pylist() if t]) + " ")
            total += np.bincount(c[:-2] * CLASSES ** 2 + c[1:-1] * CLASSES + c[2:], minlength=CLASSES ** 3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["gram", "n"])

    counts = np.full(CLASSES ** 3, 0.05)
    found = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    if found.num_rows:
        counts[found["gram"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(2, keepdims=True))


def _meanings(run: re.Match[str]) -> list[tuple[str, float]]:
    """What a run may stand for, with the log-probability of each."""
    if run[1]:
        return [(run[1], 0.0)]
    c, n = run[3], len(run[0])
    if c.isalpha():
        return [(c, 0.0), (c * 2, 0.0)] if n > 1 else [(c, 0.0)]
    if c in LOOKALIKES:
        letters = [(x * k, -LIKE_COST * k) for x in LOOKALIKES[c] for k in range(1, min(n, 2) + 1)]
        return letters + [("", -DROP_COST), (" ", -DROP_COST)] * (not c.isdigit())
    if c in FILLERS or c.isspace():
        before, after = run.string[max(0, run.start() - 2):run.start()], run.string[run.end():run.end() + 2]
        parts = c.isspace() and n > 1 or len(before) == len(after) == 2 and (before + after).isalpha()
        return [("", -BREAK_COST * parts), (" ", -BREAK_COST * (not parts))]
    return [(c, 0.0)] if category(c)[0] in "MN" else [(" ", 0.0), ("", -DROP_COST)]


def restore(stretch: str, model: np.ndarray | list) -> str:
    """The most probable plain spelling of a lower-case stretch of text, without the signs around
    it. Every blank or sign may lie within a word or between two; a blank parts the words."""
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in [*map(_meanings, RUNS.finditer(stretch)), [(" ", 0.0)]]:
        if len(paths) == len(options) == 1:  # nothing to choose, and what all later paths share needs no score
            ((a, b), (score, path)), letters = *paths.items(), options[0][0]
            for c in letters:
                a, b = b, CLASS_OF_LETTER.get(c, 63)
            paths = {(a, b): (score, (path, letters))}
            continue
        best: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in paths.items():
            for letters, cost in options:
                x, y, total = a, b, score + cost
                for c in letters:
                    z = CLASS_OF_LETTER.get(c, 63)
                    total += model[x][y][z]
                    x, y = y, z
                if (x, y) not in best or total > best[x, y][0]:
                    best[x, y] = (total, (path, letters) if letters else path)
        paths = best
    path, letters = max(paths.values(), key=lambda p: p[0])[1], []
    while path:
        path, last = path
        letters.append(last)
    return " ".join("".join(reversed(letters)).split())


class Restorer:
    """The distinct words of a text as they were meant.

    A word with doubled letters comes with its restored spelling after a blank, as either may be
    meant. A stretch that holds several words comes as these and once more as a whole, before which
    a blank stands: where its words begin is only probable. In scripts without blanks a word is
    taken to begin at every character.
    """

    def __init__(self, model: np.ndarray):
        self.model, self.known = model.tolist(), {}  # lists are read faster one by one

    def _plain(self, stretch: str, unspaced: bool) -> str | tuple[str, ...]:
        """The word that a stretch of text is, or all that it may hold."""
        plain = stretch.strip(MARKS)
        if " " in stretch or "\t" in stretch or DISGUISED.search(stretch):
            plain = restore(stretch.strip(".,;:?\"'"), self.model)
        elif DOUBLED.search(plain):
            other = restore(plain, self.model)
            return plain if other == plain or " " in other else f"{plain} {other}"
        runs = UNSPACED.findall(plain) if unspaced else []
        if not runs and " " not in plain:
            return plain
        return (*plain.split(), " " + plain, *(run[i:i + UNSPACED_WORD] for run in runs for i in range(len(run))))

    def words(self, text: str) -> set[str]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        text, known, out = text.lower(), self.known, set()
        unspaced = UNSPACED.search(text) is not None
        for stretch in {*text.split(), *(m[0] for m in SPACED.finditer(text))}:
            plain = known.get(stretch)
            if plain is None:
                plain = self._plain(stretch, unspaced)
                if len(stretch) < LONGEST_REMEMBERED:
                    known[stretch] = plain
            if type(plain) is str:
                out.add(plain)
            else:
                out.update(plain)
        return out


def _beginnings(word: str) -> list[str]:
    """What a word begins with, in each of its spellings, and the word itself before a blank."""
    if word[:1] == " ":
        return []
    return [b for w in word.split(" ") for b in (*(w[:n] for n in range(2 if UNSPACED.match(w) else 3, min(len(w), LONGEST_BEGINNING + 1))), w + " ")]


class Scorer:
    """Evidence from word beginnings, weighed by a logistic curve."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.curve, self.known = lexicon, np.zeros(4), {}
        self.heads = {sign[:2] for sign in lexicon}  # most words begin with none of them
        self.within: dict[str, list[str]] = {}  # whole words by their first letters, the longest first
        for word in sorted((w[:-1] for w in lexicon if w[-1] == " " and len(w) > SHORTEST_WITHIN), key=len, reverse=True):
            self.within.setdefault(word[:SHORTEST_WITHIN], []).append(word)

    def _within(self, letters: str) -> set[str]:
        """The whole signs that a stretch of letters holds, wherever they stand."""
        n, at, found = SHORTEST_WITHIN, 0, set()
        if self.within.keys().isdisjoint([letters[i:i + n] for i in range(len(letters) - n + 1)]):
            return found
        while at <= len(letters) - n:
            word = next((w for w in self.within.get(letters[at:at + n], ()) if letters.startswith(w, at)), "")
            if word:
                found.add(word)
            at += len(word) or 1
        return found

    def _signs(self, word: str) -> list[float]:
        """The weights of the signs in a word: of its beginning and of whole signs further on. Of a
        stretch of several words, only those that none of its words shows."""
        words = word.split()
        if word[:1] == " ":
            return [self.lexicon[w + " "] for w in self._within("".join(words)) if not any(w in own for own in words)]
        begins = 0.0
        if not self.heads.isdisjoint([(w + " ")[:2] for w in words]):
            begins = max([self.lexicon.get(b, 0.0) for b in _beginnings(word)])
        within = {w for own in words for w in self._within(own) if not (begins and own.startswith(w))}
        return [w for w in (begins, *(self.lexicon[w + " "] for w in within)) if w]

    def evidence(self, words: set[str]) -> tuple[float, float, float]:
        """The strongest sign, the sum of the five strongest, and the text's length."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, found, size = self.known, [], 0
        for word in words:
            weights = known.get(word)
            if weights is None:
                weights = self._signs(word)
                if len(word) < LONGEST_REMEMBERED:
                    known[word] = weights
            if weights:
                found += weights
            if word[:1] != " ":
                size += len(word)
        found.sort(reverse=True)
        return (found[0] if found else 0.0), sum(found[:5]), math.log1p(size / WORD_LENGTH)

    def fit(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method, with a small penalty."""
        x, w = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(4)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            penalty = np.array([1e-6, 0.1, 0.1, 0.1])
            w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (toxic - p) - penalty * w)
        self.curve = w

    def score(self, words: set[str]) -> float:
        z = float(self.curve[0] + np.dot(self.curve[1:], self.evidence(words)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def train(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> Scorer:
    """Learn from labelled documents (`labels`: `doc_id`, `toxic`), half of them for the
    words and half for the curve. Without labels of both kinds every score is a half."""
    labels = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half")
    own = materialize(docs.join(F.broadcast(labels), "doc_id").where("text IS NOT NULL").select("text", "toxic", half)
                      .repartition(12), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found = Restorer(model), (Counter(), Counter())

        def counts() -> pa.RecordBatch:
            keys = list(found[1] | found[0])
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([found[1][k] for k in keys], pa.int64()),
                                               pa.array([found[0][k] for k in keys], pa.int64())], names=["word", "bad", "good"])

        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found[toxic > 0].update({b for w in restorer.words(text) for b in _beginnings(w)})
                if len(found[0]) + len(found[1]) > 2 * REMEMBERED:
                    yield counts()
                    found = (Counter(), Counter())
        yield counts()

    n = dict(own.where("half = 0").groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect())
    if len(n) < 2:
        return Scorer({})
    # The log-odds that are left after one and a half standard errors.
    odds = F.log((F.col("bad") + 0.5) / (n[1] + 1.0)) - F.log((F.col("good") + 0.5) / (n[0] + 1.0))
    weight = odds - 1.5 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    lexicon = (own.where("half = 0").select("text", "toxic").mapInArrow(count, "word string, bad long, good long")
               .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
               .where(F.col("bad") >= MIN_DOCUMENTS).select("word", weight.alias("weight")).where("weight > 0.7"))
    scorer = Scorer(dict(lexicon.collect()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            rows = [scorer.evidence(restorer.words(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array([r[i] for r in rows], pa.float64()) for i in range(3)),
                                              batch["toxic"]], names=["a", "b", "c", "toxic"])

    rows = own.where("half = 1").select("text", F.col("toxic").cast("int")).mapInArrow(
        weigh, "a double, b double, c double, toxic int").toPandas()
    scorer.fit(rows[["a", "b", "c"]].to_numpy().reshape(-1, 3), (rows["toxic"] > 0).to_numpy().astype("f8"))
    scorer.known = {}
    return scorer


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back to measure the scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `toxicity` (double, 0 to 1) to all documents; only their texts are judged.

    Labels of held-out documents are not used. A NULL or empty text gets the score of a
    text without any sign.
    """
    model = character_model(docs)
    scorer = train(docs.select("doc_id", "text"), labels.where(~held_out()), model)
    rest = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            scores = [scorer.score(restorer.words(t or "")) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=["rest", "text", "toxicity"])

    rows = docs.select(F.struct(*rest).alias("rest"), "text")
    schema = StructType([*rows.schema.fields, StructField("toxicity", DoubleType())])
    scored = rows.mapInArrow(score, schema)
    columns = [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return scored.select(F.struct(*columns).alias("document"), "toxicity")
