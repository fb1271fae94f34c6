"""Drop lines that many documents share, keeping the first occurrence.

Two Bloom filters, one of positions hit once and one of positions hit twice, tell
which lines may occur in several documents. Every task fills a pair for its own
lines; Spark merges the pairs part by part. Only lines that the second filter
suspects are shuffled, to confirm them exactly and to find their first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BITS_PER_LINE = 16
PART_BITS = 14  # of the filter's positions, by which its parts are told apart
# The largest filter, 128 MB. More lines are handled in several passes, each over the
# lines whose hash falls to it, so the filter keeps its precision.
MAX_BITS = 30
LAST_ID = (1 << 63) - 1  # stands for a NULL id, which comes after all others


def line_key(line: Column) -> Column:
    """The form in which lines are compared: no blanks at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    h = hashes.view("u8")
    return h & mask, (h >> np.uint64(33)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)


def _seen_twice(hashes: DataFrame, bits: int) -> np.ndarray:
    """The filter of positions hit at least twice, as packed bits."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b["hash"].to_numpy() for b in batches]
        if not own:
            return
        hit, times = np.unique(np.concatenate(_positions(np.concatenate(own), bits)), return_counts=True)
        parts, starts = np.unique(hit >> np.uint64(PART_BITS), return_index=True)
        low = (hit & np.uint64((1 << PART_BITS) - 1)).astype("u2")
        once = [x.tobytes() for x in np.split(low, starts[1:])]
        twice = [x[n > 1].tobytes() for x, n in zip(np.split(low, starts[1:]), np.split(times, starts[1:]), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(parts.astype("i8")), pa.array(once, pa.binary()),
                                          pa.array(twice, pa.binary())], names=["part", "once", "twice"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        hits = np.zeros(1 << PART_BITS, "i8")
        for column in ("once", "twice"):  # a position hit twice counts once in each
            for own in parts[column]:
                hits[np.frombuffer(own, "u2")] += 1
        return pd.DataFrame({"part": parts["part"][:1], "bits": [np.packbits(hits > 1).tobytes()]})

    merged = (hashes.mapInArrow(fill, "part long, once binary, twice binary")
              .groupBy("part").applyInPandas(merge, "part long, bits binary"))
    out = np.zeros(1 << (bits - 3), "u1")
    for part, packed in merged.toLocalIterator():
        at = part << (PART_BITS - 3)
        out[at:at + len(packed)] = np.frombuffer(packed, "u1")
    return out


def _suspects(lines: DataFrame, bits: int) -> DataFrame:
    """The lines whose every position was hit twice: all repeated ones and a few others."""
    twice = lines.sparkSession.sparkContext.broadcast(_seen_twice(lines.select("hash"), bits))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.ones(batch.num_rows, bool)
            for at in _positions(batch["hash"].to_numpy(), bits):
                found &= (twice.value[(at >> np.uint64(3)).astype("i8")] >> (7 - (at & np.uint64(7)).astype("u1")) & 1) > 0
            yield batch.filter(pa.array(found)).select(["id", "key"])

    return lines.select("id", "key", "hash").mapInArrow(probe, "id long, key string")


def _repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """For each document id, the keys that an earlier document holds too."""
    keys = F.filter(F.array_distinct(F.transform(F.split("text", "\n", -1), line_key)),
                    lambda k: F.char_length(k) >= min_chars)
    lines = docs.select("id", F.explode(keys).alias("key")).withColumn("hash", F.xxhash64("key"))
    # As many as there are line breaks, and one more for each text.
    n = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    bits = max(PART_BITS + 6, int(n * BITS_PER_LINE - 1).bit_length())
    passes = 1 << max(0, bits - MAX_BITS)
    suspects = None
    for i in range(passes):
        own = lines if passes == 1 else lines.where(F.pmod(F.xxhash64("hash"), F.lit(passes)) == i)
        found = materialize(_suspects(own, min(bits, MAX_BITS)), "line-suspects")
        suspects = found if suspects is None else suspects.unionByName(found)
    first = materialize(suspects.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                        .where("first < last").select("key", "first"), "repeated-lines")
    return suspects.join(first, "key").where("id > first").groupBy("id").agg(F.collect_set("key").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove every line that a document with a smaller `doc_id` holds too.

    Lines are compared without blanks at their ends and with A-Z in lower case; only
    those of at least `min_chars` code points count. Within its first document a line
    stays as often as it occurs. Returns the columns of `docs`, `text` without the
    dropped lines, in a struct `document`, and `n_lines` and `n_dropped` (long). A NULL
    text counts as one empty line and becomes an empty text. Rows that repeat a doc_id
    are one document; a NULL doc_id comes after all others.
    """
    rest = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"), F.struct(*rest).alias("rest"))
    joined = keyed.join(_repeated_lines(keyed.select("id", "text"), min_chars), "id", "left").drop("id")
    lower = str.maketrans(UPPER, LOWER)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, repeated in zip(batch["text"].to_pylist(), batch["repeated"].to_pylist(), strict=True):
                lines = kept = text.split("\n")
                if repeated:
                    gone = set(repeated)
                    kept = [x for x in lines if x.strip(BLANKS).translate(lower) not in gone]
                    text = "\n".join(kept)
                texts.append(text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                              pa.array(n_dropped, pa.int64())], names=["rest", "text", "n_lines", "n_dropped"])

    kind = docs.select(F.struct(*rest).alias("rest")).schema["rest"].dataType.simpleString()
    cleaned = joined.select("rest", "text", "repeated").mapInArrow(
        keep, f"rest {kind}, text string, n_lines long, n_dropped long")
    columns = [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return cleaned.select(F.struct(*columns).alias("document"), "n_lines", "n_dropped")
