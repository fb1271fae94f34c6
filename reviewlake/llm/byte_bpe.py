"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text falls apart at white space into chunks, and a chunk into the pieces that
the vocabulary's split pattern names. A recursive query holds one row for each
token position of each new piece. In every round the rows join the merge table,
each piece contracts its leftmost pair of the lowest rank, and a piece without
such a pair is done. Ordered aggregation then lists the ids, and decodes them.
A worker remembers the chunks that it has seen, up to a limit in bytes, so frequent words are
encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.batches import by_text_size

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the vocabulary.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No piece crosses the end of such a chunk. Python counts four separators as white
# space that the pattern does not; texts with them are split by the pattern alone.
CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
SEPARATORS = re.compile("[\x1c-\x1f]")

MEMORY = 128 << 20  # bytes of known chunks, counted with their objects; a full memory drops most of them
ENTRY = 320  # bytes that an entry takes besides its characters
SLICE_BYTES = 2 << 20  # text encoded at once, unless a single one is longer
DECODED_ROWS = 1000
IDLE_SECONDS = 0.5  # for which an encoder waits for another task
BATCH = 50_000  # pieces of one query
LONG = 200  # bytes from which a piece contracts all places of a pair at once

MERGE_TABLE = """
CREATE TABLE merges AS
WITH splits AS (SELECT id, bytes, unnest(range(2, length(bytes), 2)) AS cut FROM vocabulary)
SELECT l.id * 65536::BIGINT + r.id AS pair, s.id AS merged
FROM splits s
JOIN vocabulary l ON l.bytes = left(s.bytes, s.cut)
JOIN vocabulary r ON r.bytes = substr(s.bytes, s.cut + 1)
"""

FIRST_TOKENS = """
CREATE OR REPLACE TEMP TABLE tokens AS
SELECT p.piece, p.position::INTEGER AS position, v.id AS token
FROM (SELECT piece, hex(bytes) AS bytes, unnest(range(octet_length(bytes))) AS position FROM pieces) p
JOIN vocabulary v ON v.bytes = substr(p.bytes, 2 * p.position + 1, 2)
"""

CONTRACT = """
CREATE OR REPLACE TEMP TABLE encoded AS
WITH RECURSIVE state AS (
    SELECT piece, position, lead(position) OVER w AS next, token, lead(token) OVER w AS following, 0 AS round
    FROM tokens WINDOW w AS (PARTITION BY piece ORDER BY position)
    UNION ALL
    SELECT s.piece, s.position,
           CASE WHEN s.position = m.position THEN m.after_next ELSE s.next END,
           CASE WHEN s.position = m.position THEN m.merged ELSE s.token END,
           CASE WHEN s.position = m.position THEN m.after_following
                WHEN s.next = m.position THEN m.merged ELSE s.following END,
           s.round + 1
    FROM state s JOIN (
        SELECT b.piece, b.best % 1048576 AS position, b.best // 1048576 AS merged, b.next,
               n.next AS after_next, n.following AS after_following
        FROM (SELECT piece, min(merged * 1048576::BIGINT + position) AS best,
                     arg_min(next, merged * 1048576::BIGINT + position) AS next
              FROM state JOIN merges ON pair = token * 65536::BIGINT + following GROUP BY piece) b
        JOIN state n ON n.piece = b.piece AND n.position = b.next
    ) m ON m.piece = s.piece AND s.position <> m.next
)
SELECT piece, position, token FROM state
JOIN (SELECT piece, max(round) AS round FROM state GROUP BY piece) USING (piece, round)
"""

# One round for a long piece: every place of its lowest-ranked pair, from the left and
# without overlap, becomes one token. `streak` counts neighbouring places of the pair.
CONTRACT_LONG = """
CREATE OR REPLACE TEMP TABLE tokens AS
WITH pairs AS (
    SELECT piece, row_number() OVER w AS position, token, merged
    FROM (SELECT piece, position, token, lead(token) OVER (PARTITION BY piece ORDER BY position) AS following
          FROM tokens)
    LEFT JOIN merges ON pair = token * 65536::BIGINT + following
    WINDOW w AS (PARTITION BY piece ORDER BY position)
), lowest AS (
    SELECT *, coalesce(merged = min(merged) OVER (PARTITION BY piece), false) AS hit FROM pairs
), streaks AS (
    SELECT *, position - coalesce(max(CASE WHEN NOT hit THEN position END) OVER w, 0) AS streak
    FROM lowest WINDOW w AS (PARTITION BY piece ORDER BY position ROWS UNBOUNDED PRECEDING)
), taken AS (
    SELECT *, hit AND streak % 2 = 1 AS take FROM streaks
)
SELECT piece, position, CASE WHEN take THEN merged ELSE token END AS token
FROM taken QUALIFY NOT coalesce(lag(take) OVER (PARTITION BY piece ORDER BY position), false)
"""

DECODE = """
SELECT piece, string_agg(token::VARCHAR, ' ' ORDER BY position) AS ids, unhex(string_agg(v.bytes, '' ORDER BY position)) AS bytes
FROM encoded JOIN vocabulary v ON v.id = token GROUP BY piece
"""

DECODE_IDS = """
SELECT text, unhex(string_agg(v.bytes, '' ORDER BY position)) AS bytes
FROM encoded_ids JOIN vocabulary v ON v.id = token GROUP BY text
"""


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in `folder` (default: the folder TOKENIZER_DIR names), under a megabyte."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder over one rank file."""

    def __init__(self, ranks: bytes):
        rows = [line.split() for line in ranks.splitlines() if line]
        vocabulary = pa.table({"id": pa.array([int(rank) for _, rank in rows], pa.int32()),
                               "token": pa.array([base64.b64decode(token) for token, _ in rows], pa.binary())})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "allocator_flush_threshold": "4MB"})
        self.db.register("ranks", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT id, hex(token) AS bytes FROM ranks")
        self.db.execute(MERGE_TABLE)
        self.known: dict[str, tuple[str, bytes]] = {}
        self.size = 0

    def _remember(self, chunk: str, ids: str, decoded: bytes) -> None:
        self.known[chunk] = ids, decoded
        self.size += ENTRY + len(chunk) + len(ids) + len(decoded)

    def _contract_long(self) -> None:
        size, before = 0, None
        while size != before:
            self.db.execute(CONTRACT_LONG)
            before, size = size, self.db.execute("SELECT count(*) FROM tokens").fetchone()[0]
        self.db.execute("CREATE OR REPLACE TEMP TABLE encoded AS FROM tokens")

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Remember the ids and the decoded bytes of each piece."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        short = [i for i, b in enumerate(raw) if len(b) < LONG]
        parts = [short[at:at + BATCH] for at in range(0, len(short), BATCH)]
        for part in [*parts, *([i] for i, b in enumerate(raw) if len(b) >= LONG)]:
            self.db.register("pieces", pa.table({"piece": pa.array(part, pa.int32()),
                                                 "bytes": pa.array([raw[i] for i in part], pa.binary())}))
            self.db.execute(FIRST_TOKENS)
            if len(raw[part[0]]) < LONG:
                self.db.execute(CONTRACT)
            else:
                self._contract_long()
            got = self.db.sql(DECODE).to_arrow_table()
            keys = [pieces[i] for i in got["piece"].to_pylist()]
            self.known.update(zip(keys, zip(got["ids"].to_pylist(), got["bytes"].to_pylist(), strict=True), strict=True))
            self.size += ENTRY * len(keys) + sum(map(len, keys)) + got["ids"].nbytes + got["bytes"].nbytes

    def _learn(self, chunks: list[str]) -> None:
        known = self.known
        split = [PIECES.findall(c) for c in chunks]
        self._learn_pieces(list({p for pieces in split for p in pieces if p not in known}))
        for chunk, pieces in zip(chunks, split, strict=True):
            if len(pieces) > 1:
                ids, decoded = zip(*[known[p] for p in pieces], strict=True)
                self._remember(chunk, " ".join(ids), b"".join(decoded))

    def encode(self, texts: list[str | None]) -> Iterator[list[tuple[str, bytes]]]:
        """For each text, of each of its chunks the ids in decimal, joined by spaces, and their decoded bytes."""
        split = [[] if not t else PIECES.findall(t) if SEPARATORS.search(t) else CHUNKS.findall(t) for t in texts]
        needed = {c for chunks in split for c in chunks}
        if self.size > MEMORY:  # keep what these texts use, which has the frequent words
            before, self.known, self.size = self.known, {}, 0
            for chunk in needed & before.keys():
                self._remember(chunk, *before[chunk])
        known = self.known
        new = needed - known.keys()
        if new:
            self._learn(list(new))
        for chunks in split:
            yield [known[c] for c in chunks]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        sizes = [len(x) for x in ids]
        self.db.register("encoded_ids", pa.table({
            "text": pa.array(np.repeat(np.arange(len(ids)), sizes), pa.int64()),
            "position": pa.array(np.arange(sum(sizes)), pa.int64()),
            "token": pa.array(np.concatenate([*ids, np.zeros(0, "i4")]).astype("i4"), pa.int32())}))
        found = dict(self.db.sql(DECODE_IDS).fetchall())
        return [found.get(i, b"") for i in range(len(ids))]


class _Shared:
    """A worker's encoder. It serves one task after the other and goes soon after the last one,
    so that other stages have the memory."""

    def __init__(self):
        self.codec, self.ranks, self.timer, self.lock = None, None, None, threading.Lock()

    @contextmanager
    def use(self, ranks: bytes) -> Iterator[ByteBpe]:
        with self.lock:
            if self.timer:
                self.timer.cancel()
            codec = self.codec if self.codec and self.ranks == ranks else ByteBpe(ranks)
            self.codec, self.ranks = codec, ranks
        try:
            yield codec
        finally:
            with self.lock:
                self.timer = threading.Timer(IDLE_SECONDS, self._release, [codec])
                self.timer.daemon = True
                self.timer.start()
            del codec

    def _release(self, codec: ByteBpe) -> None:
        with self.lock:
            if threading.current_thread() is self.timer and self.codec is codec:
                codec.known.clear()
                codec.db.close()
                self.codec = self.timer = None


@lru_cache(maxsize=1)
def _shared() -> _Shared:
    return _Shared()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every whole text, and what they decode to: `doc_id`, `n_tokens` (long), `ids`
    (array<int>) and `bytes`.

    A NULL or empty text has no ids and no bytes. Repeated rows are encoded each. Special tokens
    are never produced; their names in a text are ordinary text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared().use(ranks) as codec:
            for batch in by_text_size(batches, SLICE_BYTES):
                coded, decoded = [], []
                for chunks in codec.encode(batch["text"].to_pylist()):
                    coded.append(np.array(" ".join([c[0] for c in chunks]).split(), "i4"))
                    decoded.append(b"".join([c[1] for c in chunks]))
                ends = np.cumsum([0] + [len(c) for c in coded]).astype("i4")
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(coded), pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends).astype("i8")), ids, pa.array(decoded, pa.binary())],
                                                 names=["doc_id", "n_tokens", "ids", "bytes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, bytes binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The text of every list of ids, in bytes: `doc_id` and `bytes`. NULL or empty ids give no bytes."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared().use(ranks) as codec:
            for batch in (whole.slice(at, DECODED_ROWS) for whole in batches for at in range(0, whole.num_rows, DECODED_ROWS)):
                ids = [np.array(x if x is not None else [], "i4") for x in batch["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codec.decode(ids), pa.binary())],
                                                 names=["doc_id", "bytes"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, bytes binary")


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text, decode its ids, and keep only digests of both, to compare
    tokenizers or runs without storing the ids: `doc_id`, `n_tokens`, `ids_sha256` (of the
    decimal ids joined by spaces) and `decoded_sha256`. A NULL text counts as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared().use(ranks) as codec:
            for batch in by_text_size(batches, SLICE_BYTES):
                n, ids, decoded = [], [], []
                for chunks in codec.encode(batch["text"].to_pylist()):
                    coded = " ".join([c[0] for c in chunks])
                    n.append(coded.count(" ") + bool(coded))
                    ids.append(hashlib.sha256(coded.encode()).hexdigest())
                    decoded.append(hashlib.sha256(b"".join([c[1] for c in chunks])).hexdigest())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
