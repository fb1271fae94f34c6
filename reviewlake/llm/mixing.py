"""Mix sources to target weights by drawing fixed-length token blocks.

Each source's texts are packed into blocks of words. A source gets as many draws as
its target weight allows. Every draw lands in a pseudorandom output shard, so the
counts of the sources in a shard are multinomial, and takes the next block of a
pseudorandom permutation of the source's blocks. A block comes again only when all
others of its source have been drawn as often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # size of the mix, of all sizes together
MAX_REPEATS = 2
BLOCK_WORDS = 256
BUCKET_WORDS = 1 << 18  # about as many words of a source are packed by one task
DRAWS_PER_ROW = 1 << 12  # made by a task at a time
OUTPUT_SHARDS = 64
ROUNDS = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add `target` to the sources (`source`, `source_size`): `share` of all sizes, by weight.

    Sources take the weights in turn, by code point and NULL last. None gets more than
    `max_repeats` times its size; what is over goes to the others by weight. With the
    sources in order of size over weight, those that reach their limit come first, so one
    pass over running sums finds the level up to which the others are filled.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(order, F.lit(len(weights))))
                                .cast("double")).withColumn("limit", F.col("source_size") * float(max_repeats))
    every = Window.partitionBy()
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.sum("limit").over(fill) - F.col("limit")
    weight_left = F.sum("weight").over(every) - F.sum("weight").over(fill) + F.col("weight")
    level = (F.sum("source_size").over(every) * float(share) - full_before) / weight_left
    levels = weighted.withColumn("level", F.when(level < F.col("limit") / F.col("weight"), level))
    target = F.least("limit", F.coalesce(F.max("level").over(every) * F.col("weight"), "limit"))
    return levels.select("source", "source_size", target.alias("target"))


def _permuted(rows: DataFrame, index: Column, n: Column, source: Column) -> DataFrame:
    """Add `block`, the place of `index` in a pseudorandom permutation of 0..n-1 that belongs to the source.

    A Feistel network over a * b >= n pairs; results beyond n go through it again. Fewer than
    a of the a * b places lie beyond n, so a steps bring every index back, and hardly any needs one.
    """
    a, b = F.col("a"), F.col("b")

    def once(x: Column) -> Column:
        left, right = F.floor(x / b), F.pmod(x, b)
        for i in range(ROUNDS):
            if i % 2:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(i), source), b), b)
            else:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(i), source), a), a)
        return left * b + right

    again = F.aggregate(F.sequence(F.lit(1).cast("long"), a), F.col("block"), lambda x, _: F.when(x >= n, once(x)).otherwise(x))
    return (rows.withColumn("a", F.ceil(F.sqrt(n.cast("double")))).withColumn("b", F.ceil(n / a)).withColumn("block", once(index))
            .withColumn("block", F.when(F.col("block") < n, F.col("block")).otherwise(again)).drop("a", "b"))


def draw_blocks(sources: DataFrame, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """One row for each draw of the mix: `source_no`, `draw`, the output `shard` and the `block`.

    `sources` has `source_no`, the number of its `blocks` and of its `draws`.
    """
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / DRAWS_PER_ROW))
    spread = (sources.where("draws > 0").select("*", F.explode(rows).alias("row"))
              .repartition(tasks, "source_no", "row"))
    first = F.col("row") * DRAWS_PER_ROW
    draw = F.explode(F.sequence(first, F.least(first + DRAWS_PER_ROW, "draws") - 1))
    drawn = _permuted(spread.select("source_no", "blocks", draw.alias("draw")),
                      F.pmod("draw", "blocks"), F.col("blocks"), F.col("source_no"))
    shard = F.pmod(F.xxhash64("source_no", "draw"), F.lit(shards)).cast("int").alias("shard")
    return drawn.select("source_no", "draw", shard, "block")


def _packed(rows: DataFrame, targets: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Each row's place in its source's blocks, and the sources with blocks and draws.

    `rows` has `key`, `source` and `size`. Texts lie one after the other in buckets of a
    source, in the order of a hash, so no task packs a whole source.
    """
    numbered = targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    buckets = F.ceil(F.col("source_size") / BUCKET_WORDS)
    placed = (rows.where("size > 0").join(numbered, rows["source"].eqNullSafe(numbered["source"]))
              .select("source_no", "key", "size", F.pmod(F.xxhash64("key", F.lit(7)), buckets).alias("bucket")))
    order = Window.partitionBy("source_no", "bucket").orderBy(F.xxhash64("key"), "key")
    placed = materialize(placed.withColumn("start", F.sum("size").over(order) - F.col("size")), "packed")
    filled = placed.groupBy("source_no", "bucket").agg(F.ceil(F.max(F.col("start") + F.col("size")) / block_words)
                                                       .alias("blocks"))
    before = Window.partitionBy("source_no").orderBy("bucket")
    filled = materialize(filled.withColumn("first_block", F.sum("blocks").over(before) - F.col("blocks")), "packed")
    counts = filled.groupBy("source_no").agg(F.sum("blocks").alias("blocks"))
    draws = F.least(F.round(F.col("target") / (F.col("source_size") / F.col("blocks"))), F.col("blocks") * MAX_REPEATS)
    sources = numbered.join(counts, "source_no").withColumn("draws", draws.cast("long"))
    return placed.join(filled.select("source_no", "bucket", "first_block"), ["source_no", "bucket"]), sources


def _pieces(packed: DataFrame, block_words: int) -> DataFrame:
    """For each row (`key`) and block that holds words of it: the first of them and their number."""
    end = F.col("start") + F.col("size")
    own = packed.select("source_no", "key", "start", "size", "first_block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("i"))
    low = F.greatest(F.col("i") * block_words, "start")
    return own.select("source_no", "key", (F.col("first_block") + F.col("i")).alias("block"),
                      (low - F.col("start")).alias("first"),
                      (F.least((F.col("i") + 1) * block_words, end) - low).alias("words"))


def _taken_blocks(packed: DataFrame, sources: DataFrame, block_words: int, how: str = "inner") -> DataFrame:
    """The pieces of all rows, how often each is taken (`times`) and into which output `shards`.
    Blocks that are not drawn are left out, or with `how` "left" have NULL there."""
    drawn = draw_blocks(sources.select("source_no", "blocks", "draws")).groupBy("source_no", "block").agg(
        F.count("*").alias("times"), F.collect_list("shard").alias("shards"))  # MAX_REPEATS at most
    return _pieces(packed, block_words).join(drawn, ["source_no", "block"], how)


def _row_key() -> Column:
    """The same in every run; only rows with equal ids and texts share it."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"))


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(_row_key().alias("key"), F.col("source").cast("string").alias("source"), size.alias("size"))


def _targets(rows: DataFrame) -> DataFrame:
    return materialize(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")


def mixed_sizes(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words the mix takes of every document.

    Returns `doc_id`, `size` (its words), `source_size`, `target` (its source's), `taken`
    (repeats counted) and `shards`, the words that go into each output shard. NULL and empty
    texts have size 0 and are not taken; their `shards` are empty. Rows equal in id, source and
    text share what is taken of them evenly, and each lists the shards of all. A NULL source
    is a source of its own.
    """
    rows = materialize(_sized(docs).groupBy("key", "source", "size").agg(F.count("*").alias("copies")), "sizes")
    every = rows.select("key", "source", (F.col("size") * F.col("copies")).alias("size"))
    targets = _targets(every)
    packed, sources = _packed(every, targets, block_words)
    taken = (_taken_blocks(packed, sources, block_words).select("source_no", "key", "words", F.explode("shards").alias("shard"))
             .groupBy("source_no", "key", "shard").agg(F.sum("words").alias("words")).groupBy("source_no", "key")
             .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards"))
             .join(sources.select("source_no", F.col("source").alias("taken_source")), "source_no"))
    out = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    out = out.join(taken.withColumnRenamed("key", "taken_key"),
                   out["key"].eqNullSafe(F.col("taken_key")) & out["source"].eqNullSafe(F.col("taken_source")), "left")
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    total = F.coalesce("taken", F.lit(0))
    return out.select("*", copy.alias("copy")).select(
        F.col("key.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.floor(total / F.col("copies")) + (F.col("copy") < F.pmod(total, F.col("copies"))).cast("long")).alias("taken"),
        F.coalesce("shards", F.array().cast("array<struct<shard: int, words: bigint>>")).alias("shards"))


def mixed_blocks(docs: DataFrame, shards: int = OUTPUT_SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as blocks of words, to be written by output shard: `shard`, `source`, `draw`,
    `doc_ids` and `text`.

    A block has `block_words` words, or fewer at the end of a bucket of its source. They come from
    the documents `doc_ids`, in this order, with one line feed between documents and the blanks
    after each word as they were. In every shard the sources' counts are a multinomial draw by
    their targets. Rows equal in id and text count as one.
    """
    rows = materialize(_sized(docs).distinct(), "sizes")
    packed, sources = _packed(rows, _targets(rows), block_words)
    sources = materialize(sources, "mixed-sources")
    own = F.sort_array(F.collect_list(F.struct("first", "words", "block"))).alias("pieces")
    pieces = _pieces(packed, block_words).groupBy("source_no", "key").agg(own)
    texts = docs.select(_row_key().alias("key"), F.col("source").cast("string").alias("source"), "text").distinct()
    texts = texts.join(sources.select("source", "source_no"), texts["source"].eqNullSafe(sources["source"])).select("source_no", "key", "text")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)).alias("all_words")
    cut = (texts.join(pieces, ["source_no", "key"]).select("source_no", "key", words, F.col("pieces"))
           .select("source_no", "key", F.explode(F.transform("pieces", lambda p: F.struct(
               p["block"].alias("block"), F.array_join(F.slice("all_words", (p["first"] + 1).cast("int"), p["words"].cast("int")), "")
               .alias("text")))).alias("piece")))
    # Documents of a block lie in the order of their hashes, as they were packed.
    place = F.struct(F.xxhash64("key").alias("hash"), F.col("key"), F.col("piece.text").alias("text"))
    blocks = (cut.groupBy("source_no", F.col("piece.block").alias("block")).agg(F.sort_array(F.collect_list(place)).alias("parts"))
              .select("source_no", "block", F.col("parts.key.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n").alias("text")))
    return (draw_blocks(sources.select("source_no", "blocks", "draws"), shards).join(blocks, ["source_no", "block"])
            .join(sources.select("source_no", "source"), "source_no").select("shard", "source", "draw", "doc_ids", "text"))


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix, with the columns of `docs`.

    A document whose blocks are all drawn stays as it is, and comes again if they are all
    drawn twice. Of others the words in drawn blocks stay, with the blanks after them.
    Documents without words, or without any drawn block, go. Rows equal in id and text
    are taken alike.
    """
    rows = materialize(_sized(docs).distinct(), "sizes")
    packed, sources = _packed(rows, _targets(rows), block_words)
    times = F.sort_array(F.collect_list(F.struct("first", "words", F.coalesce("times", F.lit(0)).alias("times"))))
    blocks = (_taken_blocks(packed, sources, block_words, "left").groupBy("key").agg(times.alias("blocks"))
              .where(F.exists("blocks", lambda b: b["times"] > 0)))
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.array_max(F.transform("blocks", lambda b: b["times"])) - 1))
    taken = (docs.select(F.struct("*").alias("document"), _row_key().alias("key")).join(blocks, "key")
             .select("document", "blocks", copy.alias("copy")))

    def is_taken(_: Column, i: Column) -> Column:
        first = F.get("blocks", F.lit(0))["words"]
        block = F.when(i < first, 0).otherwise(F.floor((i - first) / block_words) + 1).cast("int")
        return F.get("blocks", block)["times"] > F.col("copy")

    words = F.regexp_extract_all("document.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    whole = F.forall("blocks", lambda b: b["times"] > F.col("copy"))
    text = F.when(whole, F.col("document.text")).otherwise(F.array_join(F.filter(words, is_taken), ""))
    columns = [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]
    return taken.withColumn("text", text).select(*columns)
