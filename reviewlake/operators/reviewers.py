"""Reviewer analyses: duplicates, active and repeat reviewers, shared audiences, rings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import session
from reviewlake.functions import is_star_rating, trim_whitespace
from reviewlake.operators.ranking import top_k_per_group

BLOCK_APPS = 1000  # apps, about, whose shared names one task counts with those of as many others


def _star():
    return is_star_rating("rating")


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (store, app, user, time, trimmed text), NULL equal to NULL."""
    return (reviews.groupBy("store", "app_id", "user_name", "review_date",
                            trim_whitespace("review").alias("review"))
            .agg(F.min("rating").alias("rating"), F.count(F.lit(1)).alias("n_copies"))
            .select("review", "rating", "user_name", "review_date", "app_id", "store", "n_copies"))


def top_reviewers(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The k names with most rows per store, with apps reviewed and mean rating."""
    per_name = (reviews.where(F.col("user_name").isNotNull())
                .groupBy("store", "user_name")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct("app_id").alias("n_apps"),
                     F.avg(F.when(_star(), F.col("rating"))).alias("mean_rating")))
    return (top_k_per_group(per_name, ["store"], [F.col("n").desc(), F.col("user_name").asc()], k)
            .select("store", "rank", "user_name", "n", "n_apps", "mean_rating"))


def repeat_reviewers(deduped: DataFrame, min_rows: int = 3) -> DataFrame:
    """Names with at least `min_rows` deduplicated reviews of the same app."""
    return (deduped.where(F.col("user_name").isNotNull())
            .groupBy("store", "app_id", "user_name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("review").alias("n_texts"),
                 F.min("review_date").alias("first_date"),
                 F.max("review_date").alias("last_date"),
                 F.avg(F.when(_star(), F.col("rating"))).alias("mean_rating"))
            .where(F.col("n") >= min_rows))


def _shared_names(members: DataFrame, apps: DataFrame, min_shared: int) -> DataFrame:
    """(block_a, place_a, block_b, place_b, shared): each two apps with at least `min_shared` names, once.

    `apps` has a block and a place in it for every app. A name sends its places in two blocks to
    the task that counts these blocks, which adds them to a table of app by app.
    """
    width = (apps.agg(F.max("place")).first()[0] or 0) + 1
    held = session.materialize(members.join(apps, ["store", "app_id"]).groupBy("user_name", "block")
                               .agg(F.collect_list("place").alias("places")), "audience-places")
    a = held.select("user_name", F.col("block").alias("block_a"), F.col("places").alias("places_a"))
    b = held.select("user_name", F.col("block").alias("block_b"), F.col("places").alias("places_b"))
    together = (a.join(b, "user_name").where("block_a < block_b OR (block_a = block_b AND size(places_a) > 1)").drop("user_name")
                .repartition("block_a", "block_b").sortWithinPartitions("block_a", "block_b"))

    def counted(blocks: tuple[int, int], counts: np.ndarray) -> pa.RecordBatch:
        one, two = np.nonzero((np.triu(counts, 1) if blocks[0] == blocks[1] else counts) >= min_shared)
        columns = np.full(len(one), blocks[0]), one, np.full(len(one), blocks[1]), two, counts[one, two]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["block_a", "place_a", "block_b", "place_b", "shared"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = counts = None
        for batch in batches:
            for *blocks, ours, theirs in zip(*(batch[c].to_numpy(zero_copy_only=False) for c in ("block_a", "block_b", "places_a", "places_b")), strict=True):
                if blocks != now:
                    if now:
                        yield counted(now, counts)
                    now, counts = blocks, np.zeros((width, width), "i8")
                counts[ours[:, None], theirs] += 1
        if now:
            yield counted(now, counts)

    return together.mapInArrow(count, "block_a long, place_a long, block_b long, place_b long, shared long")


def similar_audience_apps(reviews: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """For each app, the k apps whose reviewer-name sets overlap most (Jaccard).

    Apps are dealt to blocks, and the names that each two apps share are counted block by
    block, so the pairs of apps of a single name never become rows.
    """
    members = session.materialize(
        reviews.where(F.col("user_name").isNotNull() & F.col("app_id").isNotNull())
        .select("user_name", "store", "app_id").distinct(), "audience-members")
    sizes = members.groupBy("store", "app_id").agg(F.count(F.lit(1)).alias("size"))
    blocks = -(-sizes.count() // BLOCK_APPS) or 1
    place = F.row_number().over(Window.partitionBy("block").orderBy("store", "app_id")) - 1
    apps = session.materialize(sizes.withColumn("block", F.pmod(F.xxhash64("store", "app_id"), F.lit(blocks)))
                               .withColumn("place", place), "audience-apps")
    shared = session.materialize(_shared_names(members, apps, min_shared), "audience-shared")
    both = shared.unionByName(shared.select(
        F.col("block_b").alias("block_a"), F.col("place_b").alias("place_a"),
        F.col("block_a").alias("block_b"), F.col("place_a").alias("place_b"), "shared"))
    sa, sb = (apps.select(F.col("block").alias(f"block_{x}"), F.col("place").alias(f"place_{x}"), F.col("store").alias(f"{x}_store"),
                          F.col("app_id").alias(f"{x}_app"), F.col("size").alias(f"{x}_size")) for x in "ab")
    scored = (both.join(sa, ["block_a", "place_a"]).join(sb, ["block_b", "place_b"])
              .withColumn("jaccard", F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))))
    order = [F.col("jaccard").desc(), F.col("shared").desc(), F.col("b_store").asc(), F.col("b_app").asc()]
    return (top_k_per_group(scored, ["a_store", "a_app"], order, k)
            .select(F.col("a_store").alias("store"), F.col("a_app").alias("app_id"), "rank",
                    F.col("b_store").alias("other_store"), F.col("b_app").alias("other_app"),
                    "shared", "jaccard"))


def review_rings(reviews: DataFrame, min_chars: int = 30, min_size: int = 3) -> DataFrame:
    """Names linked by posting the same long text, grouped into connected components.

    Labels (the smallest name of a component) propagate over the name-text graph
    by repeated joins and min-aggregations, with pointer jumping, until no label
    changes; each round is written to the shared checkpoint folder to cut lineage. Texts posted by a single name link nothing and
    are dropped first.
    """
    text = trim_whitespace("review")
    # Every round shuffles the texts' digests, not the texts.
    edges = (reviews.where(F.col("user_name").isNotNull() & (F.length(text) >= min_chars))
             .select("user_name", F.unhex(F.sha2(text, 256)).alias("text")).distinct())
    linking = (edges.groupBy("text").agg(F.count(F.lit(1)).alias("names"))
               .where(F.col("names") >= 2).select("text"))
    edges = session.materialize(edges.join(linking, "text", "left_semi"), "ring-edges")
    labels = session.materialize(
        edges.select("user_name").distinct().withColumn("label", F.col("user_name")), "ring-labels")
    while True:
        text_label = (edges.join(labels, "user_name")
                      .groupBy("text").agg(F.min("label").alias("label")))
        hop = (edges.join(text_label, "text")
               .groupBy("user_name").agg(F.min("label").alias("label")))
        # Pointer jumping: a name also takes its label's label, so long chains
        # of linked names settle in a logarithmic number of rounds.
        jump = hop.alias("h").join(hop.alias("j"), F.col("h.label") == F.col("j.user_name"), "left")
        new_labels = session.materialize(
            jump.select(F.col("h.user_name").alias("user_name"),
                        F.least(F.col("h.label"), F.coalesce(F.col("j.label"), F.col("h.label"))).alias("label")),
            "ring-labels")
        settled = (new_labels.alias("n").join(labels.alias("o"), "user_name")
                   .where(F.col("n.label") != F.col("o.label")).isEmpty())
        labels = new_labels
        if settled:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    return (labels.join(sizes, "label").where(F.col("ring_size") >= min_size)
            .select("user_name", F.col("label").alias("ring_id"), "ring_size"))
