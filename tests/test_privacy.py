"""Pseudonyms, masked contacts and erased reviewers. Names, numbers and addresses are made up."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas, session
from reviewlake.operators.privacy import hmac_sha256, mask_contacts
from reviewlake.plans import ingest, publish
from reviewlake.plans.reviews import open_tables, reviews_of, store_snapshots
from reviewlake.sources.snapshots import scan_snapshots
from tests.compare import bag
from tests.conftest import tables_dir


@pytest.mark.parametrize("secret", ["k", "a key of just the block's length " * 2, "é" * 80])
def test_keyed_hash(spark, secret):
    names = ["", "An", "an", " An", "Đỗ Tâm", "x" * 500]
    got = spark.createDataFrame([(n,) for n in [*names, None]], "n string").select("n", hmac_sha256(F.col("n"), secret).alias("h")).collect()
    want = {n: hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in names}
    assert {r.n: r.h for r in got} == want | {None: None}


def test_contacts(spark):
    cases = {
        "write to a.b@c.example now": "write to [email] now", "x@y": "[email]", "@home or me@": "@home or me@", "a@@": "[email]",
        "one\tme@x\r\ntwo": "one\t[email]\r\ntwo", "(me@x)": "[email]", "a b@c": "[email]", "call 0912 345-678!": "call [phone]!",
        "12345678": "12345678", "1234  56789": "1234  56789", "12 345 678 9": "[phone]", "v123456789x": "v[phone]x",
        "1-2-3-4-5-6-7-8-9-": "[phone]-", "١٢٣٤٥٦٧٨٩": "١٢٣٤٥٦٧٨٩", "0912345678@x": "[email]", "": "", None: None, "y" * 50000: "y" * 50000,
    }
    got = spark.createDataFrame([(c,) for c in cases], "c string").select("c", mask_contacts(F.col("c")).alias("m")).collect()
    assert {r.c: r.m for r in got} == cases


def test_masked_table(spark):
    folder = tables_dir("odd")
    one, other = (publish.publish_masked_reviews(spark, folder, secret).collect() for secret in ("one", "other"))
    again = publish.publish_masked_reviews(spark, folder, "one")
    assert again.columns == ["review", "rating", "reviewer", "review_date", "app_id", "store"] and bag(again.collect()) == bag(one)
    reviews = reviews_of(open_tables(spark, folder)).collect()
    name = lambda n: n and hmac.new(b"one", n.encode(), hashlib.sha256).hexdigest()
    keep = lambda r: (r.rating, r.review_date, r.app_id, r.store)
    assert bag((name(r.user_name), *keep(r)) for r in reviews) == bag((r.reviewer, *keep(r)) for r in one)
    assert not {r.reviewer for r in one if r.reviewer} & {r.reviewer for r in other}


def test_erased_reviewers_stay_away(spark):
    folder = tables_dir("odd")
    usual = ingest.refresh_and_publish(spark, folder).collect()
    names = sorted({r.user_name for r in usual if r.user_name})[::7]
    got = publish.erase_reviewers(spark, folder, names).collect()
    assert bag(got) == bag(r for r in usual if r.user_name not in names) and len(got) < len(usual)
    assert bag(publish.erase_reviewers(spark, folder, ["nobody has this name"]).collect()) == bag(usual)


def test_erasing_from_snapshots(spark):
    tables = open_tables(spark, tables_dir("odd"))
    root = session.new_run_folder(spark, "snapshots")
    store_snapshots(tables, root)
    name = {schemas.APPLE_API: lambda r: r.attributes and r.attributes.userName, schemas.APPLE_WEB: lambda r: r.user_name,
            schemas.GOOGLE: lambda r: r.userName}
    before = {feed: rows.collect() for feed, rows in scan_snapshots(spark, root).items()}
    gone = {sorted({name[feed](r) for r in rows} - {None, ""})[0] for feed, rows in before.items()}
    # All reviews of one small app go, too.
    gone |= {r.user_name for r in before[schemas.APPLE_WEB] if r.app_id == before[schemas.APPLE_WEB][0].app_id and r.user_name}
    erased = spark.createDataFrame([(n,) for n in gone], "user_name string")
    for _ in range(2):
        publish.erase_from_snapshots(spark, root, erased)
        for feed, rows in scan_snapshots(spark, root).items():
            assert bag(rows.collect()) == bag(r for r in before[feed] if name[feed](r) not in gone)


def test_erasure_does_not_shuffle_the_published_table(spark, monkeypatch):
    plans, delete = [], publish.delete_rows

    def noted(keys, name, root):
        kept = spark.table(name).join(keys.distinct(), keys.columns, "left_anti")
        plans.append(kept._jdf.queryExecution().executedPlan().toString())
        return delete(keys, name, root)

    monkeypatch.setattr(publish, "delete_rows", noted)
    publish.erase_reviewers(spark, tables_dir("sf0.001"))
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
