"""Corpus operators against plain Python on small odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import (
    byte_bpe,
    edit_fingerprints,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    sharding,
    toxicity,
    url_filter,
    vector_search,
)
from tests.llm.corpus import frame, odd_documents

LAST = 1 << 63
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_shards_have_all_rows_and_gapless_slots(spark):
    rows = sharding.shard_documents(frame(spark), shards=3).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d[0] for d in odd_documents())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= {0, 1, 2}
    assert sharding.shard_documents(frame(spark, []), shards=3).count() == 0


def test_shards_split_a_hot_value_evenly(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("hot").alias("source"), F.lit(100).alias("bytes"))
    sizes = [r["count"] for r in sharding.kd_tree_shards(docs, ["source"], "bytes", target_bytes=250_000).groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.05 * 2500


def test_repeated_lines_stay_in_their_first_document_only(spark):
    key = lambda x: ascii_lower(x.strip(line_dedup.BLANKS))
    holders = defaultdict(set)
    for d in odd_documents():
        for line in (d[1] or "").split("\n"):
            holders[key(line)].add(LAST if d[0] is None else d[0])
    want = Counter()
    for d in odd_documents():
        lines = (d[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (LAST if d[0] is None else d[0])]
        want[d[0], "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    out = line_dedup.drop_repeated_lines(frame(spark))
    assert Counter((r.document.doc_id, r.document.text, r.n_lines, r.n_dropped) for r in out.collect()) == want
    assert out.select("document.*").columns == frame(spark).columns
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    sets = []
    for d in odd_documents():
        w = WORD.findall(ascii_lower(d[1] or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for _ in sets:  # enough rounds to spread the smallest member over any chain of links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    first = defaultdict(lambda: LAST)
    for d, g in zip(odd_documents(), group, strict=True):
        first[g] = min(first[g], LAST if d[0] is None else d[0])
    want = Counter((d[0], len(s), None if first[g] == LAST else first[g]) for d, s, g in zip(odd_documents(), sets, group, strict=True))
    got = near_dedup.near_duplicate_groups(frame(spark)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    assert near_dedup.near_duplicate_groups(frame(spark, [])).count() == 0


def test_encoding_equals_the_tokenizer_library_and_decodes(spark):
    import base64

    import tiktoken

    ranks = byte_bpe.read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=table, special_tokens={})
    encoded = byte_bpe.encode_documents(frame(spark), ranks).cache()
    want = Counter((d[0], tuple(known.encode_ordinary(d[1] or ""))) for d in odd_documents())
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == want
    decoded = byte_bpe.decode_documents(encoded, ranks).collect()
    assert Counter((r.doc_id, bytes(r.bytes).decode()) for r in decoded) == Counter((d[0], d[1] or "") for d in odd_documents())


def test_encoder_keeps_its_memory_limit_and_its_results(monkeypatch):
    ranks = byte_bpe.read_ranks()
    rng = np.random.default_rng(9)
    texts = [" ".join("".join(chr(97 + x) for x in rng.integers(0, 26, 9)) for _ in range(2000)) + " the same end" for _ in range(8)]
    whole = byte_bpe.ByteBpe(ranks)
    want = [list(whole.encode([t])) for t in texts]
    monkeypatch.setattr(byte_bpe, "MEMORY", 1 << 20)
    small, slice_size = byte_bpe.ByteBpe(ranks), 2 * whole.size / len(texts)
    for text, ids in zip(texts, want, strict=True):
        assert list(small.encode([text])) == ids
        assert small.size <= byte_bpe.MEMORY + slice_size
    assert whole.size > 3 * byte_bpe.MEMORY


def test_idle_encoder_is_released(monkeypatch):
    monkeypatch.setattr(byte_bpe, "IDLE_SECONDS", 0.2)
    shared, ranks = byte_bpe._Shared(), byte_bpe.read_ranks()
    with shared.use(ranks) as first:
        list(first.encode(["some words"]))
    with shared.use(ranks) as again:
        assert again is first and again.known
        time.sleep(0.5)
        assert again.known
    time.sleep(0.5)
    assert shared.codec is None and not first.known


def test_long_words_are_contracted_like_short_ones(monkeypatch):
    ranks = byte_bpe.read_ranks()
    rng = np.random.default_rng(10)
    words = ["".join("aeinrst"[x] for x in rng.integers(0, 7, n)) for n in rng.integers(150, 600, 40)] + ["a" * 999, "ab" * 300, "aab" * 200]
    results = []
    for limit in (1, 1 << 30):  # all places of a pair at once, or one after the other
        monkeypatch.setattr(byte_bpe, "LONG", limit)
        results.append(list(byte_bpe.ByteBpe(ranks).encode(words)))
    assert results[0] == results[1]


def test_mix_meets_targets_and_repeats_no_document_more_than_twice(spark):
    rows = [(i, f"w{i} " * (1 + i % 90), "en", ["a", "b", "c", None][min(i % 7, 3)], 0, 0, "", 0) for i in range(3000)]
    got = mixing.mixed_sizes(frame(spark, rows), block_words=32).toPandas()
    assert sorted(zip(got["doc_id"], got["size"], strict=True)) == [(i, 1 + i % 90) for i in range(3000)]
    assert (got["taken"] <= 2 * got["size"]).all()
    by_source = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.02).all()
    assert abs(by_source["target"].sum() / got["size"].sum() - 1.5) < 1e-9
    assert all(sum(s["words"] for s in shards) == n for shards, n in zip(got["shards"], got["taken"], strict=True))


def test_every_output_shard_mixes_the_sources_by_weight(spark):
    rows = [(i, f"w{i} " * (1 + i % 90), "en", ["a", "b", "c"][i % 3], 0, 0, "", 0) for i in range(3000)]
    docs = frame(spark, rows)
    blocks = mixing.mixed_blocks(docs, shards=4, block_words=32).toPandas()
    assert (blocks["text"].str.split().str.len() <= 32).all()
    for ids, text in zip(blocks["doc_ids"], blocks["text"], strict=True):
        assert list(dict.fromkeys(text.split())) == [f"w{i}" for i in ids]
    taken = Counter(w for text in blocks["text"] for w in text.split())
    sizes = mixing.mixed_sizes(docs, block_words=32).toPandas()
    assert taken == {f"w{i}": n for i, n in zip(sizes["doc_id"], sizes["taken"], strict=True) if n}
    share = blocks.groupby("source").size() / len(blocks)
    by_shard = blocks.groupby(["shard", "source"]).size().unstack()
    expected = by_shard.sum(axis=1).to_numpy()[:, None] * share.to_numpy()
    assert by_shard.shape == (4, 3) and (abs(by_shard - expected) < 4.5 * expected ** 0.5).all(axis=None)


def test_drawn_blocks_are_a_permutation_made_by_many_tasks(spark):
    sources = spark.createDataFrame([(i, n, n) for i, n in enumerate((1, 2, 3, 5, 17, 1000, 30011))], "source_no int, blocks long, draws long")
    drawn = mixing.draw_blocks(sources)
    for i, n in enumerate((1, 2, 3, 5, 17, 1000, 30011)):
        assert sorted(r.block for r in drawn.where(F.col("source_no") == i).collect()) == list(range(n))
    assert drawn.groupBy(F.spark_partition_id()).count().count() > 2


def test_mixed_documents_keep_columns_and_whole_texts(spark):
    out = mixing.mix_documents(frame(spark))
    texts = {d[0]: d[1] for d in odd_documents()}
    assert out.columns == frame(spark).columns
    assert all(set(WORD.findall(r.text)) <= set(WORD.findall(texts[r.doc_id])) for r in out.collect())
    assert mixing.mix_documents(frame(spark, [])).count() == 0 == mixing.mixed_sizes(frame(spark, [])).count()
    assert mixing.mixed_blocks(frame(spark, [])).count() == 0
    odd = {i for r in mixing.mixed_blocks(frame(spark)).collect() for i in r.doc_ids}
    assert odd <= {d[0] for d in odd_documents() if (d[1] or "").strip()}


def test_edited_text_and_its_likeness(spark):
    rows = sorted(odd_documents(), key=lambda d: (LAST if d[0] is None else d[0], d[1] or ""))
    want = Counter()
    for d, following in zip(rows, rows[1:] + rows[:1], strict=True):
        text, cut = d[1] or "", len(d[1] or "") // 4
        want[d[0], len(text), hashlib.sha256((text[:len(text) - cut] + (following[1] or "")[:cut]).encode()).hexdigest()] += 1
    got = edit_fingerprints.fingerprint_documents(frame(spark)).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    prints = {r.doc_id: r for r in got}
    assert prints[0].fingerprint == prints[10].fingerprint != prints[40].fingerprint
    assert prints[0].near_next == 1.0 and 0.5 < prints[120].near_edited < 0.95 and prints[40].near_next < 0.3
    similar = {r.doc_id: r.similar_to for r in edit_fingerprints.similar_documents(
        edit_fingerprints.fingerprint_documents(frame(spark))).collect()}
    assert similar[10] == 0 and similar[0] is None
    assert edit_fingerprints.fingerprint_documents(frame(spark, [])).count() == 0


def test_walks_read_whole_texts_as_a_plain_walk_does():
    rng = np.random.default_rng(8)
    texts = ["", "a", "ab" * 40, "z" * 500, *["".join(chr(97 + x) for x in rng.integers(0, 9, n)) for n in (3, 17, 300, 4000)]]
    marks, _ = edit_fingerprints.fingerprint_with_edits(texts, [""] * len(texts))
    most = edit_fingerprints._Walks(4 * 4000 + 200)
    for text, mark in zip(texts, marks, strict=True):
        codes, at, emitted = edit_fingerprints._codes(text), 0, []
        while at < len(codes):  # one character after the other, to the last
            following = codes[at + 1:at + 2] if at + 1 < len(codes) else np.zeros(1, "u2")
            emitted.append(edit_fingerprints._symbols_of(codes[at:at + 1], following)[0])
            at += int(edit_fingerprints.MOVES[codes[at] ^ most.turn[len(emitted) - 1]])
        want = [emitted[places[places < len(emitted)][-1]] if emitted else 0 for places in most.slots]
        assert mark.tolist() == want


def likeness(marks: np.ndarray, i: int) -> np.ndarray:
    return (marks == marks[i]).mean(1)


def test_similar_documents_in_a_family_of_texts(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(1, 256, 128)
    marks = [base]
    for _ in range(400):  # each differs from the base in 40 places, and its near copy from it in up to 25 more
        own = base.copy()
        own[rng.choice(128, 40, replace=False)] = rng.integers(1, 256, 40)
        near, changed = own.copy(), rng.integers(0, 26)
        near[rng.choice(128, changed, replace=False)] = rng.integers(1, 256, changed)
        marks += [own, near]
    marks = np.array([*marks, marks[7]])
    prints = spark.createDataFrame([(i, bytes(m.tolist())) for i, m in enumerate(marks)], "doc_id long, fingerprint binary")
    got = {r.doc_id: r.similar_to for r in edit_fingerprints.similar_documents(prints).collect()}
    assert len(got) == len(marks) and got[len(marks) - 1] == 7
    assert all(j is None or (j < i and (marks[i] == marks[j]).mean() >= 0.8) for i, j in got.items())
    with_one = [i for i in got if (likeness(marks, i)[:i] >= 0.8).any()]
    assert len(with_one) > 350 and sum(got[i] is not None for i in with_one) >= 0.9 * len(with_one)


def test_similar_documents_miss_no_link(spark, monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "BLOCK_ROWS", 20)  # so that groups have several blocks
    rng = np.random.default_rng(5)
    marks = [rng.integers(1, 256, 128)]
    for _ in range(300):  # each differs in 20 to 27 places from one before it, so many links are just over the threshold
        mark = marks[rng.integers(max(0, len(marks) - 40), len(marks))].copy()
        places = rng.choice(128, rng.integers(20, 28), replace=False)
        mark[places] = mark[places] % 255 + 1
        marks.append(mark)
    marks = np.array([*marks, marks[7]])
    prints = spark.createDataFrame([*((i, bytes(m.tolist())) for i, m in enumerate(marks)), (None, bytes(marks[7].tolist()))],
                                   "doc_id long, fingerprint binary")
    got = {r.doc_id: (r.similar_to, r.n_similar, r.similar_group) for r in edit_fingerprints.similar_documents(prints).collect()}
    linked = (marks[:, None] == marks[None]).mean(2) >= 0.8
    group = np.arange(len(marks))
    while ((lower := np.where(linked, group, len(marks)).min(1)) != group).any():
        group = lower
    first = linked.argmax(1)
    assert got.pop(None) == (None, None, None)
    assert got == {i: (first[i] if first[i] < i else None, linked[i, :-1].sum() - 1, group[i]) for i in range(len(marks))}
    assert linked.sum() > 2 * len(marks) and len(set(group)) > 5


def test_licences_match_whatever_case_punctuation_and_owner(spark):
    mit = "Copyright (c) 2020 Somebody\n\n" + licenses.MIT.upper().replace(",", " ,")
    rows = [(1, mit), (2, "text\nLicenced under the Apache Licence Version 2.0\nmore"), (3, None), (4, licenses.MIT + " not"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_whole_licences_are_known_however_they_are_wrapped(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    texts = {}
    for file in sorted(os.listdir(folder)):
        with open(os.path.join(folder, file), encoding="utf-8") as f:
            texts[file.removesuffix(".txt")] = f.read()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "BSD-3-Clause", "ISC", "MPL-2.0"} <= set(texts)
    bsd = texts["BSD-3-Clause"].split("\n", 1)[1].replace("name of the copyright holder", "name of\nSome Company")
    rows = [*texts.items(), ("BSD-3-Clause", "Copyright (c) 2020, Some Company\nAll rights reserved.\n" + bsd)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_only_copyright_notices_are_left_out_of_licences(spark):
    wrapped = licenses.MIT.replace("\n", " ").replace("OR COPYRIGHT", "OR\nCOPYRIGHT")
    apache = next(text for name, text in licenses.KNOWN_TEXTS if name == "Apache-2.0")
    texts = [wrapped, "Copyright Some Company\n\n" + wrapped, "MIT License\n\nCopyright (c) Somebody\n\n" + wrapped, "(c) 2020 Somebody\n" + wrapped,
             " ".join(apache.split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(5)] == ["MIT"] * 4 + ["Apache-2.0"]


def test_url_rules_win_by_length_and_trees_judge_the_rest(spark):
    urls = [f"http://a{i}.net/x{i}" for i in range(40)] + [f"http://b.example.net/en/{i}?p={i}" for i in range(40)]
    odd = [None, "no scheme", "HTTP://WWW.Example.NET/en/#x", "http://xnet/", "http://fr.org/fr/?q", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in (0, 40, 80, 81, 82, 83, 84, 85)] == [
        "net/", "example.net/en/", None, None, "example.net/en/", None, "org/fr/", None]
    assert (got[0].verdict, got[40].verdict, got[82].host, got[82].path) == ("block", "allow", "www.example.net", "/en/")
    assert {r.verdict for r in got.values()} <= {"allow", "block"} and (got[80].host, got[81].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_suffix_rates_back_off_and_leave_out_the_own_label(spark):
    rows = [("a.one.org", 1.0), ("b.two.org", 0.0), ("c.two.org", 0.0), ("x.rare", 1.0)]
    labelled = spark.createDataFrame(rows, "host string, label double")
    counts = url_filter.suffix_counts(labelled)
    own = {r.host: r.suffix_rate for r in url_filter.with_suffix_rates(labelled, counts).collect()}
    assert own["x.rare"] == 0.5 and own["a.one.org"] == 0.25 and len(own) == 4
    hosts = spark.createDataFrame([("new.one.org",), ("new.two.org",), ("y.rare",), ("none",)], "host string")
    new = {r.host: r.suffix_rate for r in url_filter.with_suffix_rates(hosts, counts).collect()}
    assert new["new.one.org"] > 0.5 > new["new.two.org"] and new["y.rare"] > 0.5 == new["none"]


def test_every_labelled_address_counts_for_its_suffix(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 30)
    monkeypatch.setattr(url_filter, "materialize", lambda df, purpose: counted.append((purpose, df)) or df)
    urls = [f"http://a{i}.net/x" for i in range(40)] + [f"http://b.org/fr/{i}" for i in range(40)]
    url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert {r.suffix: r.seen for r in dict(counted)["suffixes"].where("labels = 1").collect()} == {"net": 40, "org": 40}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-9, 9, (700, 6))
    x[300:500] = x[0]  # many ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame([*rows, (900, None), (None, [1] * 6), rows[7]], "vec_id long, vector array<long>")
    got = vector_search.top_k_by_inner_product(vectors, F.col("vec_id") % 20 == 0).collect()
    want = set()
    for q in range(0, 700, 20):
        order = [i for i in np.lexsort((np.arange(700), -(x @ x[q]))) if i != q][:5]
        want |= {(q, k + 1, int(i), int(x[i] @ x[q])) for k, i in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.top_k_by_inner_product(vectors.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_toxicity_of_held_out_documents_and_disguised_words(spark, labelled):
    docs, labels = labelled
    scored = toxicity.score_documents(docs, labels).select("document.doc_id", "toxicity").join(labels, "doc_id").where(toxicity.held_out())
    hits = {(r.toxic, r.hit): r["count"] for r in scored.groupBy("toxic", (F.col("toxicity") >= toxicity.THRESHOLD).alias("hit")).count().collect()}
    assert hits[1, True] / (hits[1, True] + hits[1, False]) > 0.8 and hits.get((0, True), 0) / hits[0, False] < 0.01
    model = toxicity.character_model(docs)
    # Disguised spellings made up for the test.
    assert [toxicity.restore(w, model) for w in ("1d10t", "$tup1d", "looooser", "s.c.u.m")] == ["idiot", "stupid", "loser", "scum"]
    assert "idiot" in toxicity.Restorer(model).words("you i d i o t there")


def test_disguised_insults_count_like_plain_ones_behind_other_words(spark, labelled):
    restorer, scorer = toxicity.Restorer(toxicity.character_model(labelled[0])), toxicity.Scorer({"idiot ": 4.0, "moron ": 4.0})
    # Insults made up for the test.
    for text in ("an idiot", "youidiot", "theidiot", "youareanidiot", "such an idiiot", "an iddiot", "such a m o r o n", "y o u i d i o t", "you,idiot", "you.are-an_1d10t", "the m.o.r.o.n"):
        assert scorer.evidence(restorer.words(text))[:2] == (4.0, 4.0), text
    assert restorer.words("such a m o r o n") >= {"such", "a", "moron"} and "ass" in restorer.words("what an a s s he is")


def test_insults_count_anywhere_in_stretches_without_blanks(spark, labelled):
    restorer = toxicity.Restorer(toxicity.character_model(labelled[0]))
    scorer = toxicity.Scorer({"idiot ": 4.0, "moron ": 4.0, "笨蛋": 4.0, "โง่": 4.0})
    # Insults made up for the test.
    for text in ("you_are_an_idiot", "the_" * 50 + "1d10t" + "_and" * 50, "thereisnodoubtaboutitthatyouareanidiotandnothingelse", "我觉得你真是一个笨蛋，知道吗",
                 "ฉันคิดว่าคุณโง่มากจริงๆ"):
        assert scorer.evidence(restorer.words(text))[0] == 4.0, text
    assert scorer.evidence(restorer.words("theidiotandthemoron" * 9))[:2] == (4.0, 8.0)


def test_toxicity_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.toxicity for r in toxicity.score_documents(frame(spark), labels).collect()} == {0.5}
    assert toxicity.score_documents(frame(spark, []), labels).count() == 0
