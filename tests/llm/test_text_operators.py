"""The text operators on small made-up rows, against brute force where results are exact."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from remitflow.llm import boilerplate, decontaminate, licenses, near_duplicates, nearest, packing, quality, repeats, surrogates, toxicity
from remitflow.llm.suffixes import suffix_array

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STORY = " ".join(f"w{i} of the long story" for i in range(60))
# Made-up texts: copies, near copies, null, empty, blank and very short ones, and a repeated row.
TEXTS = [
    (1, STORY), (2, STORY), (3, STORY.replace("w7 ", "changed ")), (4, None), (5, ""), (6, "  \n "), (7, "Two words"),
    (8, "two WORDS"), (8, "two WORDS"), (None, STORY + " at last"), (9, "é" * 40 + STORY[100:400] + "é" * 40), (10, "x " * 4000),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_hit string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if k % 3 else None, f"site{k}", "an extra column") for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_suffix_array_orders_all_suffixes():
    random = np.random.default_rng(3)
    for _ in range(300):
        text = random.integers(1, 4, random.integers(0, 40)) * random.choice([1, 90_000])
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("crowded_bytes", [repeats.CROWDED_BYTES, 60])
def test_repeated_passages(docs, monkeypatch, crowded_bytes):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", crowded_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1_000)
    rows = [(2**63 if i is None else i, (t or "").encode()) for i, t in TEXTS]
    want = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for a in range(len(text) - 49):
            if any(d < doc and text[a : a + 50] in t for d, t in rows):
                gone[a : a + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        want.append((doc % 2**63, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want)


def test_near_duplicates(docs):
    got = {(r.doc_id, r.n_shingles > 0, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {(1, True, 1), (2, True, 1), (3, True, 1), (None, True, 1), (7, True, 7), (8, True, 7)} <= got
    assert {(4, False, 4), (5, False, 5), (6, False, 6)} <= got
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 9, 10]


def test_near_duplicates_keep_rows_repeated_in_several_partitions(spark):
    rows = [(1, STORY), (1, STORY), (2, "other words"), (2, "other words"), (3, None), (3, None), (3, None), (3, None)]
    # Two rows a partition, so each holds one row twice.
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates.group_near_duplicates(df).collect())
    assert got == [(i, i) for i, _ in rows]
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each_group(df).collect()) == [1, 2, 3]


def test_benchmark_passages(spark, docs):
    items = [("a", "w7 of the long story w8 of the long story w9 of the"), ("b", "TWO words"), ("c", ""), (None, "long story"), ("d", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for shard_bytes in (1, 1 << 20):  # one item a broadcast, and all in one
        found = decontaminate.find_benchmark_passages(docs, benchmark, shard_bytes=shard_bytes).collect()
        got = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found}
        assert {(1, 300, 129, 1, True), (8, 2, 2, 1, True), (4, 0, 0, 0, False), (10, 4000, 0, 0, False)} <= got
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).where("contaminated or n_hit > 0").isEmpty()


def test_license_notices():
    find = licenses.NoticeFinder(licenses.PHRASES, licenses.WORDINGS)
    assert find("Released under the MIT License. CC BY-NC 4.0".encode()) == (10, 2, 1, 5, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert find(b"licensed under the GNU General Public License, version 3")[4:] == ("", "gpl-3", 1.0)
    assert find(b"") == (0, 0, None, None, "", "", 0.0)


def test_packing_is_gapless_and_whole(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.pack(docs.where("doc_id is not null and doc_id <> 8")).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        ends = [a + n for a, n in parts]
        assert [a for a, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] == packing.SEQUENCE_TOKENS or ends[-1] & (ends[-1] - 1) == 0
    for doc_id, text in dict(TEXTS).items():
        if doc_id in (None, 8):
            continue
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        parts = sorted((r.start, r.length, bytes(r.ids), r.doc_tokens) for r in rows if r.doc_id == doc_id)
        assert b"".join(part for _, _, part, _ in parts) == ids.tobytes()
        assert all(ids[a : a + n].tobytes() == part and size == len(ids) for a, n, part, size in parts)


def test_pipeline_returns_ids_and_query_their_checksums(spark, sf_small):
    few = spark.read.parquet(f"{sf_small}/documents.parquet")
    packed = corpus_pipeline.pack_sequences(spark, few, sf_small).collect()
    assert sum(len(r.ids) for r in packed) == 4 * sum(r.length for r in packed) > 0
    checked = packing.packed_documents(spark, sf_small).collect()
    key = ("doc_id", "start", "length")
    want = sorted((*(r[c] for c in key), zlib.crc32(r.ids)) for r in packed)
    assert sorted((*(r[c] for c in key), r.ids_crc32) for r in checked) == want


def test_nearest_vectors(spark):
    random = np.random.default_rng(5)
    vectors = [(i, random.normal(size=20).tolist()) for i in range(60)]
    odd = [(60, None), (61, [float("nan")] * 20), (None, vectors[0][1]), (62, [None] * 20), (63, vectors[1][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in [*vectors, odd[-1]]}
    want = set()
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, nearest.nearest_vectors(df, every=20, k=5).collect())) == want


def test_dealt_shingles_do_not_grow_with_the_buckets():
    random = np.random.default_rng(6)
    tokens, owner = random.integers(0, 2**64, 40_000, dtype=np.uint64), np.sort(random.integers(0, 90, 40_000))
    for buckets in (1, 31, 1_800, 100_000):
        dealt = near_duplicates._deal(np.arange(90, dtype=np.int32), tokens, owner, buckets, 7, tokens[:100], b"keys")
        assert sum(len(v.as_py()) for c in dealt.columns[2:] for v in c) <= 12 * len(tokens) + 4 * 100 + 4
        assert b"".join(dealt.column("own").to_pylist()) == b"keys"


def test_near_duplicates_compare_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 50_000)
    sets = spark.range(3000).selectExpr("id as set_key", "int(400 * (1 + id % 3)) as n_bytes")
    places = sets.selectExpr("set_key", "set_key % 2 as group")
    met = near_duplicates._meetings(places, sets).join(sets, "set_key").groupBy("group", "i", "j")
    tasks = met.agg({"n_bytes": "sum"}).toDF("group", "i", "j", "n").collect()
    assert max(r.n for r in tasks) < 3 * 50_000
    for group in (0, 1):
        blocks = {r.i for r in tasks if r.group == group and r.i == r.j}
        assert {(r.i, r.j) for r in tasks if r.group == group} == {(i, j) for i in blocks for j in blocks if i <= j}


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    # Made-up texts in families of similar ones, over many small buckets.
    monkeypatch.setattr(near_duplicates, "BUCKET_BYTES", 2_000)
    random = np.random.default_rng(9)
    texts = []
    for family in range(12):
        words = [f"w{x}" for x in random.integers(0, 3_000, 80)]
        for _ in range(6):
            words = [w if random.random() > 0.012 else f"x{random.integers(99)}" for w in words]
            texts.append(" ".join(words))
    texts += [texts[0], "", None, "two words", "TWO  words"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert 12 < len(set(group)) < 60
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(df).collect()} == want


def test_shared_lines_stay_once(spark):
    rows = [(i, f"own line {i}\n shared line\nshared line", f"site{i}") for i in range(6)] + [(9, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in boilerplate.remove_shared_lines(df).collect()}
    assert got[0] == (rows[0][1], 0) and got[5] == ("own line 5", 2) and got[9] == (None, 0)
    assert boilerplate.remove_shared_lines(df, min_sites=7).where("n_removed > 0").isEmpty()


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up personal data and secrets.
    texts = ["Mail ann.b@mail.example.com or ANN.B@mail.example.com", "call +1 (988) 555-2485, ip 10.1.2.3", "bob.c@mail.example.com", "version 2.0 of 12 files", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in surrogates.replace_personal_data(df, "a key").orderBy("doc_id").collect()]
    first, second = re.findall(r"\S+@\S+", got[0])
    assert first.lower() == second.lower() and "ann" not in first and first.endswith(".com")
    assert got[2] != first and "bob" not in got[2]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}, ip \d+\.\d+\.\d+\.\d+", got[1]) and "555-2485" not in got[1]
    assert got[3:] == texts[3:]


def test_surrogates_of_names(spark):
    # Made-up people: one named in several ways, and more short names than there are short replacements.
    text = "Mr. John Smith met Dr. Smith. Later Smith, JOHN and Mr. Smith left Smithville."
    rows = [(i, f"Mr. {chr(65 + i)}i", "a", "b") for i in range(26)] + [(99, text, "a", "b"), (98, "Smith alone", "a", "b")]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string, swaps string, names string"), "k").collect()}
    name = re.fullmatch(r"Mr\. (\w+n) (\w+h) met Dr\. (\w+)\. Later (\w+), JOHN and Mr\. (\w+) left Smithville\.", got[99])
    assert name and len({name[i] for i in (2, 3, 4, 5)}) == 1 and "Smith" != name[2] and got[98] == "Smith alone"
    short = [got[i] for i in range(26)]
    assert len(set(short)) == 26 and not set(short) & {r[1] for r in rows} and all(re.fullmatch(r"Mr\. [A-Z][a-z]*i", s) for s in short)


def test_columns_that_clash_with_inner_names(spark):
    names = ("cut_lines", "cut_key", "line", "n_lines", "swaps", "swap_key", "row_key", "score_key", "kept_key", "accepted", "n_words", "contaminated", "max_bits")
    rows = [(i, f"own line {i}\nshared line", "en", f"site{i}", *names) for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    assert boilerplate.remove_shared_lines(df).where("n_removed = 1").count() == 5
    assert surrogates.replace_personal_data(df, "k").count() == 6
    labels = spark.createDataFrame([(i, 1) for i in range(6)], "doc_id long, quality int")
    assert quality.judge_quality(df, labels, carry=("doc_id", "row_key", "score_key")).count() == 6


def test_pipeline_stages_keep_all_columns(spark, sf_small):
    names = ("n_lines", "accepted", "n_words", "kept_key", "row_key", "other")
    few = spark.read.parquet(f"{sf_small}/documents.parquet").limit(60)
    docs = few.select("*", *[few["doc_id"].cast("string").alias(n) for n in names]).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r[n] == str(r.doc_id) for r in found for n in names)
        assert stage(spark, docs.where("false"), sf_small).collect() == []


def test_toxicity_learns_from_short_texts(spark):
    # Made-up comments of a few words; one invented word marks the toxic ones.
    random = np.random.default_rng(8)
    calm = [f"{a}{b}" for a in ("ba", "ko", "ri", "tu", "me") for b in ("lan", "der", "sim", "fot", "gel", "nuk", "par", "vos")]
    rows = [(i, " ".join([calm[random.integers(40)], "grobzak" if i % 2 else "friend", *random.choice(calm, 3)])) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(-1, ""), (-2, None)], "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 602 and all(got[i] == i % 2 for i, _ in rows) and got[-1] == got[-2] == 0


def test_quality_does_not_depend_on_buckets(spark, sf_small, monkeypatch):
    def judged():
        return {r.doc_id: round(r.bits_per_char, 3) for r in quality.document_quality(spark, sf_small).collect()}

    one = judged()
    monkeypatch.setattr(quality, "BUCKET_BYTES", 500)
    many = judged()
    assert one.keys() == many.keys() and all(abs(one[i] - many[i]) < 0.002 for i in one)


def test_quality_sees_word_order(spark):
    # Made-up words that begin and end alike, so that only whole words tell their order.
    words = [f"kan{x}nok" for x in "bcdfghjlmprst"]
    mixed = [words[0], *words[-2:0:-1], words[-1]]
    rows = [(i, " ".join(words * 3), "en") for i in range(40)] + [(99, " ".join(mixed * 3), "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    got = {r.doc_id: r.bits_per_char for r in quality.judge_quality(df, labels).collect()}
    assert len(got) == len(rows) and got[99] > got[0] + 0.1


def test_quality_weighs_runs_as_plain_counting_does(spark, monkeypatch):
    # Made-up words; the last two texts are not trusted and hold unknown words.
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in random.zipf(1.5, 30) if x < 50) for _ in range(40)] + ["w1 w2 new w1", "w9 new new"]
    runs = [[tuple(run) for run in zip(["<", "<", *t.split()], ["<", *t.split()], [*t.split(), ""], strict=False)] for t in texts]
    three = Counter(run for text in runs[:40] for run in text)
    two = Counter((v, w) for _, v, w in three)
    one = Counter(((w,) for _, w in two))
    chance = {}
    for counts in (one, two, three):
        cuts, total, spare = quality._discounts(Counter(counts.values())), Counter(), Counter()
        for run, n in counts.items():
            total[run[:-1]] += n
            spare[run[:-1]] += cuts[min(n, 3) - 1]
        for run in {r[-len(next(iter(counts))) :] for text in runs for r in text}:
            n, context = counts[run], run[:-1]
            below = chance.get(run[1:], 1.0)
            own = (n - cuts[min(n, 3) - 1]) / total[context] if n else 0
            chance[run] = own + spare[context] / total[context] * below if total[context] else below
    wanted = [-sum(math.log2(chance[r]) for r in text) / 2 for text in runs]
    monkeypatch.setattr(quality, "BUCKET_BYTES", 500)
    docs = spark.createDataFrame([(i, t, i < 40) for i, t in enumerate(texts)], "row_key long, text string, trusted boolean")
    spelling = spark.sparkContext.broadcast(np.zeros(quality.SYMBOLS**quality.ORDER, np.float16))
    got = {r.row_key: r.bits for r in quality.text_bits(docs, spelling).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(wanted, rel=1e-5)


def test_quality_keeps_less_than_the_text(spark):
    # Made-up words in random order, so that nearly all runs of three differ.
    random = np.random.default_rng(5)
    rows = [(i, " ".join(f"word{x}" for x in random.integers(0, 2000, 500)), "en") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = sum(f.stat().st_size for f in kept.rglob("*.parquet") if f.is_file())
    assert quality.judge_quality(df, labels).count() == 300
    written = sum(f.stat().st_size for f in kept.rglob("*.parquet") if f.is_file()) - before
    assert 0 < written < sum(len(t) for _, t, _ in rows)


def test_quality_joins_scores_without_moving_texts(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    judged = quality.judge_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    joins = [line for line in judged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("text" in line for line in joins)
    assert sorted(r.doc_id for r in judged.collect()) == [1, 2]


def test_quality_and_toxicity_on_held_out_labels(spark, sf_mid):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    judged = [r for r in quality.document_quality(spark, sf_mid).collect() if r.doc_id in labels]
    good = [r.accepted for r in judged if labels[r.doc_id].quality == 1]
    bad = [r.accepted for r in judged if labels[r.doc_id].quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.2
    scored = [r for r in toxicity.toxic_documents(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id].toxic for r in scored]) > 0.9
