"""Operators that compare rows with each other, against brute force on small tables."""

import glob
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsegauge.llm import arrow, components, near_duplicates, neighbours, repeats, training_order
from pulsegauge.llm.components import connected_components
from pulsegauge.llm.suffixes import suffix_array


def made_documents(spark, seed=1):
    """Made-up documents with exact copies, edited copies, a shared passage, short and odd rows."""
    pick = random.Random(seed)
    make = lambda count: [f"w{pick.randint(0, 5000)}" for _ in range(count)]
    texts, passage = [], make(15)
    for _ in range(25):
        base = make(pick.randint(1, 120))
        texts.append(" ".join(base))
        for _ in range(pick.randint(0, 5)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy + (passage if pick.random() < 0.3 else [])))
    texts += ["", None, "  ", "one", "ONE", "a b c d", "é" * 30 + "x" * 60, "x" * 200, "x" * 200]
    pick.shuffle(texts)
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(0, texts[0], "kept"), (None, texts[1], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def shingle_set(text):
    words = re_words(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def re_words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    documents = made_documents(spark)
    sets = {r.doc_id: shingle_set(r.text) for r in documents.collect() if r.doc_id is not None}
    group = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads along links
        for a, one in sets.items():
            for b, other in sets.items():
                if a < b and one and 100 * len(one & other) >= 85 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    for block in (near_duplicates.BLOCK, 2):  # clusters in one task, then in pairs of blocks
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.near_duplicate_groups(documents).collect()
        assert len(found) == documents.count()
        for r in found:
            if r.doc_id is None:
                assert r.component_id is None and r.kept
            else:
                assert (r.component_id, r.kept, r.n_shingles) == (group[r.doc_id], group[r.doc_id] == r.doc_id, len(sets[r.doc_id]))
    kept = near_duplicates.keep_one_of_each(documents)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in group if group[i] == i)
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_links_of_a_hub_are_divided_without_a_change(spark, monkeypatch):
    monkeypatch.setattr(components.skew, "HOT_ROWS", 20)
    monkeypatch.setattr(components.skew, "ROWS_PER_SALT", 7)
    star = [(500, i) for i in range(100, 160)] + [(i, 900 + i) for i in range(100, 103)] + [(1, 2), (2, 3)]
    found = components.connected_components(spark.createDataFrame(star, "a long, b long")).collect()
    expected = {i: 100 for i in [*range(101, 160), 500, 1000, 1001, 1002]} | {2: 1, 3: 1}
    assert {r.id: r.component for r in found} == expected and len(found) == len(expected)


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "other"), (2, "A b c"), (3, None), (3, None), (None, "x"), (None, "x"), (None, "a b c")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, near_duplicates.keep_one_of_each(table).collect()), key=str)
    assert kept == sorted({row for row in rows if row[0] != 2}, key=str)


def test_suffix_array_is_sorted():
    pick = np.random.default_rng(0)
    for size, letters in ((1, 2), (60, 2), (300, 3), (900, 250)):
        text = pick.integers(0, letters, size).astype(np.uint8)
        order = suffix_array(text).tolist()
        assert sorted(order) == list(range(size))
        ends = [text[i : i + 56].tobytes() for i in order]
        assert ends == sorted(ends)


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    documents = made_documents(spark, 2)
    texts = {}
    for r in documents.collect():
        if r.doc_id is not None:
            texts[r.doc_id] = (r.text or "").encode()
    strings = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            strings.setdefault(texts[i][at : at + 50], i)
    for size in (repeats.BUCKET_BYTES, 500):  # one bucket, then many
        monkeypatch.setattr(repeats, "BUCKET_BYTES", size)
        monkeypatch.setattr(repeats, "TARGET_BYTES", 3 * size)
        monkeypatch.setattr(repeats, "CHUNK_BYTES", 2 * size)
        found = repeats.remove_repeats(documents).collect()
        assert len(found) == documents.count()
        for r in found:
            if r.doc_id is None:
                assert not r.removed
                continue
            data = texts[r.doc_id]
            hit = {p for at in range(len(data) - 49) if strings[data[at : at + 50]] < r.doc_id for p in range(at, at + 50)}
            assert {p for span in r.removed for p in range(span.first, span.last)} == hit
            assert bytes(r.remaining) == bytes(b for p, b in enumerate(data) if p not in hit)


def ruled_texts(count=300, seed=6):
    """Made-up texts, two by two, with a common passage after a rule that is longer in the second."""
    pick = random.Random(seed)
    letters = lambda size: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(size))
    texts = []
    for number in range(count):
        rule, passage = "-=*_#~.+"[number % 8], letters(pick.randint(43, 75))
        texts += [(letters(30) + rule * size + passage + letters(30)).encode() for size in pick.sample((8, 12), 2)]
    return texts


def cut_by_fragments(texts, **settings):
    """The bytes that repeats cover, by document, when all fragments with one key meet in one of eight buckets."""
    ends = np.cumsum([len(t) for t in texts])
    data = b"".join(texts)
    starts, stops, keys = repeats.fragments(np.frombuffer(data, np.uint8), ends, **settings)
    covered = set()
    for bucket in range(8):
        rows = np.flatnonzero(keys % np.uint64(8) == bucket)
        owner = np.searchsorted(ends, starts[rows], "right")
        text = b"".join(data[a:b] for a, b in zip(starts[rows], stops[rows], strict=True))
        for row, begin, end in zip(*repeats.repeated_ranges(owner, (stops - starts)[rows], text), strict=True):
            covered |= set(range(starts[rows][row] + begin, starts[rows][row] + end))
    return covered


def cut_by_brute_force(texts):
    first, covered, base = {}, set(), 0
    for number, text in enumerate(texts):
        for at in range(len(text) - 49):
            if first.setdefault(text[at : at + 50], number) < number:
                covered |= set(range(base + at, base + at + 50))
        base += len(text)
    return covered


def test_passages_after_rules_of_different_length_are_cut():
    texts = ruled_texts()
    assert cut_by_fragments(texts) == cut_by_brute_force(texts)


def test_common_pieces_are_divided_without_losing_repeats():
    pick = random.Random(9)
    letters = lambda size: "".join(pick.choice("abcdefghijkl") for _ in range(size))
    phrase = letters(34)
    texts = [f"{letters(70)}{'-' * 9}{letters(70)}{phrase}{letters(60)}".encode() for _ in range(400)]
    texts += [text[20:180] for text in texts[::9]] + ruled_texts(50)
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])

    def largest(crowded):
        starts, stops, keys = repeats.fragments(data, ends, crowded)
        return np.bincount(np.unique(keys, return_inverse=True)[1], stops - starts).max()

    crowded = np.sort(repeats.crowded_keys(texts, 2000)[0])
    assert largest(crowded[:0]) > 10_000 and largest(crowded) < 4000
    expected = cut_by_brute_force(texts)
    everything = np.unique(np.concatenate([repeats.fragments(data, ends)[2], crowded]))
    for keys in (crowded, everything):
        assert cut_by_fragments(texts, crowded=keys) == expected


def test_neighbours_are_found_and_ordered(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(1500, 16)).astype(np.float32).astype(float)
    vectors[200:230] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    recall = []
    for query in range(0, 1500, 50):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score.round(9)))[:20]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in mine)
        recall.append(len({r.vec_id for r in mine} & set(best.tolist())) / 20)
    assert np.mean(recall) >= 0.9
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(200, 220))


def test_neighbours_are_found_among_vectors_of_any_length():
    pick = np.random.default_rng(8)
    size = neighbours.BLOCK
    unit = lambda vectors: vectors / np.linalg.norm(vectors, axis=1)[:, None]
    even = unit(pick.normal(size=(size, 48)))
    clustered = unit(even[pick.integers(0, 200, size)] + 0.05 * pick.normal(size=(size, 48)))
    one_long, steps, mixed = np.ones(size), pick.choice([1.0, 3.0], size), np.exp(pick.normal(size=size))
    one_long[5] = 1000
    verified = []
    for vectors in (even, clustered, *(even * lengths[:, None] for lengths in (one_long, steps, mixed))):
        block = neighbours.Block(vectors)
        recall = []
        for query, (near, score) in zip(vectors[100:160], block.nearest(vectors[100:160], 21), strict=True):
            assert np.allclose(score, vectors[near] @ query)
            best = np.argsort(-(vectors @ query))[:21]
            recall.append(len(set(near[np.argsort(-score)][:21].tolist()) & set(best.tolist())) / 21)
        assert np.mean(recall) >= 0.9
        verified.append(block.verified / 60 / size)
    # Few vectors are compared where they cluster, and not half of them where they do not.
    assert verified[0] < 0.5 and verified[1] < 0.05


def test_blocks_of_vectors_and_queries_all_meet(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    monkeypatch.setattr(neighbours, "QUERIES", 30)
    vectors = np.random.default_rng(4).normal(size=(700, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for tasks in (5, 1000):
        monkeypatch.setattr(neighbours, "TASKS", tasks)
        found = neighbours.nearest_neighbours(table, table.where("vec_id % 5 = 0"), k=10).collect()
        assert len({(r.query_id, r.rank) for r in found}) == len(found) == 1400
        hits = 0
        for query in range(0, 700, 5):
            score = vectors @ vectors[query]
            score[query] = -np.inf
            hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-score)[:10].tolist()))
        assert hits / 1400 >= 0.95


def test_repeated_vectors_take_no_place_of_others(spark):
    rows = [(i, [1.0, i / 100]) for i in range(60)]
    table = spark.createDataFrame(rows + [rows[59]] * 30 + [rows[1]] * 30, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(59, 39, -1))


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(table, table).count() == 12
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_permutation_is_a_bijection():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(training_order.Permutation(size, 5)(np.arange(size)).tolist()) == list(range(size))
    assert training_order.Permutation(1000, 5)(np.arange(9)).tolist() != training_order.Permutation(1000, 6)(np.arange(9)).tolist()


def test_sequences_read_back_in_training_order(spark, tmp_path):
    layout = training_order.Layout(length=8, per_shard=10)
    pick = np.random.default_rng(4)
    documents = {i: pick.integers(0, 60_000, pick.integers(0, 40)).astype("<u4") for i in range(60)}
    rows = [(i, ids.tobytes()) for i, ids in documents.items()] + [(90, None)]
    table = spark.createDataFrame(rows, "doc_id long, token_ids binary").repartition(3, "doc_id")
    index = training_order.write_training_order(table, str(tmp_path / "order"), 1, 65_535, layout).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    shards = sorted(glob.glob(str(tmp_path / "order" / "part-*")))
    assert len(shards) == -(-len(index) // 10)
    total = 0
    for row in index:
        with open(shards[row.shard], "rb") as shard:
            sequence = next(training_order.read_sequences(shard, layout, row.slot % 10))
        if row.doc_id is not None and row.doc_id != 90:
            own = np.append(documents[row.doc_id], 65_535)[row.first_token :][:8]
            assert sequence[: len(own)].tolist() == own.tolist()
        total += row.n_tokens
    assert total == sum(len(ids) + 1 for ids in documents.values()) + 1
    assert training_order.write_training_order(table.limit(0), str(tmp_path / "none"), 1, 0, layout).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    documents = made_documents(spark, 5).select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars")
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    item = documents.where("length(text) > 300").orderBy("doc_id").first()
    spark.createDataFrame([(1, item.text)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    encoded = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = near_duplicates.keep_one_of_each(documents.where(F.col("text").rlike(r"\p{L}")))
    expected = {r.doc_id for r in clean.collect()}
    assert item.doc_id not in encoded
    assert encoded <= expected and len(expected - encoded) < 10


def test_pipeline_drops_copies_that_are_80_percent_alike(spark):
    pick = random.Random(7)
    texts = []
    for _ in range(20):
        words = [f"w{pick.randint(0, 10**6)}" for _ in range(104)]
        texts += [" ".join(words), " ".join(words[:90] + [f"x{pick.randint(0, 10**6)}" for _ in range(6)] + words[96:])]
    likeness = [len(a & b) / len(a | b) for a, b in zip(map(shingle_set, texts[::2]), map(shingle_set, texts[1::2]), strict=True)]
    assert all(0.8 <= x < 0.85 for x in likeness)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


def test_bands_miss_few_pairs_at_their_lowest_similarity():
    for percent in (80, 85, 90):
        count, width = near_duplicates.layout(percent)
        assert (1 - (percent / 100) ** width) ** count < 1e-5


def test_documents_without_any_known_language_stay(spark):
    rows = [(1, "some plain words", None), (2, "1 2 3", None), (3, None, None), (4, "", None), (5, "ещё слова", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents, "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[4]]


def test_pipeline_stages_keep_columns_named_like_their_results(spark, tmp_path):
    # Extra columns with the names of results and of helpers.
    text = "some plain words that nobody else has written in quite this order today"
    kinds = "doc_id long, text string, lang string, score double, given string, hits int, n_words int, item_ids string, kept boolean"
    rows = [(1, text, "en", 7.5, "a", 1, 2, "x", False), (2, "Other WORDS", None, 8.5, None, 3, 4, "y", True)]
    documents = spark.createDataFrame(rows, kinds)
    spark.createDataFrame([(1, "no such phrase")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns
        assert [row[3:] for row in sorted(map(tuple, kept.collect()))] == [row[3:] for row in rows]


def test_long_values_are_steps_of_their_own(monkeypatch):
    monkeypatch.setattr(arrow, "BYTES_PER_STEP", 100)
    batch = pa.record_batch({"text": ["a", "b" * 500, "c", "", "d" * 90, "e"]})
    parts = [part.column(0).to_pylist() for part in arrow.steps(batch, 4)]
    assert [value for part in parts for value in part] == batch.column(0).to_pylist()
    assert ["b" * 500] in parts and all(len(part) <= 4 for part in parts)


def test_large_token_ids_are_refused(spark):
    # 70,000 does not fit into two bytes.
    table = spark.createDataFrame([(1, np.array([5, 70_000], "<u4").tobytes())], "doc_id long, token_ids binary")
    with pytest.raises(Exception, match="do not fit"):
        training_order.pack_sequences(table, training_order.Layout(length=8), 0).collect()
