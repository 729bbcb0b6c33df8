"""Ranked search, repeated passages and vector codes against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from pulsegauge.llm import codebooks, passages, queries, ranking, tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return [term.translate(UPPER) for term in TERM.findall(text or "")]


def expected_ranks(documents, items, k):
    bags = [(doc, Counter(terms(text))) for doc, text in documents]
    bags = [(doc, bag, sum(bag.values())) for doc, bag in bags if bag]
    total, holding = sum(n for _, _, n in bags), Counter(term for _, bag, _ in bags for term in bag)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in wanted.items():
        scored = []
        for doc, bag, n in bags:
            m = 50 + 50 * n * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holding[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 20 * m))
                for w in words
                if w in bag
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def by_text(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("items_per_pass", [ranking.ITEMS_PER_PASS, 5])
def test_ranks_equal_brute_force(spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(ranking, "ITEMS_PER_PASS", items_per_pass)
    pick = random.Random(1)
    # Made-up words; few of them, so that scores tie.
    make = lambda most: " ".join(pick.choice(["Ab", "cd", "É9", "e-f", "ß", "gg", "hh", "ii"]) for _ in range(pick.randint(0, most)))
    documents = [(i, make(9)) for i in range(300)] + [(1000 + i, "Ab cd.") for i in range(40)] + [(None, "cd gg"), (2000, None), (2001, " .\n")]
    items = [(i, make(4)) for i in range(12)] + [(3, "hh ii"), (None, "gg"), (50, None), (51, "zz")]
    table = spark.createDataFrame([(*row, "x", 2.0) for row in documents], "doc_id long, text string, m string, score double").repartition(5)
    ranked = ranking.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert by_text(map(tuple, ranked.collect())) == by_text(expected_ranks(documents, items, 7))


def test_search_without_rows(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(documents.limit(0), items).count() == 0
    assert ranking.rank_documents(documents, items.limit(0)).count() == 0


def expected_cuts(documents, window):
    words = [(doc, (text or "").encode().split()) for doc, text in documents]
    first = {}
    for doc, found in words:
        for start in range(len(found) - window + 1):
            run, place = tuple(found[start : start + window]), (doc, start)
            first[run] = min(first.get(run, place), place)
    rows = []
    for doc, found in words:
        gone = [False] * len(found)
        for start in range(len(found) - window + 1):
            if first[tuple(found[start : start + window])] < (doc, start):
                gone[start : start + window] = [True] * window
        rows.append((doc, len(found), sum(gone), b" ".join(w for w, cut in zip(found, gone) if not cut).decode()))
    return rows


@pytest.mark.parametrize("window, chunk", [(20, passages.CHUNK_BYTES), (20, 2_000), (7, 2_000)])
def test_cut_passages_equal_brute_force(spark, monkeypatch, window, chunk):
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk)
    pick = random.Random(2)
    make = lambda count, words: " ".join(pick.choice(words) for _ in range(count))
    # Made-up words: varied text, passages that documents share, and text that repeats itself.
    varied, few = [f"w{i}" for i in range(500)] + ["é é", "Ω"], ["a", "b"]
    shared = [make(pick.randint(window - 1, 60), varied) for _ in range(6)]
    rows = []
    for doc in range(120):
        parts = [pick.choice(shared) if pick.random() < 0.4 else make(pick.randint(0, 40), varied) for _ in range(pick.randint(0, 5))]
        parts += [make(pick.randint(0, 60), few)] if pick.random() < 0.2 else []
        parts += ["one two three " * 12] if pick.random() < 0.1 else []
        rows.append((doc, pick.choice([" ", "\n\t", "\x0b "]).join(parts)))
    rows += [(doc, rows[5][1]) for doc in range(200, 240)] + [(300, None), (301, ""), rows[7]]
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, runs int").repartition(6)
    found = passages.remove_repeated_passages(table, window).collect()
    result = [(r.doc_id, r.n_words, sum(s["last"] - s["first"] for s in r.removed), r.remaining) for r in found]
    assert sorted(result) == sorted(expected_cuts(rows, window))
    assert any(r[2] for r in result)


def test_documents_without_an_id_are_cut_by_themselves_only(spark):
    # Made-up text of 40 words, twice.
    text = " ".join(f"w{i}" for i in range(40))
    table = spark.createDataFrame([(1, text), (None, text), (None, f"{text} {text}")], "doc_id long, text string")
    assert sorted((r.n_words, len(r.remaining.split())) for r in passages.remove_repeated_passages(table).collect()) == [(40, 40), (40, 40), (80, 40)]
    assert passages.remove_repeated_passages(table.limit(0)).count() == 0


def expected_codes(rows, parts=16, entries=64, rounds=2):
    """Plain assignment of every part to every entry, in whole numbers."""
    kept = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(256 * x) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        distance = ((whole[:, :, None] - books) ** 2).sum(-1)
        codes = distance.argmin(-1)
        if number < rounds:
            for part in range(parts):
                for entry in np.unique(codes[:, part]):
                    books[part, entry] = whole[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
    return {i: (bytes(c.astype(np.uint8)), int(d)) for (i, _), c, d in zip(kept, codes, distance.min(-1).sum(-1))}, books


def test_codes_equal_plain_assignment(spark):
    pick = np.random.default_rng(3)
    rows = [(i, pick.choice([-1.0, 0.25, 0.251, 3.0], 32).tolist() if i % 3 else pick.normal(size=32).tolist()) for i in range(700)]
    rows += [(900, None), (901, [math.nan] + [1.0] * 31), (902, [math.inf] * 32), (903, [None] * 32), (904, [])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "vec_id long, embedding array<double>, codes string, row int").repartition(4)
    coded, books = codebooks.compress_vectors(table)
    expected, expected_books = expected_codes(rows)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == expected
    assert (books == expected_books).all()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 20), (2, [0.5] * 20), (3, [0.5] * 4)], "vec_id long, embedding array<float>")
    coded, books = codebooks.compress_vectors(table)
    assert books.shape == (16, 2, 2) and {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0}
    none, books = codebooks.compress_vectors(table.limit(0))
    assert none.count() == 0 and books.size == 0


def test_bounds_spare_most_comparisons_and_change_nothing():
    pick = np.random.default_rng(4)
    centres = pick.integers(-900, 900, (2, 30, 4))
    vectors = centres[np.arange(2), pick.integers(0, 30, (3000, 2))] + pick.integers(-9, 9, (3000, 2, 4))
    state, history = codebooks.Assignment.unknown(3000, 2), centres[None]
    compared = []
    for number in range(6):
        distance, scans = codebooks.assign(vectors, state, history)
        compared.append(scans)
        every = ((vectors[:, :, None] - history[-1]) ** 2).sum(-1)
        assert (distance == every.min(-1)).all() and (state.codes == every.argmin(-1)).all()
        # Entries go back and forth: each step is long, the way since an earlier round is short.
        history = np.concatenate([history, (centres + (-1) ** number * 20)[None]])
    assert compared[0] == 6000 and max(compared[1:]) < 3000


def test_reported_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = [(r.doc_id, r.text) for r in queries.read(spark, folder, "documents").collect()]
    items = [tuple(r) for r in queries.read(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert by_text(map(tuple, queries.ranked_documents(spark, folder).collect())) == by_text(expected_ranks(documents, items, 50))

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    cuts = {(doc, n, removed, digest(text)) for doc, n, removed, text in expected_cuts(documents, 20)}
    assert {tuple(r) for r in queries.repeated_passages(spark, folder).collect()} == cuts

    vectors = queries.read(spark, folder, "embeddings").collect()
    codes, books = expected_codes([(r.vec_id, r.embedding) for r in vectors])
    totals = Counter()
    for r in vectors:
        totals[r.label] += codes.get(r.vec_id, (b"", 0))[1]
    books_digest = digest(",".join(str(x) for x in books.ravel()))
    expected = {(r.vec_id, codes[r.vec_id][0].hex(), codes[r.vec_id][1], totals[r.label], books_digest) for r in vectors if r.vec_id in codes}
    assert {tuple(r) for r in queries.compressed_embeddings(spark, folder).collect()} == expected


def test_token_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    words = queries.vocabulary()
    library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    expected = set()
    for row in queries.read(spark, folder, "documents").collect():
        ids = library.encode_ordinary(row.text or "")
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), (row.text or "").encode())]
        expected.add((row.doc_id, len(ids), *digests))
    assert {tuple(r) for r in queries.encoded_documents(spark, folder).collect()} == expected


def test_written_sequences_hold_all_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    index = queries.training_order(spark, folder)
    encoded = tokens.encode(queries.read(spark, folder, "documents"), queries.vocabulary())
    rows = index.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert sum(r.n_tokens for r in rows) == sum(r.n_tokens + 1 for r in encoded.collect())
