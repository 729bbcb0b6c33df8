"""Row-wise text operators against other libraries, brute force and held-out rows."""

import gc
import random
import re
import sys
import weakref

import numpy as np
import pytest
import tiktoken

from pulsegauge.llm import decontamination, language, quality, secrets, tokens, url_examples, url_filter
from pulsegauge.llm.queries import vocabulary

# Made up for the tests: pieces that stress splitting, merging and odd characters.
PIECES = ["a", "aa", "the", "th", "on", " ", "  ", "\n", "\t", "é", "中", "😀", "12", "=", "--", "'s", "\x1c", "\u3000", "\0", "x" * 40]


def random_texts(seed, count, pieces=PIECES, most=30):
    pick = random.Random(seed)
    return ["".join(pick.choice(pieces) for _ in range(pick.randint(0, most))) for _ in range(count)]


@pytest.fixture(scope="module")
def words():
    return vocabulary()


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})


def test_encoding_equals_the_library(words, library):
    texts = random_texts(1, 3000)
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert words.decode(ids) == text.encode()


def test_short_words_are_encoded_side_by_side(library, monkeypatch):
    words = tokens.Vocabulary(library._mergeable_ranks)
    encoder = words.encoder
    pick = random.Random(6)
    # Made-up words; most of them differ.
    texts = [" ".join("".join(pick.choices("aeinrst,É9", k=pick.randint(1, 12))) for _ in range(200)) for _ in range(20)]

    def one_by_one(*_):
        raise AssertionError("a pair of tokens was checked by itself")

    monkeypatch.setattr(words, "apart", one_by_one)
    expected = [library.encode_ordinary(text) for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    monkeypatch.setattr(tokens, "REMEMBERED", 10)  # start over each time
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_appends_and_edits_equal_a_fresh_encoding(words):
    pick = random.Random(2)
    table = tokens.PrefixTable(words, b"the")
    for _ in range(150):
        new = "".join(pick.choice(PIECES) for _ in range(3)).encode()
        if pick.random() < 0.5:
            table.append(new)
        else:
            start = pick.randint(0, len(table.data))
            table.replace(start, min(len(table.data), start + pick.randint(0, 9)), new)
        assert table.tokens() == tokens.PrefixTable(words, table.data).tokens()


def test_remembered_words_take_little_memory(library):
    words = tokens.Vocabulary(library._mergeable_ranks)
    encoder = words.encoder
    for start in range(0, 800_000, 50_000):
        words.encode([" ".join(f"{number:x}" for number in range(start, start + 50_000))])
    held = sum(map(sys.getsizeof, [encoder.known, *encoder.known, *encoder.known.values(), encoder.ids, encoder.starts]))
    assert held < 50 << 20


def test_words_that_come_again_stay_remembered(library, monkeypatch):
    words = tokens.Vocabulary(library._mergeable_ranks)
    encoder = words.encoder
    monkeypatch.setattr(tokens, "REMEMBERED", 500)
    encoded, encode_short = [], encoder._encode_short
    monkeypatch.setattr(encoder, "_encode_short", lambda data: encoded.extend(data) or encode_short(data))
    for start in range(0, 2000, 50):
        text = "a wherever " + " ".join(f"q{number}x" for number in range(start, start + 50))
        assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)
    assert encoded.count(b" wherever") == 1
    assert len(encoder.known) < 800


def test_a_dropped_vocabulary_frees_its_encoder_at_once(library):
    words = tokens.Vocabulary(library._mergeable_ranks)
    words.encode(["some words"])
    encoder = weakref.ref(words.encoder)
    gc.disable()
    try:
        del words
        assert encoder() is None
    finally:
        gc.enable()


def test_an_edit_does_not_encode_the_whole_text_again(words):
    table = tokens.PrefixTable(words, b"some words to keep " * 500)
    assert table.replace(40, 42, b"xyz") < 10 * words.longest


def odd_rows(spark, texts):
    """Rows with null ids and texts, repeats, and columns named like those of results."""
    rows = [(i, text, "a", 1.0) for i, text in enumerate(texts)] + [(0, texts[0], "a", 1.0), (None, texts[1], None, None), (99, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score double")


def test_encode_and_decode_tables(spark, words):
    rows = odd_rows(spark, ["the end", ""])
    decoded = tokens.decode(tokens.encode(rows, words), words).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in decoded) == [
        ("0", b"the end"), ("0", b"the end"), ("1", b""), ("99", b""), ("None", b"")
    ]
    assert tokens.encode(rows.limit(0), words).count() == 0


def test_benchmark_passages_equal_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    # Made-up words; few of them, so that passages repeat.
    make = lambda count: " ".join(pick.choice(["Ab", "cd", "e9", "É", "f"]) for _ in range(count))
    items = [(i, make(pick.choice([0, 1, 3, 10, 12, 14]))) for i in range(12)] + [(3, "cd cd cd cd"), (None, "f f f f f"), (50, None)]
    texts = [make(pick.randint(0, 400)) for _ in range(40)]
    texts += [f"{items[i][1]}, {make(5)}" for i in range(12)]
    documents, benchmark = odd_rows(spark, texts), spark.createDataFrame(items, "item_id long, text string")

    phrases = {}
    for item, text in items:
        found = decontamination.words_of(text)
        for start in range(max(1, len(found) - 9) if found else 0):
            phrases.setdefault(tuple(found[start : start + 10]), set()).add(item)
    expected = []
    for row in documents.collect():
        found, hit, named = decontamination.words_of(row.text), set(), set()
        for phrase, owners in phrases.items():
            for start in range(len(found) - len(phrase) + 1):
                if tuple(found[start : start + len(phrase)]) == phrase:
                    hit |= set(range(start, start + len(phrase)))
                    named |= {str(o) for o in owners if o is not None}
        expected.append((str(row.doc_id), len(found), len(hit), sorted(named)))
    for limit in (decontamination.WORDS_PER_PASS, 30):  # one pass, then several
        monkeypatch.setattr(decontamination, "WORDS_PER_PASS", limit)
        result = decontamination.find_benchmark_passages(documents, benchmark, keep=["doc_id"]).collect()
        assert sorted((str(r.doc_id), r.n_words, sum(h.last - h.first for h in r.hits), r.item_ids) for r in result) == sorted(expected)


def test_no_benchmark_items(spark):
    documents = odd_rows(spark, ["a b c", ""])
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(not r.hits for r in decontamination.find_benchmark_passages(documents, none).collect())


def test_quality_is_learned(spark):
    pick = random.Random(4)
    # Made-up documents: plain words against words with symbols after each.
    make = lambda good: " ".join(pick.choice(["stone", "river", "cloud", "tree"]) + ("" if good else "***") for _ in range(pick.randint(5, 60)))
    rows = [(i, make(i % 3 > 0), 10, int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = quality.train_quality_model(table, table.where("doc_id < 200").select("doc_id", "quality"))
    scored = quality.score_quality(table, model).join(table, "doc_id").where("doc_id >= 200").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    empty = spark.createDataFrame([(1, None, None), (2, "", 0)], "doc_id long, text string, n_chars long")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(empty, model).collect())


def test_pairwise_term_equals_the_sum_over_pairs():
    machine = quality.FactorisationMachine()
    number, value = np.array([3, 8, 40]), np.array([0.5, 2.0, 1.0], np.float32)
    pairs = sum(
        machine.vectors[number[i]] @ machine.vectors[number[j]] * value[i] * value[j] for i in range(3) for j in range(i)
    )
    assert machine.margin(number, value, np.array([0]))[0][0] == pytest.approx(pairs, rel=1e-4)


def test_language_is_learned(spark):
    pick = random.Random(5)
    # Made-up languages with endings of their own.
    endings = {"xx": ["ing", "tion", "the"], "yy": ["ñez", "ción", "las"], "zz": ["eux", "ment", "que"]}
    make = lambda lang: " ".join(pick.choice("bdfgk") + pick.choice(endings[lang]) for _ in range(pick.randint(5, 300)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(table.where("doc_id < 90"))
    found = language.identify_languages(table, model).where("doc_id >= 90").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "語")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify_languages(odd, model).orderBy("doc_id").collect()] == [True] * 3 + [False]


def test_suffix_automaton_holds_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 3, 1]
    table = language.suffix_automaton(text)
    pieces = {tuple(text[a:b]) for a in range(7) for b in range(a + 1, 8)}
    for length in (1, 2, 3):
        for number in range(4**length):
            word = tuple(number // 4**k % 4 for k in range(length))
            state = 1
            for symbol in word:
                state = table[state, symbol]
            assert (state > 0) == (word in pieces)


def test_phrases_equal_a_plain_parse(monkeypatch):
    pick = random.Random(6)
    make = lambda size: "".join(pick.choice("aaab c") for _ in range(size))
    samples = {"xx": [make(60)], "yy": ["aaaaaaa", make(30)], "zz": ["d"]}
    model = language.LanguageModel(samples)
    texts = [make(pick.choice([1, 7, 8, 9, 40, 300])) for _ in range(60)] + ["a" * 200, "aab" * 50, "dé" * 20]
    parts = [symbols for text in texts if len(symbols := model.symbols(text))]
    expected = []
    for part in parts:
        counts = []
        for lang in model.languages:
            known, at, count = model.symbols(" ".join(samples[lang])).tobytes(), 0, 0
            while at < len(part):
                end = at + 1
                while end < len(part) and part[at : end + 1].tobytes() in known:
                    end += 1
                at, count = end, count + 1
            counts.append(count)
        expected.append(counts)
    for stretch in (8, 256):
        monkeypatch.setattr(language, "STRETCH", stretch)
        assert model.phrases(parts).tolist() == expected


def test_languages_are_learned_from_whole_texts(spark):
    rows = [(i, "kurz und gut" + "!" * i, "de") for i in range(9)] + [(9, "lang " * 100, "de"), (10, "only long " * 50, "en"), (11, "x", None), (12, None, "fr")]
    table = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string")
    model = language.train_language_model(table, chars_per_language=100)
    assert model.languages == ["de", "en"]
    assert language.train_language_model(table.limit(0)).languages == []
    assert [r.lang_pred for r in language.identify_languages(table.where("doc_id = 10"), model).collect()] == ["en"]


# Made up for the test; none of these is a real credential.
SECRET_PIECES = [
    "password", "TOKEN", "api_key", "apikey", '"', "'", " ", ":", "=", "abcdefgh", "AKIA", "ABCD1234EFGH", "0123456789abcdef",
    "é", "\n", "AIza", "x" * 20, "ghp_", "eyJ", ".", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "xoxb-",
    "gho_" + "y" * 30, "eyJab.eyJ",
]


# The same rules as expressions of the standard library: the group whose length counts, and the least length.
SECRET_EXPRESSIONS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "code_host": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    "web_api": (r"AIza[A-Za-z0-9_-]{35}", 0, 0),
    "signed_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
}


def test_one_scan_equals_all_expressions():
    finder = secrets.SecretFinder(secrets.RULES)
    kinds = list(SECRET_EXPRESSIONS)
    seen = set()
    for text in random_texts(6, 20_000, SECRET_PIECES, 14):
        expected = []
        for number, (expression, group, least) in enumerate(SECRET_EXPRESSIONS.values()):
            for match in re.finditer(expression, text, re.ASCII):
                if len(match[group]) >= least:
                    expected.append((match.start(), number, match.end()))
        found = finder.find(text)
        assert found == [(kinds[n], start, end) for start, n, end in sorted(expected)]
        seen |= {kind for kind, _, _ in found}
    assert seen == set(kinds)


def test_a_short_value_hides_what_begins_inside_it():
    # Made-up credentials.
    finder = secrets.SecretFinder(secrets.RULES)
    assert finder.find("token=token: abcdefghij") == []
    assert finder.find("ghp_ghp_" + "x" * 36) == [("code_host", 4, 44)]


def test_masking_keeps_other_text_and_columns(spark):
    # Made-up credential.
    rows = odd_rows(spark, ["key: token=abcdefgh12 é end", ""])
    masked = secrets.mask_secrets(rows)
    assert masked.columns == rows.columns
    assert sorted(str(r.text) for r in masked.collect()) == ["", "", "None", "key: [secret] é end", "key: [secret] é end"]


def test_urls(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"), url_filter.Rule("www.example.com", "/en/", "allow")]
    rows = [
        (1, "http://Example.COM/en/x?q#f", "example.com", "/en/x", "example.com/en/"),
        (2, "http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        (4, "http://example.com", "example.com", "", None),
        (5, "http://example.com?x/en/", "example.com", "", None),
        (6, "example.com/en/", "", "", None),
        (7, None, "", "", None),
        (8, "a://b.org/c://d", "b.org", "/c://d", None),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    judged = url_filter.judge_urls(pages, url_filter.UrlClassifier(), rules).orderBy("page_id").collect()
    assert [(r.page_id, r.host, r.path, r.rule) for r in judged] == [(r[0], *r[2:]) for r in rows]


def test_url_classifier_learns(spark):
    # Made-up hosts.
    make = lambda i: f"http://{'cheap-pills' if i % 2 else 'garden-news'}{i}.org/{i}"
    rows = spark.createDataFrame([(make(i), bool(i % 2)) for i in range(60)] + [(None, True), (make(1), None)], "url string, blocked boolean")
    model = url_filter.train_url_classifier(rows)
    scores = model.score([f"m.cheap-pills{i}.net" for i in range(9)] + [f"m.garden-news{i}.net" for i in range(9)], ["/a"] * 18)
    assert (scores[:9] > 0.5).all() and (scores[9:] < 0.5).all()


def test_starter_urls_teach_to_judge_unknown_hosts(spark):
    # Made-up hosts; none of the ordinary words is in the starter table.
    words = """
    planet teacher orchestra bicycle painting meadow lantern violin pottery camping sailing geology village-hall tennis
    bookshop carpenter dentist election parliament poetry grammar hiking knitting robotics telescope volcano wildlife
    youth zoo furniture plumbing heritage festival lighthouse beekeeping chess cricket dance economy farming
    """.split()
    assert not set(words) & set(url_examples.ORDINARY)
    pick = random.Random(8)
    split = lambda url: re.match("https://([^/]*)(.*)", url).groups()
    model = url_filter.train_url_classifier(url_examples.labelled_urls(spark))
    plain = [split(url_examples.url_of("-".join(pick.sample(words, pick.randint(1, 2))), pick)) for _ in range(1000)]
    telling = [split(url_examples.url_of(f"{pick.choice(url_examples.TELLING)}-{pick.choice(words)}", pick)) for _ in range(1000)]
    assert (model.score(*zip(*plain)) > 0.5).mean() <= 0.1
    assert (model.score(*zip(*telling)) > 0.5).mean() >= 0.9


def test_a_kept_text_goes_to_python_once(spark):
    texts = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "words")], "item_id string, text string")
    found = decontamination.find_benchmark_passages(texts, items)
    assert sorted((row.doc_id, row.text, row.n_words, len(row.hits)) for row in found.collect()) == [(1, "some words", 2, 1), (2, None, 0, 0)]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "MapInArrow" in plan and "_input_" not in plan and decontamination.BODY not in plan
