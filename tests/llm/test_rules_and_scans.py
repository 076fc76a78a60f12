import random
from collections import Counter

from chartlake.llm.quality import count_repeated_words, keep_good_documents, measure_text
from chartlake.llm.ratings import fit_ratings, grade_documents
from chartlake.llm.rows import TEXTS_AT_ONCE, map_texts
from chartlake.llm.secrets import FEATURES, MASK, find_secrets, fit_forest, mask_secrets
from chartlake.llm.templates import drop_benchmark_documents, find_benchmark_windows

WORDS = "river stone cloud ember willow harbor meadow lantern copper thistle orchard velvet canyon pepper marble saddle".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS)[:3] for _ in range(n))


def test_repeated_words_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 30))]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)}
        assert count_repeated_words(words) == len(covered)


def test_measures_of_a_text():
    assert measure_text("é #a\n\nx y\nx y\r\n \n$") == (5, 10, 2, 5 - 1, 0, 0)
    assert measure_text(None) == (0, 0, 0, 0, 0, 0)


def test_limits_follow_the_corpus(spark, make_docs):
    rng = random.Random(1)
    good = [(i, prose(rng, 60)) for i in range(150)]
    # Junk made up for the test: signs after every word, too few words, one phrase again and again.
    bad = [(200, prose(rng, 40).replace(" ", "### ")), (201, "short text"), (202, "one two three four five six " * 20), (203, None), (204, "")]
    docs = make_docs(good + bad)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in good}
    assert keep_good_documents(make_docs([])).count() == 0


def test_few_texts_are_taken_at_once(make_docs):
    """Also where the text itself is kept; each row keeps its own text, null included."""
    docs = make_docs([(i, None if i % 7 == 0 else "é" * (i % 50)) for i in range(3 * TEXTS_AT_ONCE + 1)], partitions=1)
    for keep in (["doc_id"], docs.columns):
        found = map_texts(docs, lambda texts: [(len(texts), -1 if t is None else len(t)) for t in texts], "at_once long, size long", keep)
        rows = found.select("row.doc_id", "at_once", "size").collect()
        assert {r.doc_id: r["size"] for r in rows} == {i: -1 if i % 7 == 0 else i % 50 for i in range(3 * TEXTS_AT_ONCE + 1)}
        assert len(rows) == 3 * TEXTS_AT_ONCE + 1 and max(r.at_once for r in rows) <= TEXTS_AT_ONCE


def test_ratings_hold_on_unseen_documents(spark, make_docs):
    rng = random.Random(3)
    marks = ["awful", "plain", "superb"]
    texts = [(i, prose(rng, 40) + f" {marks[i % 3]} " + prose(rng, 10)) for i in range(1320)]
    rated = spark.createDataFrame([(i, t, i % 3) for i, t in texts[:1200]] + [(9999, "no grade", None)], "doc_id long, text string, grade int")
    weights, cuts = fit_ratings(rated)
    assert list(cuts) == sorted(cuts)
    rows = grade_documents(make_docs(texts[1200:] + [(5000, None)]), weights, cuts, ["doc_id"]).select("row.doc_id", "expected_grade", "kept").collect()
    right = [round(r["expected_grade"]) == r["doc_id"] % 3 and r["kept"] == (r["doc_id"] % 3 == 2) for r in rows if r["doc_id"] < 5000]
    assert len(rows) == 121 and sum(right) >= 0.95 * len(right)


def test_ratings_without_rated_rows(spark, make_docs):
    weights, cuts = fit_ratings(spark.createDataFrame([], "doc_id long, text string, grade int"))
    assert grade_documents(make_docs([(1, "a")]), weights, cuts, ["doc_id"]).count() == 1


def test_questions_with_other_values_are_found(spark, make_docs):
    item = "A train with Anna left at noon and travelled 120 km before it met Anna again near the old harbor wall."
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    changed = item.replace("Anna", "Boris").replace("120", "95")
    mixed = "and travelled 120 km before it met Anna again, Clara left near"
    docs = make_docs([(1, "Intro words. " + item), (2, changed.upper().replace("BORIS", "ANNA")), (3, changed + " Thanks."), (4, mixed), (5, None), (6, ""), (3, changed)])
    found = {r["doc_id"]: r["item_id"] for r in find_benchmark_windows(docs, benchmark).collect()}
    assert found.items() >= {1: 7, 3: 7}.items() and not {5, 6} & set(found)
    kept = drop_benchmark_documents(docs, benchmark)
    assert kept.columns == docs.columns and {5, 6} <= {r["doc_id"] for r in kept.collect()}


def test_values_must_correspond(spark, make_docs):
    item = "First Anna gave bread to Boris and later Anna thanked Boris for it"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    swapped = "First Clara gave bread to David and later David thanked David for it"
    renamed = "First Clara gave bread to David and later Clara thanked David for it"
    found = find_benchmark_windows(make_docs([(1, swapped), (2, renamed)]), benchmark).collect()
    assert {r["doc_id"] for r in found} == {2}


def test_short_items_and_lists_of_values_are_found(spark, make_docs):
    items = ["What is the capital of France?", "In 12 17 19 23 29 31 37 41 43 47 53 59", "Who wrote it", "He met Anna, Boris, Clara, David, Emil, Frida, Georg, Hanna, Ivan, Julia"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = make_docs([(i, f"Some quiz: {t} Then more.") for i, t in enumerate(items)] +
                     [(10, "We ask what is the capital of Spain today"), (11, "In 1 2 3 4 5 6 7 8 9 10 11 12"), (12, "who wrote that"), (13, "it")])
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_windows(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (10, 0)}


def test_values_of_several_parts_are_one(spark, make_docs):
    item = "A van left Paris with 3 boxes and reached Rome after 5 hours"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    changed = "A van left New York with 1,200 boxes and reached San Jose after 2.5 hours"
    long = "1,2," * 30_000 + "3 a" + " Anna" * 30_000
    assert [r["doc_id"] for r in find_benchmark_windows(make_docs([(1, changed), (2, long)]), benchmark).collect()] == [1]


def test_credentials_are_masked(spark, make_docs):
    rng = random.Random(6)
    # Credentials, card numbers and addresses are made up for the test.
    secret = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts = [(i, f'{prose(rng, 8)} token = "{s}" {prose(rng, 8)}') for i, s in enumerate(secret)]
    texts += [(100 + i, f"{prose(rng, 8)} {rng.randrange(10**15, 10**16)} and www.site{i}.example.com ok") for i in range(40)] + [(300, None), (301, "")]
    docs = make_docs(texts)
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    rows = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert all(rows[i] == t.replace(secret[i], MASK) for i, t in texts[:40])
    assert all(rows[i] == t for i, t in texts[40:])
    assert mask_secrets(make_docs([])).count() == 0


def test_rare_credentials_are_learnt(spark):
    # Findings are made up for the test.
    rows = [(f"{label}-{i}", *[float(label)] * len(FEATURES), float(label)) for label, n in ((0, 3000), (1, 8)) for i in range(n)]
    labelled = spark.createDataFrame(rows, ["value", *FEATURES, "label"])
    model = fit_forest(labelled, max_labelled=20)
    assert {r["prediction"] for r in model.transform(labelled.where("label = 1")).collect()} == {1.0}


def test_known_forms_are_always_found(make_docs):
    key = "AKIA" + "X7" * 8  # made up for the test
    assert [r["value"] for r in find_secrets(make_docs([(1, f"we saw {key} there")])).collect()] == [key]


def test_assigned_values_of_any_form_are_masked(make_docs):
    rng = random.Random(9)
    # Passwords, tokens and card numbers are made up for the test.
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    secrets = ["hunter2!", "correct horse  battery", "x$~y!zz", "Pa\\\\Ess", "river"]
    texts = [(i, f'{prose(rng, 8)} token = "{token()}" {prose(rng, 8)}') for i in range(20)]
    texts += [(100 + i, f"{prose(rng, 8)} {rng.randrange(10**15, 10**16)} ok") for i in range(20)]
    texts += [(200 + i, f'The river  was wide. password = "{s}" and more') for i, s in enumerate(secrets)] + [(300, "a\nDB_PASSWORD='s!x', user"), (301, "xoxb-abcdefghij")]
    docs = make_docs(texts)
    rows = {r["doc_id"]: r["text"] for r in mask_secrets(docs).collect()}
    assert [rows[200 + i] for i in range(len(secrets))] == [f'The river  was wide. password = "{MASK}" and more'] * len(secrets)
    assert rows[300] == f"a\nDB_PASSWORD='{MASK}', user" and rows[301] == MASK
    assert {(r["at"], r["value"]) for r in find_secrets(docs).where("doc_id = 201").collect()} == {(6, "correct horse  battery")}


def test_brief_items_match_whole_sentences_only(spark, make_docs):
    items = spark.createDataFrame([(1, "yes"), (2, "Is it?")], "item_id long, text string")
    docs = make_docs([(1, "yes we can go there today"), (2, "Can we? Yes. We go."), (3, "no\nIS IT\nno"), (4, "is it so then"), (5, None)])
    found = find_benchmark_windows(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_windows"]) for r in found) == [(2, 1, 1), (3, 2, 1)]
