"""Stages of the corpus pipeline on documents made up for the tests, with repeated and missing ids."""

import random

from corpus_pipeline import keep_one_of_near_duplicates, remove_repeated_text


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(5000)}" for _ in range(n))


def left_of(spark, rows):
    docs = spark.createDataFrame([(i, x, "en", "made up", len(x)) for i, x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (keep_one_of_near_duplicates, remove_repeated_text):
        docs = stage(spark, docs, "").localCheckpoint()
    found = docs.collect()
    assert all((r["lang"], r["source"], r["n_chars"]) == ("en", "made up", len(r["text"])) for r in found)
    return sorted(((r["doc_id"], r["text"]) for r in found), key=str)


def test_documents_with_repeated_or_missing_ids_stay_once(spark):
    a, b, c, d, e, f = map(prose, range(6))
    near_b, blank = b + " changed", "".join(random.Random(9).choices(" \t\n", k=250))
    rows = [(1, a), (1, a), (2, b), (2, c), (3, near_b), (None, d), (None, d), (None, e), (None, a), (4, f), (5, blank), (5, blank)]
    wanted = [(1, a), (2, b), (2, c), (None, d), (None, e), (4, f), (5, blank)]
    assert left_of(spark, rows) == sorted(wanted, key=str)


def test_repeated_passages_are_cut_from_documents_without_an_id(spark):
    a, b, c, passage = prose(1), prose(2), prose(3), prose(4, 60)
    rows = [(None, f"{a} A{passage}C {a[::-1]}"), (None, f"{b} B{passage}D {b[::-1]}"), (7, c)]
    assert left_of(spark, rows) == sorted([(None, f"{a} AC {a[::-1]}"), (None, f"{b} BD {b[::-1]}"), (7, c)], key=str)
