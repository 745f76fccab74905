"""Training-data operators against brute force over small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import repeated_text
from tillroll.llm.components import connected_components
from tillroll.llm.decontamination import cut_spans, find_contamination
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.repeated_text import removal_summary, repeated_ranges, text_without
from tillroll.llm.spot_signatures import COMMON_WORDS, _word_hashes, compared_fingerprints, likeness, signature_sets, with_next_text
from tillroll.llm.suffix_array import suffix_array

WORDS = "the of and river stone cloud window paper garden morning engine letter wagon silver über näh 7 42".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd texts: NULL, empty, blank, one word, one letter repeated."""
    base, passage = prose(1, 120), prose(2, 60)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 50, 100)]
    shared = [f"{prose(10 + k, 40)} {passage} {prose(20 + k, 40)}" for k in range(4)]
    return [base, base, *near, *shared, None, "", "  \n ", "word", "Word", "a" * 450, "été " * 120, prose(5, 3), "|||", prose(6, 400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(10 * i, x, f"note {i}") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, group string").repartition(3).cache()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_suffix_array_matches_sorted_suffixes():
    draw = np.random.default_rng(3)
    for _ in range(500):
        letters = draw.integers(0, int(draw.integers(1, 5)), int(draw.integers(1, 40)))
        assert suffix_array(letters).tolist() == sorted(range(len(letters)), key=lambda i: letters[i:].tolist())
    assert len(suffix_array(np.zeros(0, np.int64))) == 0


def test_connected_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 85), (2, 50)])
def test_near_duplicates_match_all_pairs(docs, texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, width=width, percent=percent).collect()}
    assert found == {10 * i: (len(sets[i]), 10 * component[i]) for i in range(len(sets))}


def test_near_duplicates_of_rows_with_repeated_and_missing_ids(spark):
    one, other = prose(31, 50), prose(32, 50)
    rows = [(7, one), (7, other), (7, other), (9, one), (None, other), (None, prose(33, 50)), (3, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = Counter((r["doc_id"], r["component_id"]) for r in found)
    assert by_id == {(7, 7): 3, (9, 7): 1, (None, 7): 1, (None, None): 1, (3, 3): 1}


@pytest.mark.parametrize("width", [200, 80])
def test_repeated_strings_match_a_count_of_all_strings(docs, texts, width):
    data = [(x or "").encode() for x in texts]
    seen = Counter(x[i : i + width] for x in data for i in range(len(x) - width + 1))
    found = repeated_ranges(docs, width=width).select("doc_id", removal_summary("text", "ranges").alias("s"), text_without("text", "ranges").alias("left"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, x in enumerate(data):
        gone = {k for at in range(len(x) - width + 1) if seen[x[at : at + width]] > 1 for k in range(at, at + width)}
        kept = bytes(b for k, b in enumerate(x) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        assert tuple(rows[10 * i]["s"]) == (len(x), len(gone), runs, hashlib.sha256(kept).hexdigest())
        assert rows[10 * i]["left"] == kept.decode("utf-8", "ignore")


@pytest.mark.parametrize("block_bytes, cut", [(3000, True), (1 << 17, False)])
def test_a_passage_in_many_texts_is_compared_across_blocks(spark, monkeypatch, block_bytes, cut):
    # Made up for the test: one passage of 150 bytes, and 60 ends that two texts each have.
    passage = (prose(50, 40) + " " * 150)[:150]
    data = [f"{prose(100 + i, 12)} {passage}{prose(300 + i % 60, 12)} {i}".encode() for i in range(120)]
    seen = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    listed, compare = [], repeated_text.compare_blocks

    def compared(spans, width):
        blocks = compare(spans.coalesce(1).sortWithinPartitions("anchor", "span"), width, block_bytes).localCheckpoint()
        listed.append(blocks.where("part is not null").count())
        return blocks

    monkeypatch.setattr(repeated_text, "compare_blocks", compared)
    docs = spark.createDataFrame([(i, x.decode()) for i, x in enumerate(data)], "doc_id long, text string")
    found = {r["doc_id"]: r["ranges"] or [] for r in repeated_ranges(docs).collect()}
    assert (listed[0] > 0) == cut
    for i, x in enumerate(data):
        gone = {k for at in range(len(x) - 199) if seen[x[at : at + 200]] > 1 for k in range(at, at + 200)}
        assert gone and {k for r in found[i] for k in range(r["low"], r["high"])} == gone


def test_benchmark_words_match_a_search_for_every_window(spark, docs, texts):
    items = [(1, " ".join(texts[5].split()[45:70]).upper()), (2, "word"), (3, None), (4, "!?"), (None, "river1"), (None, " ".join(texts[6].split()[5:20])), (5, prose(99, 12)), (2, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(lowered(text))
        for at in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[at : at + 10]), set()).update([str(item)] if item else [])
    found = find_contamination(docs, benchmark).withColumn("left", cut_spans("text", "contamination.spans"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(texts):
        words, hit, names = pattern.findall(lowered(text)), set(), set()
        for window, own in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= own
        got = rows[10 * i]["contamination"]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(names))
        assert pattern.findall(lowered(rows[10 * i]["left"])) == [w for k, w in enumerate(words) if k not in hit]
    assert {r["contamination"]["n_hit"] for r in find_contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_fingerprints_of_equal_texts_are_equal_and_edits_show(docs, texts):
    found = with_next_text(docs, "doc_id", "text", rows_a_bucket=4)
    rows = found.select("doc_id", "next_text", compared_fingerprints("text", "next_text").alias("f")).orderBy("doc_id").collect()
    plain = [x or "" for x in texts]
    assert [r["next_text"] for r in rows] == plain[1:] + plain[:1]
    for r, text, after in zip(rows, plain, plain[1:] + plain[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (r["f"]["n_chars"], r["f"]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[0]["f"]["fingerprint"] == rows[1]["f"]["fingerprint"] and rows[0]["f"]["near_next"] == 1
    assert rows[1]["f"]["near_next"] > 0.8 > 0.1 > rows[4]["f"]["near_next"]


@pytest.mark.parametrize("common, size", [(0, 60), (1, 60), (4, 60), (8, 200)])
def test_a_change_shows_in_texts_with_few_common_words(common, size):
    words = [f"noun{k}" for k in range(size)]
    words[5 : 5 + 3 * common : 3] = ["on"] * common
    changed = [*words[:-10], "changed", *words[-9:]]
    a, b = signature_sets(pa.array([" ".join(words), " ".join(changed)]), _word_hashes(COMMON_WORDS))
    assert 0.8 < likeness(a, b) < 1


def test_empty_tables_give_empty_results(docs):
    empty = docs.limit(0)
    assert near_duplicate_groups(empty).count() == 0
    assert repeated_ranges(empty).count() == 0
    assert with_next_text(empty, "doc_id", "text").count() == 0
