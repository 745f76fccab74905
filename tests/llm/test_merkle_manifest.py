"""The manifest against trees built in one piece."""

import hashlib
import random

import pytest

from tillroll.llm.merkle_manifest import build_block, document_proofs, siblings, van_emde_boas

SCHEMA = "n_chars long, lang string, doc_id long, text string, source string, size int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[2], row[4], row[1], row[0], text]
    return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def tree(leaves):
    """Root, and each leaf's siblings level by level, by plain rebuilding."""
    proofs, level, owner = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(owner):
            run = at - at % 3
            proofs[i].append((level[run:at], level[at + 1 : run + 3]))
        level, owner = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)], [x // 3 for x in owner]
    return level[0], proofs


def expected(rows, held):
    sources = sorted({r[4] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[4] == s), key=lambda r: (r[2] is not None, r[2] or 0, leaf(r, r[3]))) for s in sources]
    trees = [tree([leaf(r, r[3]) for r in group]) for group in groups]
    root, above = tree([t[0] for t in trees])
    found = []
    for group, (subroot, proofs), top in zip(groups, trees, above):
        for row, proof in zip(group, proofs):
            digest = leaf(row, held(row[3]))
            for left, right in proof + top:
                digest = sha(*left, digest, *right)
            beside = sha(*(x for left, right in proof + top for x in left + right))
            found.append((row[2], leaf(row, row[3]), subroot, root, beside, digest, digest == root))
    return sorted(found, key=str)


def test_layout_holds_every_node_once_and_subtrees_together():
    for levels in range(1, 9):
        places = van_emde_boas(levels)
        assert sorted(x for level in places for x in level.tolist()) == list(range((3**levels - 1) // 2))
    assert [x.tolist() for x in van_emde_boas(4)][:3] == [[0], [1, 2, 3], [4, 8, 12, 16, 20, 24, 28, 32, 36]]


def test_blocks_equal_plain_trees():
    for count, height in [(1, 0), (2, 1), (3, 1), (4, 2), (9, 2), (10, 3), (100, 5)]:
        leaves = [sha(str(i)) for i in range(count)]
        nodes = build_block(leaves, height)
        root, proofs = tree(leaves)
        assert nodes[0] == root
        for i in range(count):
            assert list(siblings(nodes, height, i)) == [("".join(a), "".join(b)) for a, b in proofs[i]]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_plain_trees(spark, height):
    # Low blocks make many levels of blocks from few rows.
    rng = random.Random(height)
    rows = [(i, "en", i, f"line {i}\nend" if i % 3 else "one", rng.choice(["a", "a", "a", "é", "b", None]), 1) for i in range(70)]
    rows += [(None, None, 900, None, None, 1), (0, "", 901, "", "", 1), (5, "en", 902, "x\n" * 9999, "alone", 1), (5, "en", 903, "|,-\n", "=", 1)]
    rows += [(1, "en", None, "no id\n", "a", 1), (1, "en", 3, "same\nid", "b", 1), (1, "en", 3, "same\nid", "b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    held = docs.selectExpr("*", "replace(text, '\n', '') AS now").repartition(3)
    found = sorted((tuple(r) for r in document_proofs(held, "now", height).collect()), key=str)
    assert found == expected(rows, lambda text: None if text is None else text.replace("\n", ""))


def test_empty_table_has_no_proofs(spark):
    assert document_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
