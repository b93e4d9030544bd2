from hashlib import sha256

import pytest

from citylink.llm import merkle

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, received string, node string, n int, at int, root string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_and_witnesses(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # small blocks give several tiers
    rows = [(i, (None, "de", "en", "é")[(i % 23 > 3) + (i % 23 > 4) + (i % 23 > 20)], None if i % 11 == 0 else f"Text {i}") for i in range(90)]
    docs = spark.createDataFrame([(*r, "changed" if r[0] == 5 else r[2], "x", 1, 1, "x") for r in rows], SCHEMA)
    found = {r.doc_id: r for r in merkle.check_copies(docs, FIELDS, ["doc_id", "lang", "received"]).collect()}
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(leaf(row))
    subroots = {name: top(nodes) for name, nodes in trees.items()}
    root = top([subroots[name] for name in (None, "de", "en", "é")])
    assert len(found) == len(rows)
    for row in rows:
        got = found[row[0]]
        assert (got.leaf, got.subroot, got.root) == (leaf(row), subroots[row[1]], root)
        assert got.verified == (row[0] != 5) == (got.folded_root == root)


def test_witness_of_the_third_of_three_leaves(spark):
    """It is hashed alone first, then beside the pair before it; the group's root stays alone."""
    docs = spark.createDataFrame([(i, "en", str(i)) for i in range(3)], "doc_id long, lang string, text string")
    last = merkle.check_copies(docs, FIELDS, FIELDS).where("doc_id = 2").first()
    pair = h(leaf((0, "en", "0")), leaf((1, "en", "1")))
    assert last.proof_sha256 == h(pair)
    assert last.root == last.subroot == h(pair, h(last.leaf))


def test_repeated_rows_single_rows_and_none(spark):
    schema = "doc_id long, lang string, text string"
    twice = merkle.check_copies(spark.createDataFrame([(None, None, None), (None, None, None)], schema), FIELDS, FIELDS).collect()
    assert [r.root for r in twice] == [h(leaf((None,) * 3), leaf((None,) * 3))] * 2 and all(r.verified for r in twice)
    alone = merkle.check_copies(spark.createDataFrame([(1, "en", "x")], schema), FIELDS, FIELDS).first()
    assert alone.leaf == alone.root and alone.proof_sha256 == h()
    assert merkle.check_copies(spark.createDataFrame([], schema), FIELDS, FIELDS).count() == 0
