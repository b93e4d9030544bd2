import random
from itertools import combinations

import pytest

from citylink.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def words(seed, n, letters="abé", longest=8):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


def test_scan_finds_all_pairs():
    for seed in range(60):
        some = words(seed, seed * 3)
        pairs = {(i, j) for (i, a), (j, b) in combinations(enumerate(some), 2) if one_edit(a, b)}
        assert list(spelling.one_edit_apart(some)) == sorted(pairs)


@pytest.mark.parametrize("list_words", [4, 2_000])
def test_lists_lose_no_pair_however_long(spark, list_words):
    some = [w for w in words(1, 400, "abcé", 9) if len(w) > 1]
    found = spelling.near_words(spark.createDataFrame([(w, len(w)) for w in some], "word string, n long"), list_words).collect()
    assert len(found) == len(set(found))
    assert {(r.word, r.near) for r in found} == {(a, b) for a in some for b in some if one_edit(a, b)}


def test_forms_roots_and_ties(spark):
    counts = {"house": 100, "houze": 20, "houzee": 5, "mouse": 100, "louse": 3, "zebra": 9, "zebre": 5}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == {
        ("house", None, "house", 100, 3, None), ("mouse", None, "mouse", 100, 2, None),
        ("louse", "house", "house", 3, 2, 100), ("houze", "house", "house", 20, 2, 100),
        ("houzee", "houze", "house", 5, 1, 20), ("zebra", None, "zebra", 9, 1, None), ("zebre", None, "zebre", 5, 1, None)}


def test_vocabulary_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 10)
    rows = [(None, None), (1, ""), (2, "ÀÉab2 Hello,hello HELLOāhello abcd"), (3, "word " * 5_000), (3, "Éabcd éabcd " * 3), (4, "a" * 100)]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, word string, n int")
    assert {tuple(r) for r in spelling.vocabulary(docs, 4, 3).collect()} == {("hello", 4), ("word", 5_000), ("éabcd", 3), ("Éabcd", 3)}
    none = spelling.variants(spelling.vocabulary(docs.limit(0)))
    assert none.count() == 0
