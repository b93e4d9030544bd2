import random
import re
from hashlib import sha256

import numpy as np
import pytest

from citylink.llm import exact_dedup
from citylink.llm.binary_fuse import BinaryFuse

SCHEMA = "doc_id long, text string, digest string, n int"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 100, 5_000])
def test_filter_finds_every_key_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 1 << 63, n, dtype="u8"))
    built = BinaryFuse.build(keys)
    assert built.may_contain(keys).all()
    assert built.may_contain(rng.integers(0, 1 << 63, 20_000, dtype="u8")).mean() < 0.01


@pytest.mark.parametrize("batches", [1, 3])
def test_equals_grouping_by_text(spark, monkeypatch, batches):
    monkeypatch.setattr(exact_dedup, "BUCKET_KEYS", 8)  # several buckets and shares
    rng = random.Random(5)
    texts = [None, "", " ", "\t\n ", "\x0b", "a b", "a  b", "a\r\nb", "a b ", "ä b", "A b", "x" * 300_000, *map(str, range(40))]
    rows = [(i, rng.choice(texts)) for i in range(200)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, exact_dedup.find_duplicates(docs, batches).collect())) == expected(rows)


def test_one_row_of_repeated_and_missing_ids_stays(spark):
    rows = [(None, "same"), (None, "same"), (7, "same"), (7, "same"), (None, "alone"), (None, "pair"), (None, "pair"), (7, "other")]
    found = exact_dedup.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in found if r.kept]
    assert sorted(kept, key=str) == sorted([(7, 7, 4), (None, None, 1), (None, None, 2), (7, 7, 1)], key=str)
    assert len(found) == len(rows)


def test_equal_digests_with_other_bytes_stay_apart(spark):
    """The digest is made up: two texts that share one, as no real pair does."""
    same = sha256(b"same").hexdigest()
    docs = spark.createDataFrame([(1, "old"), (2, "new"), (3, "same"), (4, "same"), (None, "same"), (None, "x")], "id long, text string")
    pairs = spark.createDataFrame([(1, sha256(b"new").hexdigest(), 2, 1), (1, same, 4, 3), (2, same, None, 3)],
                                  "batch int, digest string, new_id long, old_id long")
    assert sorted(map(tuple, exact_dedup.same_bytes(pairs, docs).collect())) == [(1, same), (2, same)]


def test_no_documents(spark):
    assert exact_dedup.find_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
