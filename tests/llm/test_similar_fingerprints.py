import random

from citylink.llm import spot_signatures


def test_similar_classes_equal_a_full_comparison(spark):
    # Texts made up for this test: families of edited copies, one of them large, and odd rows.
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for family in range(12):
        base = [rng.choice(["the", "of", "and"]) if i % 3 == 0 else rng.choice(words) for i in range(rng.choice([15, 60, 240]))]
        for _ in range(40 if family == 0 else 6):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[:len(copy) - rng.randrange(0, 4)]))
    texts += [None, "", "...", texts[0], texts[0], "menu " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members, classes = spot_signatures.classes_of_equal_fingerprints(docs.union(docs.limit(3)))
    sets = {r.class_id: frozenset(r.found) for r in classes.collect()}
    of = {r.doc_id: r.class_id for r in members.collect()}
    assert len(of) == members.count() == len(texts)
    null, empty, dots, copy, again, _ = (of[len(texts) - i] for i in range(6, 0, -1))
    assert null == empty == dots and copy == again == of[0]
    for threshold in (0.8, 0.5):
        expected = {(a, b): len(x & y) / len(x | y) for a, x in sets.items() for b, y in sets.items()
                    if a < b and x and y and len(x & y) / len(x | y) >= threshold}
        got = {(r.class_a, r.class_b): r.likeness for r in spot_signatures.similar_classes(classes, threshold).collect()}
        assert len(expected) > 50 and got == expected
        group = {c: c for c in sets}
        for _ in sets:
            for a, b in expected:
                group[a] = group[b] = min(group[a], group[b])
        assert {r.class_id: r.group_id for r in spot_signatures.similar_groups(classes, threshold).collect()} == {c: g for c, g in group.items() if g < c}
    # Every document carries the group of its class.
    rows = spot_signatures.fingerprint_edits(docs, threshold=0.5).collect()
    assert {r.doc_id: r.group_id for r in rows} == {d: group[c] for d, c in of.items()} and len(rows) == len(texts)


def test_no_documents_have_no_similar_ones(spark):
    members, classes = spot_signatures.classes_of_equal_fingerprints(spark.createDataFrame([], "doc_id long, text string"))
    assert members.count() == 0 and spot_signatures.similar_classes(classes).count() == 0
    assert spot_signatures.fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_are_grouped_without_comparing_all_of_them(spark, monkeypatch):
    # Fingerprints made up for this test: 600 near copies of one text, of which most pairs are alike.
    rng = random.Random(5)
    copies = {tuple(sorted({*rng.sample(range(40), 38), 1000 + rng.randrange(30)})) for _ in range(600)}
    classes = spark.createDataFrame(list(enumerate(map(list, sorted(copies)))), "class_id long, found array<int>")
    compared, compare = [], spot_signatures._compared

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(spot_signatures, "_compared", counted)
    groups = {r.class_id: r.group_id for r in spot_signatures.similar_groups(classes).collect()}
    assert all(groups.get(c, c) == 0 for c in range(len(copies)))
    assert sum(compared) < 20 * len(copies)
