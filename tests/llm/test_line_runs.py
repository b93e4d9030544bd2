"""Repeated runs of lines against a search through all runs, on texts made up for the test."""

import random

import pytest

from citylink.llm import line_dedup


def without_repeats(docs, min_words):
    """Lines left after every run of enough words was looked up among all earlier ones; ``docs`` are (id, text) in order."""
    first, gone = {}, [set() for _ in docs]
    for d, (_, text) in enumerate(docs):
        lines = [(at, " ".join(line.split())) for at, line in enumerate((text or "").split("\n")) if line.strip()]
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                run = tuple(line for _, line in lines[i:j + 1])
                if sum(len(line.split()) for line in run) < min_words:
                    continue
                before = first.setdefault(run, (d, lines[i][0], lines[j][0]))
                if before[:2] != (d, lines[i][0]):
                    low = max(lines[i][0], before[2] + 1) if before[0] == d else lines[i][0]
                    gone[d] |= set(range(low, lines[j][0] + 1))
    return [(key, [line for at, line in enumerate((text or "").split("\n")) if at not in cut and line.strip()])
            for (key, text), cut in zip(docs, gone)]


@pytest.mark.parametrize("min_words", [1, 7])
def test_repeated_runs_equal_a_search_through_all_runs(spark, min_words):
    rng = random.Random(23)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 1, 2, 3, 5, 9]))) for _ in range(14)] + ["", " \t"]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(0, 14))) for _ in range(70)]
    for i in range(30):  # longer copies, some within one text
        lines = texts[rng.randrange(70)].split("\n")
        at = rng.randrange(len(lines))
        texts.append("\n".join([f"own {i}", *lines[at:], rng.choice(pool), *lines[:at], *lines[at:at + 5]]))
    docs = list(enumerate([*texts, None, "", "a b c d e f g h"]))
    rows = line_dedup.remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), min_words).collect()
    got = sorted((r.doc_id, [line for line in (r.text or "").split("\n") if line.strip()]) for r in rows)
    assert got == without_repeats(docs, min_words)
    assert sum(r.removed_lines for r in rows) > 100


def test_missing_and_shared_ids_lose_no_unique_line(spark):
    run = "\n".join(f"a{i} b{i} c{i}" for i in range(4))
    rows = [(None, f"one\n{run}"), (None, f"two\n{run}\nlast"), (5, f"only here, and nowhere else, is this\n{run}"), (5, "five\nsix\nseven"), (5, "five\nsix\nseven")]
    got = line_dedup.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    texts = [r.text for r in got]
    assert sum("a0 b0 c0" in t for t in texts) == 1  # the run stays in one document
    assert len(got) == 5 and texts.count("five\nsix\nseven") == 2
    assert all(any(line in t.split("\n") for t in texts) for line in ["one", "two", "last", "only here, and nowhere else, is this"])
