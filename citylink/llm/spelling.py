"""Spelling variants of a vocabulary: words one edit apart, and the form that each word goes back to.

The words one edit from a given word are found by scanning a sorted list with the edit matrix. Only the
three cells around its diagonal can stay within one edit. Rows for the letters that a word shares with
the one before it are kept, and once all cells of a row exceed one edit, every word that begins the same
way is skipped.

To scan in parallel, the vocabulary is dealt into many short lists. An edit changes only one third of a
word, so two near words share the other two: each list holds words with two thirds in common, spelled
backwards where it is the last two. If a list would get too long, its words are listed instead by what
remains when any one letter is left out. Near words share such a rest too, and no rest belongs to more
words than there are letters and places for them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import map_texts, stored

MIN_LETTERS = 5
MIN_COUNT = 3
#: Longer lists are dealt anew.
LIST_WORDS = 2_000
#: A variant goes back to a word that is at least this many times as frequent.
RATIO = 2
LETTERS = "a-zÀ-ÿ"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Texts are read in pieces of about this many characters.
PIECE = 1 << 20
_GAP = re.compile(f"[^{LETTERS}]")
_LAST = chr(0x10FFFF)


def pieces(text: str) -> Iterator[str]:
    """A text in lower case (A to Z only), in pieces that don't cut a run of letters."""
    text = text.encode().translate(LOWER).decode()
    start = 0
    while start < len(text):
        found = _GAP.search(text, start + PIECE)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, text_col: str = "text") -> DataFrame:
    """Words of all texts with their number of occurrences: ``(word, n)``.

    A word is a whole run of Latin letters. Null texts have none.
    """
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def work():
        def count(_, texts: list) -> dict:
            found: Counter = Counter()
            for text in texts:
                for piece in pieces(text):
                    found.update(run.findall(piece))
            return {"word": list(found), "n": list(found.values())}
        return count

    counted = map_texts(docs.select(F.lit(0).alias("none"), text_col), "none", text_col, "word string, n long", work)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _next_row(row: tuple[int, int, int], matches: tuple[bool, bool, bool]) -> tuple[int, int, int]:
    """The next row of the edit matrix around its diagonal, given which letters match there; 2 stands for more edits than one."""
    before, same, after = row
    fewer = min(before + (not matches[0]), same + 1, 2)
    equal = min(same + (not matches[1]), after + 1, fewer + 1, 2)
    return fewer, equal, min(after + (not matches[2]), equal + 1, 2)


ROWS = list(product(range(3), repeat=3))
#: Number of the next row, by eight times the number of a row plus the matches as three bits.
STEPS = [ROWS.index(_next_row(row, matches)) for row in ROWS for matches in product((False, True), repeat=3)]
FIRST, SPENT = ROWS.index((2, 0, 1)), ROWS.index((2, 2, 2))


def one_edit_apart(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs in a sorted list of distinct words that differ by one edit."""
    last = len(words)
    for i, word in enumerate(words):
        size, framed = len(word), f"\0{word}\0\0\0"
        # Row d: edits between d letters of the other word and d - 1, d and d + 1 letters of this one.
        rows = [FIRST]
        j = i + 1
        while j < last:
            other = words[j]
            row = rows[-1]
            for d in range(len(rows), len(other) + 1):
                letter = other[d - 1]
                row = STEPS[row * 8 + (letter == framed[d - 1]) * 4 + (letter == framed[d]) * 2 + (letter == framed[d + 1])]
                if row == SPENT:
                    j = bisect_left(words, other[:d] + _LAST, j + 1)
                    break
                rows.append(row)
            else:
                if abs(size - len(other)) <= 1 and ROWS[row][size - len(other) + 1] == 1:
                    yield i, j
                j += 1
            if j < last:
                following, kept, most = words[j], 0, len(rows) - 1
                while kept < most and kept < len(following) and other[kept] == following[kept]:
                    kept += 1
                del rows[kept + 1:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of lists that arrive in order of (list, entry)."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple] = []

    def flush() -> pa.RecordBatch:
        names = ["word", "n", "near", "near_n"]
        kinds = [pa.string(), pa.int64()] * 2
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for _, members in groupby(rows, key=lambda row: row[0]):
        _, entries, words, counts = zip(*members)
        for i, j in one_edit_apart(entries):
            found += [(words[i], counts[i], words[j], counts[j]), (words[j], counts[j], words[i], counts[i])]
        if len(found) > 10_000:
            yield flush()
            found.clear()
    yield flush()


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """All pairs of words one edit apart, both ways round: ``(word, n, near, near_n)``.

    ``words`` holds distinct words and their counts ``n``.
    """
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both words of a pair are listed under the length of the shorter one.
    thirds = F.expr("""flatten(transform(array(length(word), length(word) - 1), size -> array(
        struct(concat(size, '>', left(word, size * 2 div 3)) as list, word as entry),
        struct(concat(size, '|', left(word, size div 3), '|', right(word, size - size * 2 div 3)) as list, word as entry),
        struct(concat(size, '<', right(word, size - size div 3)) as list, reverse(word) as entry))))""")
    listed = stored(words.select("word", "n", F.explode(thirds).alias("l")).select("l.list", "l.entry", "word", "n"), "word-lists")
    sizes = stored(listed.groupBy("list").agg(F.count(F.lit(1)).alias("words")).where("words > 1"), "list-sizes")
    short = listed.join(sizes.where(F.col("words") <= list_words), "list").drop("words")
    rests = F.expr("array_distinct(concat(array(word), transform(sequence(1, length(word)), "
                   "i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))))")
    long = (listed.join(sizes.where(F.col("words") > list_words), "list", "left_semi").select("word", "n").distinct()
            .select(F.explode(rests).alias("list"), F.col("word").alias("entry"), "word", "n"))
    scan = lambda lists: lists.repartition(tasks, "list").sortWithinPartitions("list", "entry").mapInArrow(
        _scan, "word string, n long, near string, near_n long")
    found = scan(short)
    if sizes.where(F.col("words") > list_words).limit(1).count():
        found = found.union(scan(long))
    return found.distinct()


def variants(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """The form that each word goes back to: ``(word, form, root, n, n_near, form_n)``.

    ``form`` is the most frequent near word (of equal ones the first in code-point order) if it occurs at
    least ``ratio`` times as often; ``root`` is where the chain of forms ends. A word without such a neighbour is its own
    root. ``n_near`` counts near words. ``ratio`` must exceed 1, so that chains have an end.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = (near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")))
    goes_back = F.col("near_n") >= ratio * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(goes_back, F.col("near")).alias("form"), F.when(goes_back, F.col("near_n")).alias("form_n")), "forms")

    # Each round doubles the length of the chains that are followed.
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "chains")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not links.join(ahead, "root", "left_semi").limit(1).count():
            break
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "chains")
    return (forms.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
