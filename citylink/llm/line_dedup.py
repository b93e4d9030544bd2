"""Removing runs of lines that occurred before, found by winnowing.

A run counts when it holds at least ``min_words`` words. For every place in a document, look at
the shortest runs of that size that start or end there, and take the line with the smallest hash in
each: these window minima are the document's fingerprints. Documents that share a run share a
window in it, and so its fingerprint; and there are far fewer fingerprints than lines where lines
are short.

Only fingerprints are stored, each with its position and the few lines that its windows reach. They
are joined by hash, and those that occur at one position alone are done with. From every other one,
the match is extended line by line to both sides until it holds enough words; positions whose
extended lines are equal hold the same passage. Every passage stays where it occurs first, by
document and line, and goes elsewhere. Neighbouring fingerprints cover a longer run between them, so
it goes as a whole. Lines in no such run stay, and so may blank lines between two passages.

All steps are DataFrame operations. Groups of equal passages are reduced to their first occurrence
before they are shuffled, so it doesn't matter how often one occurs, and no pairs within a group are
formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import stored

MIN_WORDS = 50
#: White space within a line besides the space character.
RARE_BLANKS = "".join(map(chr, [9, 11, 12, 13, *range(28, 32), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lines_needed(lines: str, min_words: int) -> str:
    """SQL: for every line, how many from there on hold ``min_words`` words; 0 if all don't.

    No line is blank, so ``min_words`` lines always suffice; mostly a few do, which are tried first.
    """
    def upto(n: int) -> str:
        return (f"aggregate(slice({lines}, i + 1, {n}), named_struct('words', 0, 'n', 0), (a, l) -> "
                f"if(a.words >= {min_words}, a, named_struct('words', a.words + l.words, 'n', a.n + 1)))")

    few = min(4, min_words)
    return (f"transform({lines}, (line, i) -> transform(transform(array({upto(few)}), "
            f"a -> if(a.words >= {min_words}, a, {upto(min_words)})), a -> if(a.words >= {min_words}, a.n, 0))[0])")


def _with_windows(rows: DataFrame, min_words: int) -> DataFrame:
    """Add ``ahead`` and ``behind``, the lines needed from each of ``lines`` on and back, and ``windows``.

    ``windows`` holds ``(start, n)`` of every shortest run of ``min_words`` words, once.
    """
    return (rows.withColumn("back", F.reverse("lines"))
            .withColumn("ahead", F.expr(_lines_needed("lines", min_words)))
            .withColumn("behind", F.reverse(F.expr(_lines_needed("back", min_words)))).drop("back")
            # A run found from its end is new unless the one from its first line is as long.
            .withColumn("windows", F.expr("""concat(
                filter(transform(ahead, (n, i) -> named_struct('start', i + 1, 'n', n)), w -> w.n > 0),
                filter(transform(behind, (n, i) -> named_struct('start', i + 2 - n, 'n', n)), w -> w.n > 0 and ahead[w.start - 1] != w.n))""")))


def fingerprints(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Window minima of every document: ``(doc_id, digest, fingerprint, i, lines)``.

    ``fingerprint`` is the line's hash and ``i`` its number among the lines that aren't blank.
    ``lines`` are those that its windows can reach, with their numbers ``at`` in the text. ``digest``, a
    hash of the text, tells documents apart that share an id or have none. Lines are compared with one
    space for each run of white space and none at their ends.
    """
    blanks = F.translate(F.coalesce(text_col, F.lit("")), RARE_BLANKS, " " * len(RARE_BLANKS))
    spaced = F.when(F.col("t").contains("  "), F.regexp_replace("t", " +", " ")).otherwise(F.col("t"))
    lines = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), blanks.alias("t"))
             .select("doc_id", "digest", F.transform(_lines(spaced), lambda line: F.trim(line)).alias("t"))
             .select("doc_id", "digest", F.expr("""transform(filter(transform(t, (line, at) -> named_struct('line', line, 'at', at)), l -> l.line != ''),
                (l, i) -> named_struct('hash', xxhash64(l.line), 'i', i + 1, 'at', l.at,
                                       'words', size(split(l.line, ' '))))""").alias("lines")))
    # A condition on the lines, also one that Spark derives from a plain explode, would work them out again.
    return (_with_windows(lines, min_words)
            .withColumn("minima", F.expr("array_distinct(transform(windows, w -> array_min(slice(lines, w.start, w.n)).i))"))
            .select("doc_id", "digest", F.explode_outer(F.expr("""transform(transform(minima, i -> named_struct('i', i,
                    'low', if(coalesce(get(behind, i - 2), 0) = 0, 1, i - behind[i - 2]),
                    'high', if(coalesce(get(ahead, i), 0) = 0, size(lines), i + ahead[i]))),
                m -> named_struct('fingerprint', lines[m.i - 1].hash, 'i', m.i, 'lines', slice(lines, m.low, m.high - m.low + 1)))""")).alias("m"))
            .where("m is not null").select("doc_id", "digest", "m.*"))


def extended(matches: DataFrame, min_words: int) -> DataFrame:
    """Passages around fingerprints: ``(passage, doc_id, digest, first, last)``.

    From each fingerprint the lines to both sides are taken in, up to every window that it is the
    minimum of. ``passage`` is a hash of these lines, ``first`` and ``last`` are their numbers.
    """
    return (_with_windows(matches, min_words)
            .select("doc_id", "digest", F.explode_outer(F.expr(
                "filter(transform(windows, w -> slice(lines, w.start, w.n)), part -> array_min(part).i = i)")).alias("part"))
            .where("part is not null").select(F.xxhash64("part.hash").alias("passage"), "doc_id", "digest", F.expr("part[0].at").alias("first"),
                    F.expr("part[size(part) - 1].at").alias("last")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Numbers of the lines that belong to a later occurrence of a run: ``(doc_id, digest, repeated array<int>)``.

    Only documents with such lines are listed. A run that overlaps its own first occurrence (the
    same line over and over) goes from where that one ends.
    """
    found = stored(fingerprints(docs, min_words, id_col, text_col).withColumn("place", F.xxhash64("doc_id", "digest", "i")), "fingerprints")
    shared = stored(found.groupBy("fingerprint").agg(F.min("place").alias("low"), F.max("place").alias("high"))
                    .where("low < high").select("fingerprint"), "shared-fingerprints")
    met = stored(extended(found.join(shared, "fingerprint", "left_semi"), min_words), "matches")
    origin = stored(met.groupBy("passage").agg(F.min(F.struct("doc_id", "digest", "first", "last")).alias("origin"), F.count("*").alias("n"))
                    .where("n > 1").select("passage", "origin"), "origins")
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("digest") == F.col("origin.digest"))
    later = (met.join(origin, "passage").where(~same | (F.col("first") != F.col("origin.first")))
             .select("doc_id", "digest", F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first")).alias("first"), "last")
             .where("first <= last").distinct())
    return (later.select("doc_id", "digest", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("doc_id", "digest").agg(F.collect_set("line").alias("repeated")))


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text",
                         removed_col: str = "removed_lines") -> DataFrame:
    """``docs`` with later occurrences of repeated runs taken out of their texts.

    ``removed_col`` is added: how many lines went. A text all of whose lines went becomes empty;
    null texts stay null. Documents come in the order of their ids, first those without one; those that
    share an id, in that of a hash of their texts. Rows that share both id and text are one document.
    """
    found = repeated_lines(docs, min_words, id_col, text_col).toDF("__id", "__digest", "__repeated")
    kept = F.expr(f"array_join(transform(array_except(sequence(0, size(__lines) - 1), __repeated), i -> __lines[i]), '\n')")
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__digest")), "left")
    return (joined.withColumn("__lines", F.when(F.col("__repeated").isNotNull(), _lines(F.col(text_col))))
            .withColumn(text_col, F.when(F.col("__repeated").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn(removed_col, F.when(F.col("__repeated").isNull(), 0).otherwise(F.size("__repeated")))
            .drop("__id", "__digest", "__repeated", "__lines"))
