"""Document fingerprints from spot signatures.

Common words are spread evenly over running text and rare in menus and lists. So each common word
marks a spot, and the content words that follow it there form a signature. A document's fingerprint
is the set of its signatures. Two fingerprints are as alike as the sets overlap (Jaccard); as their
overlap can't exceed the smaller set, sets of very different length needn't be compared.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylink.llm.common import stored
from citylink.llm.simhash import components

#: Common words of English, German, French and Spanish that mark a spot.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on are this from or an at which",
    "de": "der die und das den von zu mit sich des dem nicht ein eine im auf ist für als auch",
    "fr": "le la les de des du et en un une est que qui dans pour par sur pas au plus",
    "es": "el los las del y se por con no una su para al lo como es",
}
CHAIN_WORDS = 2
#: Groups in which signatures are counted to tell rare from frequent ones.
COUNT_GROUPS = 1 << 16
#: Numbers of 64 bits in the sketch of a fingerprint.
SKETCH_NUMBERS = 4


def _pattern(chain_words: int) -> str:
    common = "|".join(sorted({w for words in COMMON_WORDS.values() for w in words.split()}))
    word = rf"(?!(?:{common})(?![\p{{L}}\p{{N}}]))[\p{{L}}\p{{N}}]+"
    gap = r"[^\p{L}\p{N}\n|]+"
    # A spot: the start of a text, line or table cell, or a common word.
    spot = rf"(?:^|[\n|]|(?<![\p{{L}}\p{{N}}])(?:{common})(?![\p{{L}}\p{{N}}]))"
    return rf"{spot}[^\p{{L}}\p{{N}}\n|]*({word}(?:{gap}{word}){{0,{chain_words - 1}}})"


def signatures(text: Column, chain_words: int = CHAIN_WORDS) -> Column:
    """Set of hashed signatures of a text, in ascending order; empty for a null text."""
    chains = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_pattern(chain_words)), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(c))))


def as_text(found: Column) -> Column:
    """A fingerprint as text: its signatures as 8 hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.lower(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two fingerprints, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return (F.when(F.size(a) + F.size(b) == 0, 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def _key(found: Column) -> Column:
    return F.sha2(as_text(found), 256)


def _classes(marked: DataFrame) -> DataFrame:
    """Classes ``(key, class_id, found)`` of stored rows ``(key, doc_id, found)``."""
    return stored(marked.groupBy("key").agg(F.min("doc_id").alias("class_id"), F.first("found").alias("found")), "fingerprint-classes")


def classes_of_equal_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Members ``(doc_id, class_id)`` and classes ``(class_id, found)`` of documents with equal fingerprints.

    The smallest id of a class names it. Texts without signatures form one class.
    """
    found = signatures(F.col(text_col))
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).withColumn("key", _key(F.col("found"))), "fingerprints")
    classes = _classes(marked)
    members = marked.select("doc_id", "key").join(classes.select("key", "class_id"), "key").select("doc_id", "class_id").distinct()
    return members, classes.select("class_id", "found")


def _rarest_first(sets: DataFrame) -> Column:
    """The signatures in ``found``, from rare to frequent ones, in an order that all rows share.

    Signatures are counted in a fixed number of groups, so the counts stay small however many signatures there are.
    A rare signature in the group of a frequent one comes later than it could, which costs time but loses nothing.
    """
    group = lambda s: F.pmod(s, F.lit(COUNT_GROUPS))
    counts = sets.select(F.explode("found").alias("s")).groupBy(group(F.col("s")).alias("g")).count()
    steps = [0] * COUNT_GROUPS
    for g, n in counts.collect():  # at most COUNT_GROUPS rows
        steps[g] = n.bit_length()
    frequency = F.split(F.lit(",".join(map(str, steps))), ",").cast("array<int>")
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(F.get(frequency, group(s)).alias("frequency"), s.alias("signature"))))
    return F.transform(ordered, lambda s: s["signature"])


def _needed(n: Column, threshold: float) -> Column:
    return F.ceil(n * threshold - 1e-9).cast("int")


def _sketch(found: Column) -> list[Column]:
    """A set in a few numbers: every signature flips one of their bits.

    Two sets differ in at least as many signatures as their sketches differ in bits.
    """
    flip = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(s, 8).bitwiseAND(F.lit(63)))
    number = lambda i: F.aggregate(F.filter(found, lambda s: F.pmod(s, F.lit(SKETCH_NUMBERS)) == i), F.lit(0).cast("long"),
                                   lambda bits, s: bits.bitwiseXOR(flip(s)))
    return [number(i).alias(f"sketch{i}") for i in range(SKETCH_NUMBERS)]


def _openings(classes: DataFrame, threshold: float) -> DataFrame:
    """The rarest signatures of every set, one of which any similar set shares: ``(class_id, n, rest, part, signature, sketch...)``.

    ``n`` is the size of the set, ``part`` its partition by length and ``rest`` the number of its signatures from this
    one on. Signatures that no other set opens with are left out.
    """
    sets = classes.where(F.size("found") > 0).select("class_id", "found", F.size("found").alias("n"))
    first = F.slice(_rarest_first(sets), F.lit(1), F.col("n") - _needed(F.col("n"), threshold) + 1)
    part = F.floor(F.log(F.col("n").cast("double")) / math.log(1 / threshold) + 1e-9).cast("int")
    in_turn = Window.partitionBy("signature").orderBy("class_id")
    shared = (sets.select("class_id", "n", part.alias("part"), F.posexplode(first).alias("place", "signature"))
              .select("class_id", "n", (F.col("n") - F.col("place")).alias("rest"), "part", "signature")
              .select("*", F.coalesce(F.lag("class_id").over(in_turn), F.lead("class_id").over(in_turn)).alias("other"))
              .where(F.col("other").isNotNull()).drop("other"))
    return stored(shared.join(sets.select("class_id", *_sketch(F.col("found"))), "class_id"), "rare-signatures")


def _sides(openings: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Openings as the shorter and as the longer set of a pair, dealt into partitions by length.

    A set's partner is at most one partition further on. Of a shorter set fewer openings are needed,
    as any partner is at least as long. Columns besides the usual ones are passed on.
    """
    enough = F.col("rest") >= F.ceil(F.col("n") * (2 * threshold / (1 + threshold)) - 1e-9)
    name = lambda side: [F.col(c).alias(f"{c}_{side}") for c in openings.columns if c not in ("signature", "part")]
    return (openings.where(enough).select(*name("a"), "signature", F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part")),
            openings.select(*name("b"), "signature", "part"))


def _in_reach(threshold: float) -> Column:
    """Whether the sizes and sketches of sets ``a`` and ``b`` leave them a chance to be alike."""
    total = F.col("n_a") + F.col("n_b")
    differing = sum((F.bit_count(F.col(f"sketch{i}_a").bitwiseXOR(F.col(f"sketch{i}_b"))) for i in range(SKETCH_NUMBERS)), F.lit(0))
    return ((F.least("n_a", "n_b") >= _needed(F.greatest("n_a", "n_b"), threshold))
            & (differing <= total - 2 * F.ceil(total * (threshold / (1 + threshold)) - 1e-9)))


def _compared(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``(class_id_a, class_id_b)`` that are alike: ``(class_a, class_b, likeness)``, ``class_a < class_b``."""
    candidates = pairs.select(F.least("class_id_a", "class_id_b").alias("class_a"), F.greatest("class_id_a", "class_id_b").alias("class_b")).distinct()
    side = lambda name: classes.select(F.col("class_id").alias(f"class_{name}"), F.col("found").alias(f"found_{name}"))
    return (candidates.join(side("a"), "class_a").join(side("b"), "class_b")
            .select("class_a", "class_b", likeness(F.col("found_a"), F.col("found_b")).alias("likeness"))
            .where(F.col("likeness") >= threshold))


def _meeting(openings: DataFrame, threshold: float, wanted: Column) -> DataFrame:
    """Pairs ``(class_id_a, class_id_b)`` of sets that meet in a signature, are ``wanted`` and may be alike.

    Pairs whose lengths, sketches, or signatures from the shared one on can't reach the threshold are
    dropped before their sets are compared.
    """
    shorter, longer = _sides(openings, threshold)
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - 1e-9)
    in_order = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("class_id_a") < F.col("class_id_b")))
    return (shorter.join(longer, ["part", "signature"])
            .where(in_order & wanted & (F.least("rest_a", "rest_b") >= overlap) & _in_reach(threshold)))


def similar_classes(classes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of classes whose fingerprints are alike: ``(class_a, class_b, likeness)``, ``class_a < class_b``.

    Alike fingerprints lie in the same or in neighbouring partitions by length, and meet there on one
    of their rarest signatures. Empty fingerprints take no part. No pair is lost, so many near copies
    of one text give as many pairs as they form; :func:`similar_groups` compares fewer.
    """
    return _compared(_meeting(_openings(classes, threshold), threshold, F.lit(True)), classes, threshold)


def similar_groups(classes: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Classes that similar fingerprints connect: ``(class_id, group_id)``.

    ``group_id`` is the smallest class that can be reached; classes that reach no smaller one have no row.
    The sets that share a signature stand in a random order, and each is compared with the one before it.
    As a set has several signatures, this connects nearly all of a large group of near copies with a number of
    pairs that grows with theirs. After that, all pairs that may be alike but aren't connected yet are compared,
    so no connection is lost.
    """
    openings = _openings(classes, threshold)
    fields = ["class_id", "n", *(f"sketch{i}" for i in range(SKETCH_NUMBERS))]
    in_turn = Window.partitionBy("signature").orderBy("part", F.xxhash64("signature", "class_id"))
    neighbours = (openings.select(*[F.col(c).alias(f"{c}_a") for c in fields], *[F.lag(c).over(in_turn).alias(f"{c}_b") for c in fields])
                  .where(_in_reach(threshold)))
    pair = [F.col("class_a").alias("a"), F.col("class_b").alias("b")]
    united = stored(components(_compared(neighbours, classes, threshold).select(*pair)), "united")
    marked = stored(openings.join(united.withColumnRenamed("node", "class_id"), "class_id", "left")
                    .withColumn("root", F.coalesce("root", "class_id")), "rare-signatures")
    others = _compared(_meeting(marked, threshold, F.col("root_a") != F.col("root_b")), classes, threshold)
    links = united.where("root < node").select(F.col("root").alias("a"), F.col("node").alias("b")).union(others.select(*pair))
    return components(links).select(F.col("node").alias("class_id"), F.col("root").alias("group_id"))


def beside_next(docs: DataFrame, id_col: str, columns: list[str], buckets: int, **derived: Column) -> DataFrame:
    """Every row with the ``columns`` of the row that has the next higher id, named ``next_...``.

    After the last comes the first. Ids are dealt into ``buckets`` ranges of about equal size.
    Each range also gets the first row of the next one as a guest, so that every row finds its
    successor within its range and rows are shuffled once. ``derived`` columns are added after that,
    which keeps them out of the shuffle; ``columns`` may name them.
    """
    spark = docs.sparkSession
    edges = docs.agg(F.percentile_approx(id_col, F.lit([i / buckets for i in range(1, buckets)]) if buckets > 1
                                         else F.lit([0.5]), F.lit(10 * buckets)).alias("e")).first()["e"] or []
    steps = [1 << i for i in reversed(range(len(edges).bit_length()))]
    limits = F.lit([int(e) for e in edges]) if edges else F.array().cast("array<bigint>")
    # Binary search: how many limits lie at or below the id.
    place = F.aggregate(F.lit(steps) if steps else F.array().cast("array<int>"), F.lit(0), lambda at, step: F.when(
        (at + step <= len(edges)) & (F.try_element_at(limits, at + step) <= F.col(id_col)), at + step).otherwise(at))
    placed = docs.withColumn("bucket", place)
    first = placed.groupBy("bucket").agg(F.min(id_col).alias("first_id"))
    in_turn = Window.orderBy("bucket")  # one row for each bucket
    guests = first.select("first_id", F.coalesce(F.lag("bucket").over(in_turn), F.max("bucket").over(
        in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("host"))
    rows = (placed.join(F.broadcast(guests), F.col(id_col) == F.col("first_id"), "left")
            .withColumn("stay", F.explode(F.when(F.col("host").isNull(), F.array(F.struct(F.col("bucket").alias("b"), F.lit(0).alias("guest"))))
                                          .otherwise(F.array(F.struct(F.col("bucket").alias("b"), F.lit(0).alias("guest")),
                                                             F.struct(F.col("host").alias("b"), F.lit(1).alias("guest"))))))
            .select(*docs.columns, "stay.b", "stay.guest").repartition("b").withColumns(derived))
    after = Window.partitionBy("b").orderBy("guest", id_col)
    return (rows.select("*", *[F.lead(c).over(after).alias(f"next_{c}") for c in columns])
            .where("guest = 0").drop("b", "guest"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None,
                      threshold: float = 0.8) -> DataFrame:
    """Fingerprint every text and an edited copy, to show how likeness falls with an edit.

    In the copy, the last quarter of the characters gives way to as many from the start of the
    next document. Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness to the copy) and ``near_next`` (likeness to
    the next document). ``group_id`` is the smallest ``doc_id`` that can be reached over equal
    fingerprints and those with a likeness of at least ``threshold``. Texts without signatures are
    one group. A null text counts as empty.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    paired = beside_next(text, "doc_id", ["text", "found"], buckets, found=signatures(F.col("text")))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = (paired.withColumn("n", F.length("text"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n") - quarter), F.substring("next_text", F.lit(1), quarter)))
              .select("doc_id", F.col("n").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "found",
                      signatures(F.col("edited")).alias("edited_found"), "next_found"))
    rows = stored(edited.select("doc_id", "n_chars", "edited_sha256", "found", "edited_found", _key(F.col("found")).alias("key"),
                                likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
                                likeness(F.col("found"), F.col("next_found")).alias("near_next")), "edited-fingerprints")
    classes = _classes(rows)
    groups = similar_groups(classes.select("class_id", "found"), threshold)
    named = stored(classes.select("key", "class_id").join(groups, "class_id", "left")
                   .select("key", F.coalesce("group_id", "class_id").alias("group_id")), "similar-fingerprints")
    return rows.join(named, "key").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("edited_found")).alias("edited_fingerprint"), "near_edited", "near_next", "group_id")
