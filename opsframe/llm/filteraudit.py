"""What each text filter removes in every order in which the filters can run.

A document's failed filters are the bits of a mask, and documents with one mask fare alike in every
order. So the texts are only counted by mask; then each mask's counts are folded through all orders
with higher-order functions, and the results of all masks are added up element by element. Work after
the count depends on the number of masks and orders and not on the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FILTERS = "ABCDE"
REPEATED = 1 << 4
WORD_SPLIT = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Bits of the filters that look at the text alone: under 100 words (1), under 80 percent of words
    distinct (2), over 10 percent capitals (4), and characters of markup or tables (8)."""
    words = F.array_remove(F.split(text, WORD_SPLIT), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failures = (F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words), 100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` and the number of documents: ``all``, ``good`` and ``toxic``."""
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = own.join(known, "doc_id", "left")
    weights = {"all": F.lit(1), "good": (F.coalesce("quality", F.lit(0)) == 1).cast("int"), "toxic": (F.coalesce("toxic", F.lit(0)) == 1).cast("int")}
    total = [F.sum(value).alias(name) for name, value in weights.items()]
    # Of equal texts, those with the smallest id are not repeated. Rows that share an id are counted
    # together first, so that one row of each text and part holds the documents of its smallest id.
    rows = marked.groupBy("doc_id", "part", "mask", "digest").agg(*total)
    names = list(weights)
    texts = rows.groupBy("digest", "part", "mask").agg(
        *[F.sum(name).alias(name) for name in names],
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", *names))).alias("first"),
        *[F.sum(F.when(F.col("doc_id").isNull(), F.col(name)).otherwise(0)).alias(f"lone_{name}") for name in names],
    )
    texts = texts.withColumn("smallest", F.min("first.doc_id").over(Window.partitionBy("digest")))
    is_first = F.coalesce(F.col("first.doc_id") == F.col("smallest"), F.lit(False))
    passed = {name: F.col(f"lone_{name}") + F.when(is_first, F.col(f"first.{name}")).otherwise(0) for name in names}
    split = texts.select("part", "mask", F.explode(F.array(
        F.struct(F.lit(0).alias("repeated"), *[passed[name].alias(name) for name in names]),
        F.struct(F.lit(REPEATED).alias("repeated"), *[(F.col(name) - passed[name]).alias(name) for name in names]),
    )).alias("own"))
    return split.groupBy("part", (F.col("mask") + F.col("own.repeated")).alias("mask")).agg(*[F.sum(f"own.{name}").alias(name) for name in names])


def _fold(orders: Column) -> Column:
    """What happens to a mask's documents at every step of every order, all orders in a row."""

    def step(state: Column, bit: Column) -> Column:
        fails = F.col("mask").bitwiseAND(bit) != 0
        count = lambda condition, column="all": F.when(condition, F.col(column)).otherwise(F.lit(0)).cast("long")
        gone = fails & state["alive"]
        # Each failed filter is the first to meet the document in the same share of all orders.
        share = F.col("all") * F.size(orders) / F.bit_count("mask")
        values = (
            count(state["alive"] & ~fails), count(gone), count(fails & ~state["alive"]), count(F.col("mask") == bit),
            count(gone, "good"), count(gone, "toxic"), F.when(fails, share).otherwise(0).cast("long"),
        )
        row = F.struct(*[value.alias(name) for name, value in zip(COUNTS, values)])
        return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(row)).alias("steps"))

    nothing = F.array().cast(f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>")
    start = F.struct(F.lit(True).alias("alive"), nothing.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part`` (a language), ``filter_order`` and ``step``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    Filters A to D are those of ``text_failures``; E removes a text that a smaller id holds too, in
    any part. Of a part's documents, ``kept`` are left after the step, ``removed`` fail its filter,
    ``redundant`` fail it but were removed before, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed documents with these labels. ``shapley`` adds up what
    the step's filter removes in all orders, at whichever step.

    A null text is empty and a null language is the part ``''``. Rows without an id repeat nothing
    and are repeated by nothing. Rows that share an id are separate documents; if its labels differ,
    the larger ones hold. No documents give no rows.
    """
    names = ["".join(order) for order in permutations(FILTERS)]
    orders = F.lit([[1 << FILTERS.index(name) for name in order] for order in names])
    cells = count_masks(docs, labels).select("part", _fold(orders).alias("steps"))
    # A part has at most one cell for each of the 32 masks.
    add = lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS])
    gathered = cells.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    merged = F.aggregate(F.slice("cells", 2, len(names)), F.col("cells")[0], lambda total, cell: F.zip_with(total, cell, add))
    steps = gathered.select("part", F.posexplode(merged).alias("place", "own"))
    order = F.lit(names)[F.floor(F.col("place") / len(FILTERS)).cast("int")]
    return steps.select("part", order.alias("filter_order"), (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), "own.*")
