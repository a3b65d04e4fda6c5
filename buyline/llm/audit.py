"""How document filters interact: what each removes, in every order they could run in.

Documents are first counted by the set of filters they fail.  Each such cell then folds
over all orders: in one pass along an order it is removed by the first filter it fails,
and the later ones it fails are redundant there.  So the orders cost work per cell, not
per document.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One letter for each filter, see ``failed_filters``.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: One cell along every order: a struct for each order and step, weighted with the cell's documents.
#: ``fails`` lists the letters of the filters that the cell's documents fail.
FOLD_SQL = """
flatten(transform(orders, o -> aggregate(
    sequence(1, length(o)),
    named_struct('alive', true, 'steps', cast(array() as array<struct<filter_order: string, step: int,
        kept: bigint, removed: bigint, redundant: bigint, unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)),
    (done, i) -> named_struct(
        'alive', done.alive and not contains(fails, substr(o, i, 1)),
        'steps', concat(done.steps, array(named_struct(
            'filter_order', o, 'step', i,
            'kept', if(done.alive and not contains(fails, substr(o, i, 1)), documents, 0L),
            'removed', if(done.alive and contains(fails, substr(o, i, 1)), documents, 0L),
            'redundant', if(not done.alive and contains(fails, substr(o, i, 1)), documents, 0L),
            'unique_fails', if(fails = substr(o, i, 1), documents, 0L),
            'good_lost', if(done.alive and contains(fails, substr(o, i, 1)), good, 0L),
            'toxic_lost', if(done.alive and contains(fails, substr(o, i, 1)), toxic, 0L))))),
    done -> done.steps)))
"""


def _failed_alone(text: Column) -> Column:
    """The letters of the filters A to D that a text fails, judged by itself."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    upper = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def marks(w: Column) -> Column:  # within a function of an array's element, the text is split once
        return F.concat(
            F.when(F.size(w) < 200, "A").otherwise(""),
            F.when(100 * F.size(F.array_distinct(w)).cast("long") < 50 * F.size(w).cast("long"), "B").otherwise(""),
        )

    return F.concat(
        F.transform(F.array(words), marks)[0],
        F.when(100 * upper.cast("long") > 2 * F.length(text).cast("long"), "C").otherwise(""),
        F.when(text.rlike(r"[#$%&*|]"), "D").otherwise(""),
    )


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, documents, good, toxic): documents by source and by the filters they fail.

    The filters, and what fails them: A under 200 words; B fewer than half of the words
    distinct; C over 2% of the characters in A-Z; D any of ``#$%&*|``; E the same text as a
    document of smaller doc_id anywhere in the table.

    ``docs`` has doc_id, text and source; ``labels`` doc_id, quality and toxic.  ``good`` and
    ``toxic`` count the documents labelled 1; one labelled more than once counts if any label
    is 1.  A null text or source is empty, a row without a doc_id is no copy of another.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _failed_alone(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    known = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    cell = ["digest", "part", "fails", "good", "toxic"]
    # Copies are reduced before they meet, so a text that fills the corpus stays small.
    of_doc = rows.join(marks, "doc_id", "left").select("doc_id", "digest", "part", "fails", *known).groupBy("doc_id", *cell).count()
    alike = of_doc.groupBy(*cell).agg(
        F.sum("count").alias("rows"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("nameless")
    )
    first = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("nameless") + F.coalesce(F.when(F.col("first.doc_id") == first, F.col("first.count")), F.lit(0))
    split = alike.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("fails"), F.col("originals").alias("documents")),
            F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("rows") - F.col("originals")).alias("documents")),
        )),
    )
    return split.where("documents > 0").groupBy("part", "fails").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
    )


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, for each part of the corpus.

    ``cells`` is the result of ``failed_filters``, or any table like it with one letter for
    each filter.  Per part, order and step: documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no
    other filter), and those of the removed that are labelled good or toxic.  ``shapley`` is
    what its filter removes, summed over all orders: over their number, its fair share.

    Steps that remove nothing are there too.  No cells give no rows.
    """
    orders = F.lit(["".join(p) for p in permutations(filters)])
    steps = cells.withColumn("orders", orders).select("part", F.explode(F.expr(FOLD_SQL)).alias("cell")).select("part", "cell.*")
    sums = steps.groupBy("part", "filter_order", "step").agg(*(F.sum(c).alias(c) for c in COUNTS))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return sums.withColumn("shapley", F.sum("removed").over(same_filter))
