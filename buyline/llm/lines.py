"""Remove multi-line passages that repeat across a corpus.

Texts are cut into chunks of lines where a rolling hash over the hashes of two neighbouring
lines says so.  The cuts depend on the lines alone, so a passage is cut alike wherever it
stands.  A chunk ends with the line that the next one begins with: every two neighbouring
lines lie together in just one chunk.  A chunk is known by the SHA-256 of each of its pairs of
lines, so no text is shuffled to compare it, and all but the first of equal chunks go whole.

What is left are different chunks, which may still share a passage's edges, or one too short
to hold a whole chunk.  There every pair of lines is looked up for itself, which widens each
match line by line to where the passage ends.  Blank lines make no pair of their own: they
belong to the pair of the lines around them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyline.llm.storage import stored

#: A break before a line with text; so each line comes with the blank lines after it.
_BREAK = r"\n(?=[^\S\n]*+\S)"
_STARTS_WITH_TEXT = r"^[^\S\n]*+\S"
_PLACES_PER_DOC = 1 << 31
#: More lines than a text has, small enough to be added to a position.
_MANY = 1 << 30
#: One in so many pairs of lines starts a chunk.
_PAIRS_PER_CHUNK = 4


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once and not for each use."""
    return F.transform(F.array(value), use)[0]


def _neighbours(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item and the next."""
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(2), n), join)


def _first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def _line_pairs(lines: Column) -> Column:
    """Each line, the blank lines after it and the next line, as one string."""
    return _neighbours(lines, lambda a, b: F.concat(a, F.lit("\n"), _first_line(b)))


def _keys(lines: Column) -> Column:
    """The SHA-256 of each pair of lines."""
    return F.transform(_line_pairs(lines), lambda pair: F.unhex(F.sha2(pair, 256)))


def _line_chunks(lines: Column) -> Column:
    """(number of its first pair, keys of all its pairs) of each chunk.

    No chunk starts at a pair that rolls to the same hash as the one before it.  So equal
    chunks never start at neighbouring lines, and no two of them share their only pair.
    """
    first = F.when(F.get(lines, F.lit(0)).rlike(_STARTS_WITH_TEXT), 0).otherwise(1)
    hashes = F.transform(lines, lambda line: F.xxhash64(_first_line(line)))
    rolled = _neighbours(hashes, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b))

    def starts(rolled: Column) -> Column:
        def start(hash_: Column, i: Column) -> Column:
            cut = (F.pmod(hash_, F.lit(_PAIRS_PER_CHUNK)) == 0) & (hash_ != F.get(rolled, i - 1))
            return F.when((i == first) | ((i > first) & cut), i)

        return F.array_compact(F.transform(rolled, start))

    def chunks(starts: Column, keys: Column) -> Column:
        ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(keys)))
        cut = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("number"), F.slice(keys, start + 1, end - start).alias("chunk")))
        return F.when(F.size(starts) > 0, cut)

    return _once(_once(rolled, starts), lambda starts: _once(_keys(lines), lambda keys: chunks(starts, keys)))


def _place(number: Column, key: Column) -> Column:
    """The pair's number, then 32 bits of its key's hash: these tell rows of one doc_id apart."""
    return F.shiftleft(number.cast("long"), 32).bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF)))


def _pairs_of(chunks: DataFrame, order: str) -> DataFrame:
    """(order, key) of all pairs of lines in chunks whose first pair has that ``order``."""
    pairs = chunks.select(F.col(order).alias("start"), F.posexplode("chunk").alias("i", "key"))
    return pairs.select((F.col("start") + F.col("i")).cast("decimal(38,0)").alias("order"), "key")


def repeated_places(docs: DataFrame) -> DataFrame:
    """(doc_id, place): pairs of lines that also stand in an earlier place.

    The first place is the one of smallest doc_id, then of smallest number.  A pair that
    shares a line with its own first place, as in a line said three times, is no repeat.
    """
    cut = _once(F.split("text", _BREAK), _line_chunks)
    chunks = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.inline(cut))
    # One number that sorts by document, then pair: a fixed width lets Spark sum up in hash maps.
    order = (F.col("doc_id").cast("decimal(20,0)") * F.lit(_PLACES_PER_DOC) + F.col("number")).cast("decimal(38,0)")
    chunks = chunks.select(order.alias("order"), "chunk")
    different = stored(chunks.groupBy("chunk").agg(F.min("order").alias("first"), F.max("order").alias("last")), "line-chunks")
    repeated = different.where("last > first").select("chunk", "first")
    copies = _pairs_of(chunks.join(repeated, "chunk").where("order > first"), "order")

    pairs = _pairs_of(different, "first")
    groups = pairs.groupBy("key").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("last > first + 1")
    edges = pairs.join(groups.drop("last"), "key").where("order > first + 1")

    number = F.pmod("order", F.lit(_PLACES_PER_DOC).cast("decimal(38,0)"))
    doc_id = ((F.col("order") - number) / F.lit(_PLACES_PER_DOC)).cast(docs.schema["doc_id"].dataType)
    removed = copies.unionAll(edges.select("order", "key"))
    return removed.select(doc_id.alias("doc_id"), _place(number, F.col("key")).alias("place"))


def _without(lines: Column, hits: Column) -> Column:
    """The lines outside the pairs whose numbers are ``hits``, in order."""

    def between(hit: Column, following: Column) -> Column:
        blank = F.slice(F.split(F.get(lines, hit + 1), "\n"), 2, _MANY)
        kept = F.slice(lines, hit + 3, F.greatest(following - hit - 2, F.lit(0)))
        return F.when((hit >= 0) & (following > hit + 1), F.concat(blank, kept)).otherwise(kept)

    return F.flatten(F.zip_with(F.concat(F.array(F.lit(-2)), hits), F.concat(hits, F.array(F.size(lines))), between))


def remove_repeated_passages(docs: DataFrame, count_column: str | None = None) -> DataFrame:
    """``docs`` with every passage of two or more lines taken out of ``text`` but at its first place.

    All rows and other columns stay.  Lines keep their order and bytes; a text without repeats
    comes back as it was, null included, and one that only repeats others becomes empty.
    Repeats are judged on the texts as they came, so a line goes if any passage around it
    stands earlier.  Single lines are never removed for themselves, with blank lines around
    them or not.  Rows that share a doc_id count as one document, and a row without a doc_id
    is left alone.  ``count_column`` adds the number of passages removed.
    """
    gone = repeated_places(docs).groupBy("doc_id").agg(F.collect_set("place").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("of_doc"))

    def cleaned(lines: Column) -> Column:
        hits = F.transform(F.array_intersect(F.transform(_keys(lines), lambda key, i: _place(i, key)), "gone"), lambda p: F.shiftright(p, 32).cast("int"))
        passages = F.size(F.array_except(hits, F.transform(hits, lambda hit: hit + 1)))
        return F.struct(F.array_join(_without(lines, hits), "\n").alias("text"), passages.alias("passages"))

    result = F.when(F.col("gone").isNotNull(), _once(F.split("row.text", _BREAK), cleaned))
    joined = rows.join(gone.withColumnRenamed("doc_id", "of_doc"), "of_doc", "left").select("row", result.alias("result"))
    text = F.when(F.col("result").isNull(), F.col("row.text")).otherwise(F.col("result.text"))
    text = F.when(F.col("row.text").isNotNull(), text)
    out = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    if count_column:
        out.append(F.greatest(F.coalesce("result.passages", F.lit(0)), F.lit(0)).alias(count_column))
    return joined.select(*out)
