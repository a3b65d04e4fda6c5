"""Records of CSV files whose quoted fields span lines, read by many tasks per file.

A line break ends a record only outside quotes, and whether it is outside shows in the
number of quotes before it.  Each part of a file counts those of its own lines; a running
sum over the parts tells each whether it begins inside a quoted field.  So files can be cut
anywhere, and only the lines of records that span several are brought together.

Most exports have no record that spans lines.  A look at the quotes of each line shows
that, and then every line is read where it lies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_records(spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]) -> DataFrame:
    """Every record of the files under ``path``, without the header lines, its fields as text.

    ``schema`` names the fields, ``options`` are those of Spark's CSV parser.

    Each file begins with its header.  Quotes inside fields must be doubled and such fields
    quoted, as CSV writers do.  Line breaks inside quotes stay as they are; empty lines
    outside them are left out.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    text = spark.read.option("lineSep", "\n").text(path)
    # Spark's reader of single lines would also break them at "\r" and leave out those of blanks.
    special = (quotes % 2 == 1) | F.contains("value", F.lit("\r")) | F.rlike("value", F.lit(r"^[\x00-\x20]*$"))
    if text.where(special).isEmpty():
        return spark.read.schema(schema).option("header", True).options(**{**options, "multiLine": "false"}).csv(path)
    lines = text.select(
        "value",
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),
        quotes.alias("quotes"),
    )
    in_part = Window.partitionBy("file", "part").orderBy("line")
    before = F.sum("quotes").over(in_part.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.withColumns({"odd": F.coalesce(before, F.lit(0)) % 2, "number": F.row_number().over(in_part)})

    # A line begins a record if the quotes before it, those of earlier parts included, are even.
    def last_line(odd: int) -> Column:
        return F.max(F.when(F.col("odd") == odd, F.col("line")))

    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        lines.groupBy("file", "part")
        .agg((F.sum("quotes") % 2).alias("quotes"), last_line(0).alias("last_even"), last_line(1).alias("last_odd"))
        .withColumn("shift", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
        .withColumn("last_start", F.when(F.col("shift") == 0, F.col("last_even")).otherwise(F.col("last_odd")))
        .select("file", "part", "shift", F.last("last_start", ignorenulls=True).over(earlier).alias("open_start"))
    )
    lines = lines.join(parts, ["file", "part"]).withColumn("begins", F.col("odd") == F.col("shift"))
    start = F.last(F.when(F.col("begins"), F.col("line")), ignorenulls=True).over(in_part)
    lines = lines.select(
        "value", "begins", (F.col("begins") == (F.col("quotes") % 2 == 0)).alias("ends"), "part", "line",
        F.coalesce(start, "open_start").alias("start"), ((F.col("part") == 0) & (F.col("number") == 1)).alias("header"),
    )
    single = lines.where("begins and ends and not header").select(F.col("value").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "header", "value")))
    spanning = lines.where("not (begins and ends)").groupBy("start").agg(pieces.alias("pieces")).where("not pieces[0].header")
    joined = spanning.select(F.array_join("pieces.value", "\n").alias("record"))
    # Files with Windows line ends keep the first half of each.
    records = single.union(joined).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
    fields = ", ".join(f"`{f.name}` string" for f in schema)
    return records.select(F.from_csv("record", fields, dict(options)).alias("row")).select("row.*")
