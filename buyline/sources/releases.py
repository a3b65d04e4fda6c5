"""Output folders whose contents change all at once.

Every write goes to new files.  A small commit record, written last, names the files that
make up each output of the folder.  Readers follow the latest record, so a job that fails
half-way leaves the former outputs as they were, and one that succeeds replaces all of its
outputs together.  Files that no record names any longer stay until you clear them.

A folder should have one writer at a time: of two that overlap, the later commit counts.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows in one CSV file at most.
CSV_FILE_ROWS = 1_000_000

_COMMIT = (
    "number long, id string, outputs array<struct<name string, location string, bucket_column string, buckets int>>"
)


@dataclass(frozen=True)
class Output:
    """Where one output of a folder lies, and the column that deals its rows to buckets."""

    name: str
    location: str
    bucket_column: str | None = None
    buckets: int = 0


def _latest(spark: SparkSession, folder: str) -> tuple[int, dict[str, Output]]:
    """The number of the folder's latest commit and its outputs by name; 0 and none without one."""
    try:
        commits = spark.read.schema(_COMMIT).json(f"{folder}/_commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    last = commits.orderBy(F.desc("number"), F.desc("id")).first()
    return (last.number, {o.name: Output(*o) for o in last.outputs}) if last else (0, {})


def current_outputs(spark: SparkSession, folder: str) -> dict[str, Output]:
    """The outputs that the folder's latest commit names; none for a folder of plain files."""
    return _latest(spark, folder)[1]


def output_path(spark: SparkSession, folder: str, name: str) -> str:
    """The folder or file that holds an output now: the committed one, else the plain path."""
    found = current_outputs(spark, folder).get(name)
    return f"{folder}/{found.location if found else name}"


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet output as last committed, or the plain Parquet of that name.

    A table stored in buckets is read as such, so joins and aggregates on its bucket column
    need no shuffle.
    """
    found = current_outputs(spark, folder).get(name)
    path = f"{folder}/{found.location if found else name}"
    stored = spark.read.parquet(path)
    if not found or not found.buckets:
        return stored
    # Only the catalog knows of buckets; the table there points to the files and owns none.
    table = f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    key = f"`{found.bucket_column}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {found.buckets} BUCKETS LOCATION :path",
        args={"path": path},
    )
    return spark.table(table)


def read_parts(spark: SparkSession, folder: str, name: str, schema: StructType, values: Iterable[str] | None = None) -> DataFrame:
    """The rows of all parts of an output, or of those with the given values."""
    prefix = f"{name}/"
    parts = {n.removeprefix(prefix): o for n, o in current_outputs(spark, folder).items() if n.startswith(prefix)}
    wanted = parts if values is None else [v for v in values if v in parts]
    paths = [f"{folder}/{parts[v].location}" for v in wanted]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class Release:
    """New versions of outputs of one folder, which readers see together or not at all.

    Use it as a context: leaving it commits, an error in it leaves the folder as it was.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.id = spark, folder.rstrip("/"), uuid.uuid4().hex
        self.staged: dict[str, Output] = {}
        self.dropped: set[str] = set()

    def __enter__(self) -> Release:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            self.commit()

    def write(self, df: DataFrame, name: str, fmt: str = "parquet", bucket_column: str | None = None, buckets: int = 0) -> int:
        """Write ``df`` as the next version of ``name``, as Parquet or headed CSV; the rows written.

        Rows are counted while they are written.  CSV keeps leading and trailing spaces and
        quotes text that needs it; nulls are empty fields.  With ``buckets``, rows go to that
        many Parquet files by the hash of ``bucket_column``.
        """
        location = f"{name}/{self.id}"
        count = Observation()
        rows = df.repartition(buckets, bucket_column) if buckets else df
        writer = rows.observe(count, F.count(F.lit(1)).alias("rows")).write
        if fmt == "csv":
            writer = writer.option("header", True).option("maxRecordsPerFile", CSV_FILE_ROWS).option("escape", '"')
            writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            writer.option("dateFormat", "yyyy-MM-dd").csv(f"{self.folder}/{location}")
        elif fmt != "parquet":
            raise ValueError(f"unknown format {fmt!r}; use parquet or csv")
        elif buckets:
            table = f"staged_{uuid.uuid4().hex}"
            writer = writer.bucketBy(buckets, bucket_column).sortBy(bucket_column)
            writer.option("path", f"{self.folder}/{location}").format("parquet").saveAsTable(table)
            self.spark.sql(f"DROP TABLE {table}")  # its entry in the catalog; the files stay
        else:
            writer.parquet(f"{self.folder}/{location}")
        self.staged[name] = Output(name, location, bucket_column if buckets else None, buckets)
        return int(count.get["rows"])

    def write_parts(self, df: DataFrame, name: str, column: str) -> None:
        """Write the rows of each value of ``column`` as an output of its own, ``name/value``.

        Outputs of other values stay as they are, files included.  Large parts are split
        over several tasks and files.
        """
        location = f"{self.folder}/{name}/{self.id}"
        df.hint("rebalance", column).write.partitionBy(column).parquet(location)
        try:
            values = [r[0] for r in self.spark.read.option("basePath", location).parquet(location).select(F.col(column).cast("string")).distinct().collect()]
        except AnalysisException as error:  # no rows, no files
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            values = []
        for value in values:
            self.staged[f"{name}/{value}"] = Output(f"{name}/{value}", f"{name}/{self.id}/{column}={value}")

    def read(self, name: str) -> DataFrame:
        """An output written in this release, before others can see it."""
        return self.spark.read.parquet(f"{self.folder}/{self.staged[name].location}")

    def read_staged(self, name: str, schema: StructType) -> DataFrame:
        """The parts of ``name`` written in this release, before others can see them."""
        paths = [f"{self.folder}/{o.location}" for n, o in self.staged.items() if n.startswith(f"{name}/")]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def drop(self, names: Iterable[str]) -> None:
        """Leave outputs out from this release on; their files stay."""
        self.dropped.update(names)

    def commit(self) -> None:
        """Let readers see what was written; all other outputs stay as they are."""
        number, outputs = _latest(self.spark, self.folder)
        outputs = {n: o for n, o in outputs.items() if n not in self.dropped} | self.staged
        row = (number + 1, self.id, [astuple(o) for o in outputs.values()])
        record = self.spark.createDataFrame([row], _COMMIT).coalesce(1)
        record.write.json(f"{self.folder}/_commits/{number + 1:08d}-{self.id}")
