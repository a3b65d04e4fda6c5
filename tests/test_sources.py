"""Readers, type coercion and writers: exact round trips."""

import csv
import glob
import os
import random
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import types as T

from buyline.plans import jobs
from buyline.plans.tables import Tables
from buyline.sources import conform_types, load_dataset, output_path, save_dataset, scan_csv, scan_parquet, table_path
from buyline.sources.schemas import PURCHASE_ORDERS, SCHEMAS, TABLE_NAMES
from buyline.sources.workspace import checkpoint_root


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_and_csv_round_trips(spark, odd_dir):
    tables = Tables(spark, odd_dir).all()
    for fmt in ("parquet", "csv"):
        out = tempfile.mkdtemp(prefix="buyline-save-")
        manifest = {r.table_name: r.rows_written for r in save_dataset(spark, tables, out, fmt).collect()}
        save_dataset(spark, tables, out, fmt)  # writing again replaces the output
        for name in TABLE_NAMES:
            path = output_path(spark, out, f"{name}.{fmt}")
            back = scan_csv(spark, path, SCHEMAS[name]) if fmt == "csv" else spark.read.parquet(path)
            assert manifest[name] == tables[name].count()
            assert _same_multiset(back.select(*tables[name].columns), tables[name]), (fmt, name)


def test_csv_keeps_spaces_unicode_and_nulls_bad_values(spark):
    path = tempfile.mkdtemp(prefix="buyline-csv-")
    # Made-up export rows for the test: padded and non-ASCII text, a bad number and date.
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write("po_id,po_line,vendor_id,product_id,order_date,requested_delivery_date,quantity,unit_price,"
                "total_amount,status,category,abc_class,is_emergency\n")
        f.write('"  PO-1 ",1,V1,P1,2024-01-02,,12 units,1.5,abc,Open,"Ünïcode, kg",A,true\n')
        f.write("PO-2,2,V2,P2,n/a,2024-02-01,,,3.0,,,B,\n")
    rows = {r.po_id: r for r in scan_csv(spark, path, PURCHASE_ORDERS).collect()}
    r1, r2 = rows["  PO-1 "], rows["PO-2"]
    assert r1.quantity is None and r1.total_amount is None and r1.unit_price == 1.5
    assert r1.category == "Ünïcode, kg" and r1.requested_delivery_date is None and r1.is_emergency is True
    assert r2.order_date is None and r2.status is None and str(r2.requested_delivery_date) == "2024-02-01"


@pytest.fixture
def small_parts(spark):
    """Files are cut into parts of a few bytes, so that edges fall everywhere."""
    names = {"spark.sql.files.maxPartitionBytes": "37b", "spark.sql.files.openCostInBytes": "1b"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_split_files_give_every_field_as_written(spark, small_parts, tmp_path, newline):
    """Made-up fields with quotes, commas and line breaks, cut at every few bytes."""
    rng = random.Random(4)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    pieces, rows = ["x", " ", '"', '""', ",", "\n", "\n\n", "\r\n", "é", "long text", ""], []
    for name in ("one", "two", "empty"):
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator=newline)
            out.writerow(["a", "b\nb" if name == "two" else "b", "c"])
            own = [(f"{name}{i}", "".join(rng.choices(pieces, k=rng.randrange(12))), rng.choice(["z", "", "\n" * 50])) for i in range(0 if name == "empty" else 60)]
            out.writerows(own)
            rows += own
    cut = scan_csv(spark, str(tmp_path), schema)
    assert sorted(map(repr, map(tuple, cut.collect()))) == sorted(repr(tuple(v or None for v in r)) for r in rows)
    if newline == "\n":  # with Windows line ends, one task changes breaks inside fields
        whole = scan_csv(spark, str(tmp_path), schema, split=False)
        assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect())) and whole.rdd.getNumPartitions() <= 3
    assert spark.read.text(str(tmp_path / "one.csv")).rdd.getNumPartitions() > 20


def test_split_files_are_shuffled_only_if_a_record_spans_lines(spark, small_parts, tmp_path):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    plain, spanning = tmp_path / "plain", tmp_path / "spanning"
    for folder, rows in ((plain, ['1,"x, ""y"""', "2,", "3", ' 4 ,"é"'] * 9), (spanning, ["1,x"] * 9 + ['2,"y\nz"'])):
        folder.mkdir()
        for name in "pq":
            (folder / f"{name}.csv").write_text("\n".join(["a,b", *rows]), encoding="utf-8")
    read = scan_csv(spark, str(plain), schema)
    assert sorted(map(tuple, read.collect()), key=str) == sorted([("1", 'x, "y"'), ("2", None), ("3", None), (" 4 ", "é")] * 18, key=str)
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString() and read.rdd.getNumPartitions() > 4
    assert sorted(map(tuple, scan_csv(spark, str(spanning), schema).collect())) == [("1", "x")] * 18 + [("2", "y\nz")] * 2


def test_split_files_keep_blank_fields_and_carriage_returns(spark, small_parts, tmp_path):
    """Made-up lines that a reader of single lines would drop or break."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    for name, line, row in (("blanks", "  ", ("  ", None)), ("tab", "\t", ("\t", None)), ("return", '2,"y\rz"', ("2", "y\rz")), ("empty", "", None)):
        (tmp_path / f"{name}.csv").write_text(f"a,b\n1,x\n{line}\n3,a long enough text to be cut\n", newline="")
        got = [tuple(r) for r in scan_csv(spark, str(tmp_path / f"{name}.csv"), schema).collect()]
        assert sorted(got) == sorted([("1", "x"), ("3", "a long enough text to be cut")] + ([row] if row else [])), name


def test_conform_types_turns_bad_text_into_nulls(spark):
    text = spark.createDataFrame(
        [("P1", "5", "2024-01-01", "12 units", "NaN", " Open "), ("P2", "x", "n/a", "7", "2.5", None)],
        "po_id string, po_line string, order_date string, quantity string, unit_price string, status string",
    )
    rows = {r.po_id: r for r in conform_types(text, PURCHASE_ORDERS).collect()}
    assert rows["P1"].po_line == 5 and rows["P1"].quantity is None and rows["P1"].unit_price is None
    assert rows["P1"].status == " Open "
    assert rows["P2"].po_line is None and rows["P2"].order_date is None and rows["P2"].quantity == 7


def test_load_dataset_reports_missing_tables(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="buyline-load-")
    spark.read.parquet(table_path(small_dir, "products")).write.parquet(table_path(folder, "products"))
    tables, manifest = load_dataset(spark, folder)
    got = {r.table_name: r for r in manifest.collect()}
    assert set(got) == set(TABLE_NAMES) and list(tables) == ["products"]
    assert got["products"].loaded and got["products"].row_count == 100 and got["products"].column_count == 8
    assert not got["deliveries"].loaded and got["deliveries"].row_count is None
    assert spark.table("products").count() == 100


def test_damaged_table_is_reported(spark, small_dir):
    """One part file is cut short on purpose."""
    folder = tempfile.mkdtemp(prefix="buyline-damaged-")
    for name in TABLE_NAMES:
        spark.read.parquet(table_path(small_dir, name)).repartition(2).write.parquet(table_path(folder, name))
    part = sorted(glob.glob(f"{table_path(folder, 'deliveries')}/part-*"))[0]
    with open(part, "r+b") as f:
        f.truncate(100)
    for crc in glob.glob(f"{table_path(folder, 'deliveries')}/.part-*.crc"):
        os.remove(crc)
    tables, manifest = load_dataset(spark, folder)
    assert {r.table_name for r in manifest.collect() if not r.loaded} == {"deliveries"} and "deliveries" not in tables
    run = jobs.etl_run(spark, folder, tempfile.mkdtemp(prefix="buyline-etl-")).collect()
    assert {r.status for r in run} == {"failed"}
    assert {r.table_name for r in run if r.rows_in is None} == {"deliveries"}


def test_scratch_folder_must_be_shared_on_a_cluster():
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert "buyline-" in checkpoint_root(session("local[2]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077"))


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_parquet_reads_only_named_columns(spark, small_dir):
    df = scan_parquet(spark, table_path(small_dir, "purchase_orders"), ["po_id", "total_amount"])
    plan = plan_text(df)
    assert df.columns == ["po_id", "total_amount"]
    assert "ReadSchema: struct<po_id:string,total_amount:double>" in plan


def test_date_filter_reaches_the_scan(spark, small_dir):
    from buyline.operators.enrich import po_filter

    po = Tables(spark, small_dir).purchase_orders
    plan = plan_text(po_filter(po, start_date="2024-01-01", end_date="2024-06-30", categories=["Solvents", "Fasteners"]))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan and "In(category, [Fasteners,Solvents])" in plan


def test_declared_schema_applies_on_read(spark, small_dir):
    for name in TABLE_NAMES:
        df = Tables(spark, small_dir)._read(name)
        declared = {f.name: f.dataType for f in SCHEMAS[name]}
        assert all(df.schema[c].dataType == t for c, t in declared.items() if c in df.columns)
