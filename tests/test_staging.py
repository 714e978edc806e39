"""Staged CSV jobs against the plain-Python rules, on the given lines and on made-up landing folders."""

import random
import pytest
from pyspark.sql import functions as F

from salesframe.operators import staging as ops
from salesframe.plans import staging as plans
from tests import staging_rules as ref
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

# Made-up landing folders with awkward headers and values.
ODD_FILES = {
    "landing/000001/orders.csv": [
        'Row ID,Order  ID,Order Date,Ship Date,Ship Mode,Customer ID,Segment,Country/Region,City,State,'
        'Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit,'
        'Sales,2024 Q1 Target,,Größe Region',
        '1,US-2023-1,2023-04-17,2023-04-20,First Class,CU-1,Consumer,United States,Köln, Ohio,01234,West,'
        'P1,Furniture,Chairs,"Desk, 24"" wide",12.50,2,0.2,-1.5,12.50,,,x',
        '2,US-2023-1,2023-04-17,,Same Day,CU-1,Consumer,United States, Spaced ,Ohio,,West ,P2,Technology,'
        'Phones,"""Quoted"" phone",1e2,+3,0,4,,1,,',
        '2,US-2023-1,2023-04-17,,Same Day,CU-1,Consumer,United States, Spaced ,Ohio,,West ,P2,Technology,'
        'Phones,"""Quoted"" phone",1e2,+3,0,4,,1,,',
    ],
    "landing/000001/returns.csv": ["Returned,Order ID", "Yes,US-2023-1", "no,US-2023-2", ",US-2023-3"],
    "landing/000001/notes.txt": ["free text, not a table"],
    "landing/000002/orders.csv": [
        "Row ID,Order ID,Order Date,Sales,Quantity",
        "5,US-1,2023-02-30,$12.50,1",
        "6,US-2,TBD,3.0,1",
        "7,US-3,2023-03-01,4.0,2",
    ],
    "landing/000002/returns.csv": ["Returned,Order ID", "maybe,US-1", "Y,US-2"],
    "landing/000002/targets.csv": ["2024 Q1 Target,Region"],
    "landing/000003/Orders_backup.CSV": ["Row ID", "1"],
}


def odd_rows():
    return [(f, i, line) for f, lines in ODD_FILES.items() for i, line in enumerate(lines, start=1)]


@pytest.fixture(scope="module")
def odd_lines(spark):
    return spark.createDataFrame(odd_rows(), "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module", params=["made_up", "odd", "sf0.01"])
def staged(request, spark):
    if request.param == "made_up":
        rows = odd_rows()
        return spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), rows
    df = spark.read.parquet(f"{data_dir(request.param)}/staged_csv_lines.parquet")
    return df, [tuple(r) for r in df.collect()]


def test_split_fields_matches_rules(spark):
    lines = ['a,"b,c",d', '"a""b",,', ',x', '"",""', "x", '"Desk, 24"" wide",1']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(ops.split_csv_fields("line")).collect()]
    assert got == [ref.split_fields(x) for x in lines]


def test_quotes_anywhere_protect_commas(spark):
    rng = random.Random(3)
    lines = ['x,a "b,c" d,y', '"open, to the end', '""",",', 'a"",b', '"' + '""x,' * 9000 + '"']
    lines += ["".join(rng.choices('",a ', weights=[3, 3, 2, 1], k=rng.randrange(14))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", ops.split_csv_fields("line"))
    assert {n: fields for n, fields in df.collect() if lines[n]} == {n: ref.split_fields(x) for n, x in enumerate(lines) if x}


def test_header_names(staged):
    df, rows = staged
    raw = {r[2] for r in ref.columns(rows)} | {
        n for f, ls in ref.files(rows).items() if 1 in ls for n in ref.split_fields(ls[1])}
    assert_same_rows(ops.normalized_names(df).collect(), [(r, ref.normalize(r)) for r in raw])
    assert_same_rows(ops.file_columns(df).collect(), ref.columns(rows))


def test_inferred_types(staged):
    df, rows = staged
    assert_same_rows(ops.infer_schema(df).collect(), ref.inferred(rows))


def test_bad_rows_and_typed_scan_partition_the_files(staged):
    df, rows = staged
    typed, bad = ops.typed_scan(df, "orders.csv", ops.ORDER_SCHEMA)
    expected_bad = ref.bad_order_lines(rows)
    assert_same_rows(bad.collect(), expected_bad)
    bad_files = {r[0] for r in expected_bad}
    order_files = {f for f in ref.files(rows) if ref.base(f) == "orders.csv"}
    loaded = {r.file_name for r in typed.select("file_name").distinct().collect()}
    data_lines = {f for f, ls in ref.files(rows).items() if f in order_files and len(ls) > 1}
    assert loaded == data_lines - bad_files


def test_made_up_names_and_values(odd_lines):
    names = dict((r.raw_name, r.column_name) for r in ops.normalized_names(odd_lines).collect())
    assert names["Größe Region"] == "gr_e_region"
    assert names["Order  ID"] == "order_id"
    assert names["2024 Q1 Target"] == "n_2024_q1_target"
    assert names[""] == "unnamed_field"
    cols = [r.column_name for r in ops.file_columns(odd_lines).where("file_name = 'landing/000001/orders.csv'")
            .orderBy("position").collect()]
    assert cols[16] == "sales" and cols[20] == "sales_1" and cols[1] == "order_id"
    typed, bad = ops.typed_scan(odd_lines, "orders.csv", ops.ORDER_SCHEMA)
    rows = typed.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4]
    assert rows[0].product_name == 'Desk, 24" wide' and rows[0].postal_code == "01234"
    assert rows[0].city == "Köln" and rows[0].state == " Ohio"
    assert rows[1].city == " Spaced " and rows[1].region == "West " and rows[1].quantity == 3
    assert rows[1].sales == 100.0 and rows[1].ship_date is None and rows[1].postal_code is None
    assert_same_rows(bad.collect(), [
        ("landing/000002/orders.csv", 2, "order_date", "2023-02-30"),
        ("landing/000002/orders.csv", 3, "order_date", "TBD"),
    ])


def test_returns_scan_skips_files_with_unknown_flags(odd_lines):
    typed, _ = ops.typed_scan(odd_lines, "returns.csv", ops.RETURN_SCHEMA)
    assert_same_rows(typed.select("file_name", "line_no", "returned", "order_id").collect(), [
        ("landing/000001/returns.csv", 2, True, "US-2023-1"),
        ("landing/000001/returns.csv", 3, False, "US-2023-2"),
        ("landing/000001/returns.csv", 4, None, "US-2023-3"),
    ])


def test_discover_raises_for_folder_without_csv(spark, odd_lines, workdir):
    found = ops.discover_tables(odd_lines).collect()
    assert all(r.file_name.endswith(".csv") and r.folder + r.table_name + ".csv" == r.file_name for r in found)
    assert {r.folder for r in ops.folders_without_csv(odd_lines).collect()} == {"landing/000003/"}
    with pytest.raises(plans.MissingCsvError):
        plans.check_folders(odd_lines)


def test_override_validation_and_schema(spark, odd_lines):
    overrides = spark.createDataFrame([
        ("orders", "order_date", "DATE"), ("orders", "legacy_store_code", "INTEGER"),
        ("returns", "returned", "BOOLEAN"), ("orders", "sales", "NUMERIC"),
    ], "table_name string, column_name string, type_name string")
    status = {(r.column_name): r.status for r in ops.validate_overrides(overrides, odd_lines).collect()}
    assert status == {"order_date": "ok", "legacy_store_code": "unknown_column", "returned": "ok",
                      "sales": "unknown_type"}
    schema = ops.schema_with_overrides(odd_lines, overrides).where(
        "file_name = 'landing/000001/returns.csv'").orderBy("position").collect()
    assert [(r.column_name, r.final_type, r.overridden) for r in schema] == [
        ("returned", "BOOLEAN", True), ("order_id", "STRING", False)]


def test_batch_load_reports_and_rerun_replaces(spark, odd_lines, workdir):
    overrides = spark.createDataFrame([
        ("orders", "order_date", "DATE"), ("orders", "ship_date", "DATE"), ("orders", "sales", "FLOAT64"),
        ("orders", "quantity", "INTEGER"), ("returns", "returned", "BOOLEAN"), ("orders", "postal_code", "STRING"),
    ], "table_name string, column_name string, type_name string")
    first = plans.load_staged_tables(spark, odd_lines, overrides, workdir).collect()
    second = plans.load_staged_tables(spark, odd_lines, overrides, workdir).collect()
    assert_same_rows(first, second)
    assert_same_rows(first, [
        ("landing/000001/", "orders", "loaded", 3), ("landing/000001/", "returns", "loaded", 3),
        ("landing/000002/", "orders", "failed", None), ("landing/000002/", "returns", "failed", None),
        ("landing/000002/", "targets", "loaded", 0),
    ])
    stored = spark.read.parquet(f"{workdir}/orders")
    assert stored.count() == 3
    assert dict(stored.dtypes)["order_date"] == "date" and dict(stored.dtypes)["postal_code"] == "string"
    assert spark.read.parquet(f"{workdir}/returns").where(F.col("returned")).count() == 1


def test_overrides_json(spark, workdir):
    from salesframe.sources.overrides import read_overrides_json

    good = f"{workdir}/overrides.json"
    with open(good, "w") as fh:
        fh.write('{"orders": {"order_date": "DATE", "sales": "FLOAT64"}, "people": {}}')
    assert sorted(map(tuple, read_overrides_json(spark, good).collect())) == [
        ("orders", "order_date", "DATE"), ("orders", "sales", "FLOAT64")]
    broken = f"{workdir}/broken.json"
    with open(broken, "w") as fh:
        fh.write("{not json")
    assert read_overrides_json(spark, broken).count() == 0
    assert read_overrides_json(spark, f"{workdir}/missing.json").count() == 0


def _lines(spark, files):
    return spark.createDataFrame([(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)],
                                 "file_name string, line_no bigint, line string")


def test_batch_load_stores_one_type_per_column_and_clears_empty_deliveries(spark, workdir):
    overrides = spark.createDataFrame([], "table_name string, column_name string, type_name string")
    first = {"in/1/t.csv": ["Load Folder,n,m", "a,1,1", "b,2,2"], "in/2/t.csv": ["n,m,extra", "x,2.5,e"]}
    plans.load_staged_tables(spark, _lines(spark, first), overrides, workdir)
    stored = plans.loaded_table(spark, workdir, "t")
    assert {(r.load_folder, r.n, r.m, r.extra) for r in stored.collect()} == {("a", "1", 1.0, None), ("b", "2", 2.0, None), (None, "x", 2.5, "e")}
    again = {"in/1/t.csv": ["Load Folder,n,m"], "in/2/t.csv": first["in/2/t.csv"]}
    report = plans.load_staged_tables(spark, _lines(spark, again), overrides, workdir).collect()
    assert {(r.folder, r.status, r.rows_loaded) for r in report} == {("in/1/", "loaded", 0), ("in/2/", "loaded", 1)}
    assert [r.n for r in plans.loaded_table(spark, workdir, "t").collect()] == ["x"]


def test_redelivery_with_a_wider_type_leaves_a_readable_table(spark, workdir):
    overrides = spark.createDataFrame([("u", "n", "INTEGER")], "table_name string, column_name string, type_name string")
    first = {"in/1/t.csv": ["n,d", "1,2024-01-05", "2,"], "in/2/t.csv": ["n,d", "3,2024-01-06"], "in/1/u.csv": ["n", "1"], "in/2/u.csv": ["n", "2"]}
    plans.load_staged_tables(spark, _lines(spark, first), overrides, workdir)
    wider = {"in/2/t.csv": ["d,n,more", "soon,2.5,x"], "in/1/u.csv": ["n", "bad"], "in/2/u.csv": ["n,o", "7,8"]}
    for _ in range(2):  # a rerun changes nothing
        report = plans.load_staged_tables(spark, _lines(spark, wider), overrides, workdir).collect()
        assert {(r.folder, r.table_name, r.status) for r in report} == {
            ("in/2/", "t", "loaded"), ("in/1/", "u", "failed"), ("in/2/", "u", "loaded")}
        t, u = (plans.loaded_table(spark, workdir, name) for name in "tu")
        assert {(r["_folder"], r.n, r.d, r.more) for r in t.collect()} == {
            ("in/1/", 1.0, "2024-01-05", None), ("in/1/", 2.0, None, None), ("in/2/", 2.5, "soon", "x")}
        assert {(r["_folder"], r.n, r.o) for r in u.collect()} == {("in/1/", 1, None), ("in/2/", 7, 8)}
