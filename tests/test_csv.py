"""Test CSV reading and writing. All files, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import math
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfledger.functions.csv_text import header_names, split_record, parse_value
from shelfledger.operators.csv_lines import accepted_records, rejected_lines
from shelfledger.plans.evolving_feeds import feed_columns_report, publish_feeds
from shelfledger.plans.loads import load_sales
from shelfledger.schemas import FEED_COLUMNS, MONEY_TYPE
from shelfledger.sources import csv_files, filesystem
from shelfledger.sources.csv_files import (
    find_layouts,
    load_tables,
    read_csv,
    read_validated,
)
from shelfledger.sources.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    day,
    write_landing_file,
    get_physical_plan,
    collect_sorted_rows,
)

RUN_DATE = day("2025-03-01")
STORE_COLUMNS = FEED_COLUMNS["store"]


def evaluate_expression(spark, expression, texts):
    df = create_small_df(spark, [(text,) for text in texts], {"text": "string"})
    return [row[0] for row in df.select(expression).collect()]


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('ab,"\\ é', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['"x",' * 20_000, "y" * 100_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(spark, split_record("text"), buffer.getvalue().splitlines())
        == records
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    malformed = ['"open,1', 'in"side,1', '"a"b,1', '1, "padded"', '"a""']
    assert evaluate_expression(spark, split_record("text"), malformed) == [None] * len(
        malformed
    )


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "101.0", "+1", " 1", "٣"],
        ),
        (
            "double",
            {"1": 1.0, "-0.25": -0.25},
            ["1e3", ".5", "1.", "NaN", "1,250", "1d"],
        ),
        (MONEY_TYPE, {"2.5": Decimal("2.50")}, ["1.234", "1" * 17, "$1"]),
        (
            "date",
            {"2024-02-29": day("2024-02-29")},
            ["2025-02-29", "2025-1-5", "01/15/2025"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "1", "true\n"]),
    ],
)
def test_parse_value_accepts_only_feed_formats(spark, sql_type, good, bad):
    values = evaluate_expression(spark, parse_value("text", sql_type), [*good, *bad])
    assert values == [*good.values(), *[None] * len(bad)]


def test_staged_tables_round_trip(spark, awkward, landing):
    feeds = awkward.feeds()
    staged = load_tables(spark, landing.stage(feeds, RUN_DATE))
    for name, df in feeds.items():
        string_columns = [
            column for column, sql_type in df.dtypes if sql_type == "string"
        ]
        expected_df = df.withColumns(
            {column: F.nullif(column, F.lit("")) for column in string_columns}
        )
        assert_same_rows(staged[name], expected_df)


def test_staged_part_files_are_compressed_and_capped_by_row_count(spark, landing):
    sales_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS trans_id", "date_add(DATE '2024-01-01', int(id div 1000)) AS trans_dt"
    )
    gzip_path = landing.stage({"sales": sales_df}, RUN_DATE)["sales"]
    parts = [
        gzip.decompress(part.read_bytes()).split()
        for part in Path(gzip_path).glob("part-*")
    ]
    assert {part[0] for part in parts} == {b"trans_id,trans_dt"}
    assert sorted(len(part) - 1 for part in parts) == [50_000, 125_000, 125_000]

    plain_path = landing.stage({"sales": sales_df}, day("2025-03-02"), compress=False)[
        "sales"
    ]
    assert (
        3 * filesystem.get_folder_size(spark, gzip_path)[1]
        < filesystem.get_folder_size(spark, plain_path)[1]
    )
    for path in (gzip_path, plain_path):
        assert_same_rows(read_csv(spark, path, FEED_COLUMNS["sales"]), sales_df)


def test_resolves_columns_by_name_and_infers_extra_column_types(spark, landing):
    text = "\N{BYTE ORDER MARK}POSTAL_CD,Floor.No,Store_Key,store_key\r\n02134,01,7,junk\r\n"
    df = read_csv(
        spark, write_landing_file(landing.root, "store.csv", text), STORE_COLUMNS
    )
    assert df.dtypes == [
        ("postal_cd", "string"),
        ("floor.no", "int"),
        ("store_key", "bigint"),
    ]
    assert collect_sorted_rows(df) == [("02134", 1, 7)]


def test_infers_schema(spark, landing):
    path = write_landing_file(
        landing.root, "any.csv", "KEY,DAY,AMT,FLG\n1,2024-01-02,2.5,true\n"
    )
    assert read_csv(spark, path).dtypes == [
        ("key", "int"),
        ("day", "date"),
        ("amt", "double"),
        ("flg", "boolean"),
    ]


def test_reads_compressed_files(spark, tmp_path):
    path = tmp_path / "store.csv.gz"
    path.write_bytes(gzip.compress(b"store_name,store_key\nMain,1\n"))
    assert collect_sorted_rows(read_csv(spark, str(path), STORE_COLUMNS)) == [
        ("Main", 1)
    ]


@pytest.mark.parametrize(
    ("line", "error"),
    [
        ("n/a,B", "Not a value"),
        ("2", "FAILED_READ_FILE"),
        ("2,B,C", "FAILED_READ_FILE"),
    ],
)
def test_typed_read_fails_on_bad_values_and_wrong_field_counts(
    spark, landing, line, error
):
    write_landing_file(landing.root, "store.csv/1.csv", "store_key,store_name\n1,A\n")
    write_landing_file(
        landing.root, "store.csv/2.csv", f"store_key,store_name\n{line}\n"
    )
    with pytest.raises(Exception, match=error):
        read_csv(spark, f"{landing.root}/data/store.csv", STORE_COLUMNS).select(
            "store_key"
        ).collect()


def test_header_names_are_lowercased_including_non_ascii(spark):
    headers = ['PROD_KEY,"A,b",', "GRÖSSE,Код", '"OPEN', "", None]
    expected = [["prod_key", "a,b", ""], ["grösse", "код"], None, [""], None]
    assert evaluate_expression(spark, header_names("text"), headers) == expected


def test_detects_multiline_field_in_any_file_split(spark, landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    body = "".join(f"{key},s{key}\n" for key in range(200))
    path = write_landing_file(
        landing.root, "s.csv", f'store_key,store_name\n{body}200,"two\nlines"\n'
    )
    expected = [*[(key, f"s{key}") for key in range(200)], (200, "two\nlines")]
    assert collect_sorted_rows(read_csv(spark, path, STORE_COLUMNS)) == expected


def test_each_part_file_is_read_with_its_own_header(spark, landing):
    parts = [
        "prod_key,store_key\n10,1\n",
        "STORE_KEY,PROD_KEY\n2,20\n",
        "store_key,,prod_key\n3,junk,30\n",
        "store_key,prod_key,store_key\n4,40,junk\n",
        'note,prod_key,store_key\n"two\nlines",50,5\n',
        "prod_key\n60\n",
        "",
    ]
    for i, text in enumerate(parts):
        write_landing_file(landing.root, f"sales.csv/{i}.csv", text)
    df = read_csv(spark, f"{landing.root}/data/sales.csv", FEED_COLUMNS["sales"])
    assert collect_sorted_rows(df, "prod_key", "store_key", "note") == [
        *[(10 * key, key, None) for key in range(1, 5)],
        (50, 5, "two\nlines"),
        (60, None, None),
    ]


@pytest.mark.parametrize("amount", ['"12,50"', "1.005", " 1.00"])
def test_money_is_never_coerced(spark, landing, amount):
    path = write_landing_file(
        landing.root, "sales.csv", f"sales_qty,sales_amt\n1,{amount}\n"
    )
    with pytest.raises(Exception, match="Not a value of sales_amt"):
        read_csv(spark, path, FEED_COLUMNS["sales"]).collect()


def test_quantities_accept_scientific_notation_and_nan(spark, landing):
    path = write_landing_file(landing.root, "sales.csv", "sales_qty\n1.0E10\nNaN\n")
    large_qty, nan_qty = [
        row[0] for row in read_csv(spark, path, FEED_COLUMNS["sales"]).collect()
    ]
    assert large_qty == 1e10 and math.isnan(nan_qty)


def test_part_files_are_read_only_on_executors_without_shuffle(
    spark, landing, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for key in range(2000):
        text = (
            f"store_key,store_name\n{key},A\n"
            if key % 2
            else f"store_name,store_key\nB,{key}\n"
        )
        write_landing_file(landing.root, f"store.csv/{key}.csv", text)
    plans = []
    monkeypatch.delattr(filesystem, "resolve")
    monkeypatch.setattr(
        csv_files,
        "materialize",
        lambda df, _: plans.append(get_physical_plan(df)) or df,
    )
    layouts = find_layouts(spark, [f"{landing.root}/data/store.csv"])
    accepted_df = accepted_records(read_validated(spark, layouts, STORE_COLUMNS))
    assert collect_sorted_rows(accepted_df, "store_key") == [
        (key,) for key in range(2000)
    ]
    assert len(layouts) == 2 and "Exchange" not in plans[0]


def test_publishes_typed_feeds_with_schema_evolution(landing, warehouse):
    write_landing_file(
        landing.root, "store_2025-03-01.csv", "store_key,area\n1,20\n2,\nx,big\n"
    )
    write_landing_file(
        landing.root, "store_2025-03-02.csv", "AREA,STORE_KEY,Open\n2.5,3,true\n"
    )
    write_landing_file(landing.root, "store_2025-03-03.csv", "store_key\nn/a\n")
    for _ in range(2):
        publish_feeds(landing, warehouse)
    report_df = feed_columns_report(warehouse).withColumn(
        "batch_date", F.day("batch_date")
    )
    assert collect_sorted_rows(report_df.drop("table_name")) == [
        (1, "area", "double", False, 2, 1, 20),
        (1, "open", "boolean", False, 2, 0, None),
        (1, "store_key", "bigint", True, 2, 2, 3),
        (2, "area", "double", False, 1, 1, 2.5),
        (2, "open", "boolean", False, 1, 1, None),
        (2, "store_key", "bigint", True, 1, 1, 3),
        (3, "area", "double", False, 0, 0, None),
        (3, "open", "boolean", False, 0, 0, None),
        (3, "store_key", "bigint", True, 0, 0, None),
    ]


def test_validated_read_applies_per_file_header_across_splits(
    spark, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    body = "".join(f"{key},s{key}\n" for key in range(200))
    write_landing_file(
        landing.root,
        "s.csv/a b.csv",
        f"\N{BYTE ORDER MARK}store_key,store_name\n{body}",
    )
    write_landing_file(
        landing.root,
        "s.csv/100%.csv",
        "ZONE,STORE_KEY\r\nnorth,200\r\nZONE,STORE_KEY\r\n",
    )
    layouts = find_layouts(spark, [f"{landing.root}/data/s.csv"])
    parsed_df = read_validated(spark, layouts, STORE_COLUMNS | {"zone": "string"})
    assert collect_sorted_rows(
        accepted_records(parsed_df), "store_key", "store_name", "zone"
    ) == [
        *[(key, f"s{key}", None) for key in range(200)],
        (200, None, "north"),
    ]
    assert collect_sorted_rows(rejected_lines(parsed_df), "line_text") == [
        ("ZONE,STORE_KEY",)
    ]


def test_snapshot_layouts_share_one_file_listing(spark, landing, monkeypatch):
    for key in range(3):
        write_landing_file(
            landing.root, f"s.csv/part-{key}.csv", f"store_key,extra_{key}\n{key},x\n"
        )
    layouts = find_layouts(spark, [f"{landing.root}/data/s.csv"])
    calls, read_text = [], csv_files._text
    monkeypatch.setattr(
        csv_files, "_text", lambda *args: calls.append(args) or read_text(*args)
    )
    accepted_df = accepted_records(read_validated(spark, layouts, STORE_COLUMNS))
    assert collect_sorted_rows(accepted_df, "store_key") == [(0,), (1,), (2,)]
    assert len(calls) == 1


def test_load_sales_loads_or_quarantines_every_line(landing, tmp_path):
    first_batch = 'TRANS_ID,SALES_QTY\n1,2\n1,2\n\n2,n/a\nx,y\n"3,1\n4\n \n'
    write_landing_file(landing.root, "sales_2025-02-01.csv", first_batch)
    write_landing_file(landing.root, "resent/sales_2025-02-01.csv", first_batch)
    write_landing_file(
        landing.root, "sales_2025-02-02.csv", 'note,sales_qty,trans_id\n"a,b","",5\n'
    )
    write_landing_file(landing.root, "sales_2025-02-30.csv", "trans_id\n6\n")
    tables = load_sales(landing, str(tmp_path))
    assert collect_sorted_rows(
        tables["sales"], "batch_date", "trans_id", "sales_qty", "prod_key"
    ) == [
        (day("2025-02-01"), 1, 2, None),
        (day("2025-02-01"), 1, 2, None),
        (day("2025-02-02"), 5, None, None),
    ]
    assert collect_sorted_rows(
        tables["quarantine"], "line_text", "reason", "bad_column"
    ) == [
        (" ", "malformed", None),
        ('"3,1', "malformed", None),
        ("2,n/a", "invalid", "sales_qty"),
        ("4", "malformed", None),
        ("x,y", "invalid", "trans_id"),
    ]
    assert set(collect_sorted_rows(tables["quarantine"], "file_name")) == {
        ("sales_2025-02-01.csv",)
    }
