"""Tests for raw CSV ingestion. The malformed lines are synthetic test data."""

import random
from datetime import datetime

import pytest

from orderloom.functions.dates import (
    EXPORT_DATE_FORMAT,
    ISO_DATE_FORMAT,
    parse_export_timestamp,
)
from orderloom.plans.etl.files_to_star import etl_csv_to_star
from orderloom.plans.etl.ingest import export_header_audit, read_export_files
from orderloom.schema.export import EXPORT_COLUMNS, PII_COLUMNS
from orderloom.sources.export_files import read_csv_records, parse_export_files
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_job_sql, assert_rows_equal
from tests.samples import (
    LARGE_ID,
    edge_case_tables,
    csv_lines,
    write_data_folder,
    export_file_row,
)


def parse_deliveries(spark, tmp_path, *file_rows):
    files_df = Warehouse(
        spark, write_data_folder(tmp_path, export_files=list(file_rows))
    )["export_files"]
    return parse_export_files(files_df).orderBy("file_id", "record_no")


def test_values_round_trip_in_any_column_order(spark, tmp_path):
    rng = random.Random(0)
    generators = {
        "string": lambda: "".join(
            rng.choices('",,"\\ #\'\t;aã\xa0\x85ÿ', k=rng.randrange(7))
        )
        or None,
        "double": lambda: rng.choice([None, 0.1000000015, -1e-7, 1.5e300]),
        "int": lambda: rng.choice([None, 0, -(2**31)]),
        "bigint": lambda: rng.choice([None, 3, LARGE_ID]),
    }
    rows = [
        {column: generators[sql_type]() for column, sql_type in EXPORT_COLUMNS.items()}
        for _ in range(300)
    ]
    rows[0]["product_name"] = 'a "long", name ' * 5000
    shuffled_columns = tuple(rng.sample(list(EXPORT_COLUMNS), len(EXPORT_COLUMNS)))
    records_df = parse_deliveries(
        spark,
        tmp_path,
        export_file_row(1, csv_lines(rows)),
        export_file_row(2, csv_lines(rows, shuffled_columns), "\r\n"),
    )
    assert [
        record.asDict() for record in records_df.select(*EXPORT_COLUMNS).collect()
    ] == rows * 2


def test_malformed_records_keep_record_number_and_have_null_values(
    spark, tmp_path, target
):
    lines = [
        "",
        "Order Id,Order City",
        "1,Rome",
        "",
        "2",
        "3,Oslo,extra",
        '4,"Bern',
        '"5,Graz',
        '6,"Ulm ""II"""',
        "",
    ]
    data_dir = write_data_folder(
        tmp_path / "in", export_files=[export_file_row(1, lines, "\r\n")]
    )
    errors = {
        2: "too_few_fields",
        3: "too_many_fields",
        4: "open_quote",
        5: "open_quote",
    }
    assert_rows_equal(
        read_export_files(spark, data_dir, target).select(
            "record_no", "well_formed", "order_id", "order_city"
        ),
        [
            (1, True, 1, "Rome"),
            (6, True, 6, 'Ulm "II"'),
            *((record_no, False, None, None) for record_no in errors),
        ],
    )
    assert_rows_equal(
        target["malformed_records"],
        [(1, "f1.csv", record_no, error) for record_no, error in errors.items()],
    )


def test_unparseable_number_nulls_only_that_field(spark, tmp_path):
    expected = {
        "7": (7, 7.0),
        "1.5": (None, 1.5),
        "1e3": (None, 1000.0),
        "3000000000": (None, 3e9),
    }
    expected |= dict.fromkeys(
        ["n/a", '"12,50"', "NaN", "Inf", "-Infinity", '""'], (None, None)
    )
    expected |= dict.fromkeys(["12d", "7F", "0x1p3", "1e999", "1-2", "."], (None, None))
    lines = [
        "Order Item Quantity,Sales,Market",
        *(f"{text},{text},Europe" for text in expected),
    ]
    records_df = parse_deliveries(spark, tmp_path, export_file_row(1, lines)).select(
        "order_item_quantity", "sales", "market"
    )
    assert records_df.collect() == [(*parsed, "Europe") for parsed in expected.values()]


def test_duplicate_header_uses_first_column_and_reports_collision(
    spark, tmp_path, target
):
    files = [
        export_file_row(1, ['" Order Id ",Market,order_id', "1,USCA,2"]),
        export_file_row(2, ["Order Id"]),
        export_file_row(3, []),
    ]
    assert_rows_equal(
        parse_deliveries(spark, tmp_path / "in", *files).select(
            "order_id", "market", "sales"
        ),
        [(1, "USCA", None)],
    )
    export_header_audit(spark, str(tmp_path / "in"), target)
    assert_rows_equal(target["header_collisions"], [(1, "f1.csv", "order_id", 2)])


def write_csv_files(csv_dir):
    """Write the edge-case export files as CSVs, named so that they sort in file ID order."""
    csv_dir.mkdir()
    for file in edge_case_tables(seed=1)["export_files"]:
        (csv_dir / f"{file['file_id']:03d}.csv").write_bytes(file["content"])
    return str(csv_dir)


def test_csv_files_match_export_files_table_regardless_of_split_size(
    spark, tmp_path, awkward_data, configure
):
    configure("spark.sql.files.maxPartitionBytes", "3000")
    expected_df = parse_export_files(
        Warehouse(spark, awkward_data)["export_files"]
    ).drop(*PII_COLUMNS)
    csv_df = read_csv_records(spark, write_csv_files(tmp_path / "raw"))
    configure("spark.sql.files.maxPartitionBytes", "4100")
    assert_rows_equal(
        csv_df.withColumn("file_id", csv_df.file_id - 1).drop("file_name"),
        expected_df.drop("file_name"),
    )


def test_csv_files_produce_same_star_schema_as_export_files_table(
    spark, tmp_path, awkward_data, target
):
    etl_csv_to_star(spark, write_csv_files(tmp_path / "raw"), target)
    assert_matches_job_sql(target["etl_validation"], awkward_data, "etl_files_to_star")


def test_etl_uses_first_record_per_order_and_parses_all_given_date_formats(
    spark, tmp_path
):
    (tmp_path / "raw").mkdir()
    header = "Order Item Id,Order Id,Order City,order date (DateOrders)\n"
    (tmp_path / "raw" / "b.csv").write_text(
        header + "3,7,Oslo,2018-02-10 07:05:09\n4,,Bern,10.2.2018\n"
    )
    (tmp_path / "raw" / "a.csv").write_text(
        header + "1,7,São Paulo,2/9/2018 7:05\n2,,Rome,\n", "latin-1"
    )
    lines_df = etl_csv_to_star(
        spark,
        str(tmp_path / "raw"),
        tmp_path / "out",
        [EXPORT_DATE_FORMAT, ISO_DATE_FORMAT],
    )
    assert_rows_equal(
        lines_df.select("order_item_id", "order_city", "order_date_key"),
        [
            (1, "São Paulo", 20180209),
            (2, "Rome", None),
            (3, "São Paulo", 20180210),
            (4, "Rome", None),
        ],
    )
    assert any(
        "São Paulo" in file.read_text("utf-8")
        for file in (tmp_path / "out" / "dim_order.csv").glob("*.csv")
    )


def test_date_format_parsing_is_strict(spark):
    texts = [
        "11.03.2018T02:30",
        "11.3.2018T02:30",
        "30.02.2018T02:30",
        "11-03-2018T02:30",
    ]
    dates_df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_rows = dates_df.select(
        parse_export_timestamp("text", "dd.MM.yyyy'T'HH:mm")
    ).collect()
    assert [timestamp for (timestamp,) in parsed_rows] == [
        datetime(2018, 3, 11, 2, 30),
        None,
        None,
        None,
    ]
    for unsupported_format in ("MMM d yyyy", "H:mm"):
        with pytest.raises(ValueError, match="date format"):
            parse_export_timestamp("text", unsupported_format)
