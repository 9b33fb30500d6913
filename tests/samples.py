"""Small test tables. All data is synthetic, including the PII and the malformed text."""

import csv
import io
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.functions.rules import ORDER_STATUSES
from orderloom.schema.export import EXPORT_COLUMNS
from orderloom.sources.warehouse import DECLARED_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Raw CSV headers that differ from the title-cased column name.
RAW_HEADERS = {
    "days_for_shipping_real": "Days for shipping (real)",
    "days_for_shipment_scheduled": "Days for shipment (scheduled)",
    "order_date": "order date (DateOrders)",
    "shipping_date": "shipping date (DateOrders)",
}


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's declared schema. Missing columns default to null."""
    fields = [column.split(" ") for column in DECLARED_SCHEMAS[table_name].split(", ")]
    schema = [
        (column, ARROW_TYPES.get(sql_type) or _decimal_type(sql_type))
        for column, sql_type in fields
    ]
    return pa.Table.from_pylist(rows, pa.schema(schema))


def _decimal_type(sql_type: str) -> pa.DataType:
    return pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))


def add_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a table in the data directory and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(build_arrow_table(table_name, rows), file_path)
    return file_path


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table as Parquet, leaving unspecified tables empty."""
    for table_name in DECLARED_SCHEMAS:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def export_row(position: int, **changes: object) -> dict:
    """Build a valid export row. The order item ID and order ID default to ``position``."""
    return {
        "export_row": position,
        "exported_at": datetime(2018, 2, 10, 6),
        "order_item_id": position,
        "order_id": position,
        "customer_id": 1,
        "product_card_id": 1,
        "category_id": 1,
        "category_name": "Kites",
        "department_id": 1,
        "department_name": "Outdoors",
        "order_date": "2/9/2018 7:05",
        "shipping_date": "2/11/2018 7:05",
        "type": "DEBIT",
        "shipping_mode": "First Class",
        "delivery_status": "Late delivery",
        "order_status": "PENDING",
        "order_item_quantity": 1,
        "order_item_discount_rate": 0.1000000015,
        "sales": 10.0,
        "customer_email": "nobody@example.invalid",
        "customer_password": "made-up-secret",
    } | changes


def fact_row(order_item_id: int, **changes: object) -> dict:
    """Build a fact row whose foreign keys match ``valid_dimensions``."""
    return {
        **dict.fromkeys(
            [
                "order_id",
                "customer_id",
                "product_card_id",
                "category_id",
                "department_id",
            ],
            1,
        ),
        "order_item_id": order_item_id,
        "order_date_key": 20180209,
        "shipping_date_key": 20180209,
        "shipping_mode": "First Class",
        "delivery_status": "Late delivery",
        "sales": Decimal(10),
    } | changes


def valid_dimensions() -> dict[str, list[dict]]:
    """Return the six dimension tables with one valid row each."""
    return {
        "dim_date": [date_dimension_row(date(2018, 2, 9))],
        "dim_category": [{"category_id": 1, "category_name": "Kites"}],
        "dim_department": [{"department_id": 1, "department_name": "Outdoors"}],
        "dim_customer": [
            {"customer_id": 1, "customer_segment": "Consumer", "customer_zipcode": -1}
        ],
        "dim_product": [{"product_card_id": 1, "category_id": 1}],
        "dim_order": [
            {"order_id": 1, "order_status": "PENDING", "order_date_key": 20180209}
        ],
    }


def date_dimension_row(day: date) -> dict:
    """Build the date dimension row for the given day."""
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "day": day.day,
        "day_of_week": f"{day:%A}",
        "is_weekend": day.weekday() > 4,
    }


def csv_lines(
    rows: list[dict], columns: tuple[str, ...] = tuple(EXPORT_COLUMNS)
) -> list[str]:
    """Serialize export rows to CSV lines, starting with the raw header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(
        RAW_HEADERS.get(column, column.replace("_", " ").title()) for column in columns
    )
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue().split("\n")[:-1]


def export_file_row(file_id: int, lines: list[str], line_ending: str = "\n") -> dict:
    """Build an ``export_files`` row with the given lines as Latin-1 encoded content."""
    content = line_ending.join(lines).encode("latin-1", errors="replace")
    return {
        "file_id": file_id,
        "file_name": f"f{file_id}.csv",
        "received_at": datetime(2018, 3, 1),
        "content": content,
    }


MODES = ["Standard Class", "First Class", "Second Class", "First Class ", "", "m" * 31]
OUTCOMES = [
    "Late delivery",
    "Late delivery",
    "late delivery",
    "Shipping on time",
    "Shipping canceled",
    "",
]
STATUSES = [*ORDER_STATUSES, "pending", "RETURNED"]
MARKETS = ["Europe", "Europe", "LATAM", "USCA", "europe"]
SEGMENTS = ["Consumer", "Corporate", "Home Office", "Consumer "]
NAMES = [
    "São Paulo",
    'The "Big" One, Ltd',
    " padded ",
    "back\\slash",
    "~",
    "=",
    "～",
    "\U0001f4e6",
    "é" * 101,
]
DAYS = [
    date(2014, 12, 31),
    date(2015, 1, 1),
    date(2017, 9, 30),
    date(2017, 10, 1),
    date(2018, 1, 31),
    date(2018, 2, 1),
]
DAYS += [date(2016, 2, 1) + timedelta(days) for days in (0, 1, 28, 29, 30, 31, 59, 120)]
DATE_TEXTS = [
    "2/9/2018 7:05",
    "02/09/2018 07:05",
    "2/12/2018 0:00",
    "3/11/2018 2:30",
    "2/29/2016 23:59",
] * 8
DATE_TEXTS += [
    "2/29/2018 1:00",
    "2/9/18 7:05",
    "2/9/2018",
    "2018-02-09 07:05",
    "2/9/2018 24:00",
    " 2/9/2018 7:05",
    "",
]
DOUBLES = [0.0, 0.05, 0.1000000015, 0.25, 0.2, 0.99995] * 5 + [
    1.005,
    2.675,
    19.98999977,
    -0.004,
    -7.125,
    1.00004,
]
DOUBLES += [99.99996, 9999999999.994, 1e10, 1e-7, NAN, INFINITY, -INFINITY]

# IDs above 2^53 would lose precision if cast to floating point.
LARGE_ID = 2**60 + 1


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates, orphan keys, boundary values and a hot key on a third of the rows."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_skewed_id(count):
        return choice_or_null([1] * (count // 2) + list(range(-1, count)) + [LARGE_ID])

    def random_amount():
        return choice_or_null(
            [
                Decimal(cents) / 100
                for cents in (0, 1, 50, 149, 250, 1999, 12345, -50, -251, 999999999999)
            ]
        )

    date_rows = [date_dimension_row(day) for day in DAYS]
    date_keys = [row["date_key"] for row in date_rows] + [19700101]

    def generate_fact_row():
        amount_columns = [
            "order_item_product_price",
            "order_item_discount",
            "sales",
            "order_item_total",
            "order_item_profit",
        ]
        return {
            "order_item_id": rng.randrange(900),
            "order_id": random_skewed_id(84),
            "customer_id": random_skewed_id(21),
            "product_card_id": random_skewed_id(13),
            "category_id": random_skewed_id(13),
            "department_id": random_skewed_id(8),
            "order_date_key": choice_or_null(date_keys),
            "shipping_date_key": choice_or_null(date_keys),
            "payment_type": choice_or_null(["DEBIT", "DEBIT", "TRANSFER", "cash", ""]),
            "shipping_mode": choice_or_null(MODES),
            "delivery_status": choice_or_null(OUTCOMES),
            "order_item_quantity": choice_or_null([1, 2, 5, 0, -1]),
            "days_shipping_real": choice_or_null([0, 1, 2, 3, 4, 5, 32767]),
            "days_shipping_scheduled": choice_or_null([0, 1, 2, 4, -32768]),
            "late_delivery_risk": choice_or_null([0, 1, 2]),
            "order_item_discount_rate": choice_or_null(
                [Decimal(rate) for rate in "0 0.1 0.1001 0.2 0.25 1 1.2 -0.1".split()]
            ),
            "order_item_profit_ratio": choice_or_null(
                [Decimal("0.3333"), Decimal("-2.5")]
            ),
            "store_latitude": choice_or_null([Decimal("18.251453"), Decimal("-3")]),
            "store_longitude": choice_or_null([Decimal("-66.037056")]),
        } | {column: random_amount() for column in amount_columns}

    def generate_export_row(position):
        values_by_type = {
            "double": DOUBLES,
            "int": [0, 1, 2, 2, 4, 4, -1, 40000],
            "bigint": [1, 2, 15],
            "string": NAMES,
        }
        return {
            column: choice_or_null(values_by_type[sql_type])
            for column, sql_type in EXPORT_COLUMNS.items()
        } | {
            "export_row": position,
            "exported_at": datetime(2018, 2, 10)
            + timedelta(hours=6 * rng.randrange(12), microseconds=position % 2),
            "order_item_id": choice_or_null(
                [7] * 100 + list(range(800, 1000)) + [LARGE_ID, LARGE_ID + 1]
            ),
            "order_id": random_skewed_id(100),
            "customer_id": random_skewed_id(30),
            "order_date": choice_or_null(DATE_TEXTS),
            "shipping_date": choice_or_null(DATE_TEXTS),
            "shipping_mode": choice_or_null([*MODES, "Drone"]),
            "delivery_status": choice_or_null(OUTCOMES),
            "order_status": choice_or_null(STATUSES),
            "market": choice_or_null(MARKETS),
            "customer_segment": choice_or_null(SEGMENTS),
            "product_description": None,
        }

    def generate_export_file(file_id):
        columns = tuple(rng.sample(list(EXPORT_COLUMNS), rng.choice([53, 53, 45])))
        header, *records = csv_lines(
            [generate_export_row(0) for _ in range(rng.choice([0, 3, 25]))], columns
        )
        corruption_suffixes = ["", "", "", "", "", "", "", ",extra", ',"open', "\n"]
        lines = [
            "",
            header.replace(",Sales,", ", Sales ,"),
            *(record + rng.choice(corruption_suffixes) for record in records),
        ]
        return export_file_row(
            file_id,
            [*lines, "1,2,3", rng.choice(["", " "])],
            rng.choice(["\n", "\r\n"]),
        )

    fact_rows = [generate_fact_row() for _ in range(600)]
    export_rows = [
        generate_export_row(position) for position in rng.sample(range(5000), 400)
    ]
    files = [generate_export_file(file_id) for file_id in range(8)]
    unchanged_fields = {
        "order_item_id": 5000,
        "order_id": 5000,
        "delivery_status": None,
        "order_item_quantity": 1,
    }
    return {
        "fact_order_items": [
            *fact_rows,
            *fact_rows[:30],
            unchanged_fields | {"sales": Decimal(10)},
        ],
        "order_export": [
            *export_rows,
            export_row(5000, **unchanged_fields, order_date=None, order_status=None),
        ],
        "export_files": [*files, files[2] | {"file_id": 8}, export_file_row(9, [])],
        "dim_date": date_rows,
        "dim_department": [
            {"department_id": key, "department_name": choice_or_null(NAMES[:3])}
            for key in range(-1, 8)
        ],
        "dim_category": [
            {"category_id": key, "category_name": name}
            for key, name in enumerate([*NAMES, NAMES[0], "Free Samples", None])
        ],
        "dim_product": [
            {
                "product_card_id": key,
                "product_name": choice_or_null(NAMES),
                "product_price": random_amount(),
                "category_id": key,
            }
            for key in range(13)
        ],
        "dim_customer": [
            {
                "customer_id": key,
                "customer_segment": choice_or_null(SEGMENTS),
                "customer_city": "a\r\nb",
                "customer_zipcode": -1,
            }
            for key in [*range(20), LARGE_ID]
        ],
        "dim_order": [{"order_id": 5000}]
        + [
            {
                "order_id": key,
                "order_city": choice_or_null(NAMES),
                "order_country": choice_or_null(NAMES[:4]),
                "market": choice_or_null(MARKETS),
                "order_status": choice_or_null(STATUSES),
                "order_date": choice_or_null(
                    [datetime(day.year, day.month, day.day, 23, 59) for day in DAYS]
                ),
                "order_date_key": choice_or_null(date_keys),
            }
            for key in [*range(80), LARGE_ID]
        ],
    }


def tables_with_signal(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case tables with extra fact rows, where First Class is usually late and other modes rarely are."""
    rng = random.Random(seed)
    tables = edge_case_tables(seed)

    def generate_shipping_fields(actual_days_column: str) -> dict:
        mode = rng.choice(["First Class"] * 4 + ["Standard Class"] * 3 + [None])
        is_late = rng.random() < (0.9 if mode == "First Class" else 0.1)
        status = (
            "Late delivery"
            if is_late
            else rng.choice(["Shipping on time", "late delivery", None])
        )
        return {
            "shipping_mode": mode,
            "delivery_status": status,
            actual_days_column: 5 if is_late else 1,
        }

    fact_rows = [
        row | generate_shipping_fields("days_shipping_real")
        for row in tables["fact_order_items"] * 4
    ]
    return tables | {
        "fact_order_items": [
            row | {"order_id": n // 2} if n % 4 else row
            for n, row in enumerate(fact_rows)
        ],
        "order_export": [
            row | generate_shipping_fields("days_for_shipping_real")
            for row in tables["order_export"]
        ],
    }
