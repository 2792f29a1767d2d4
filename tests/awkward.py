"""Generate small input tables in which nearly every row has a data quality issue.

All values are synthetic, and many are deliberately malformed. Keys and dates have low cardinality, so that ties,
duplicates and overlapping versions are common.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.feed import RAW_FIELDS

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FEED_FIELDS = [
    *((name, pa.string()) for name in RAW_FIELDS),
    ("source_file", pa.string()),
    ("ingested_at", TIMESTAMP_TYPE),
]
_VALIDITY_FIELDS = [("start_at", pa.date32()), ("end_at", pa.date32())]
_LOCATION_FIELDS = [("city", pa.string()), ("state", pa.string())]
SCHEMAS = {
    "order_feed": _FEED_FIELDS,
    "order_arrivals": _FEED_FIELDS,
    "landing_files": [
        ("file_name", pa.string()),
        ("modified_at", TIMESTAMP_TYPE),
        ("size_bytes", pa.int64()),
    ],
    "landing_lines": [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "customer_versions": [
        *[("customer_key", pa.int64()), ("customer_id", pa.string())],
        *[
            ("customer_age", pa.int32()),
            ("gender", pa.string()),
            *_LOCATION_FIELDS,
            *_VALIDITY_FIELDS,
        ],
    ],
    "product_versions": [
        *[
            ("product_key", pa.int64()),
            ("product_id", pa.string()),
            ("product_category", pa.string()),
            *_VALIDITY_FIELDS,
        ]
    ],
    "ship_locations": [("location_key", pa.int64()), *_LOCATION_FIELDS],
    "posted_orders": [
        *(
            (name, pa.int64())
            for name in (
                "transaction_id",
                "customer_key",
                "product_key",
                "location_key",
            )
        ),
        *[
            ("order_date", pa.date32()),
            ("ship_date", pa.date32()),
            ("quantity", pa.int32()),
        ],
        *[("unit_price", pa.decimal128(10, 2)), ("discount_pct", pa.decimal128(5, 2))],
        *[("payment_type", pa.string()), ("order_status", pa.string())],
    ],
    "events": [
        *[
            ("event_id", pa.int64()),
            ("ts", pa.timestamp("us")),
            ("user_id", pa.int64()),
            ("event_type", pa.string()),
        ]
    ],
}

_DAYS = [
    date(2024, 5, 29) + timedelta(days)
    for days in (0, 1, 2, 3, 4, 20, 40, 130, 216, 217, 430, 500, 560, 700)
]
_EDGE_CASE_DATES = [
    *(
        "2024-6-1",
        "2024-06",
        "2024",
        "2024-06-01 10:00:00",
        "2024-06-01T",
        " 2024-06-02\t",
        "2024-02-30",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "06/01/2024",
        "2024-06 1",
        "20240601",
        "soon",
        "2027-01-01",
    ),
]
SOUND = {
    "transaction_id": [str(i) for i in range(5_000_000_000, 5_000_000_150)],
    **{
        name: [day.isoformat() for day in _DAYS]
        for name in ("order_date", "ship_date", "ingestion_date")
    },
    "customer_id": ["CUST7"] * 8 + [f"CUST{i}" for i in range(16)],
    "customer_age": [
        "0",
        "17",
        "18",
        "24",
        "25",
        "29",
        "30",
        "35",
        "40",
        "45",
        "50",
        "55",
        "60",
        "65",
        "95",
    ],
    "gender": ["M", "Male", "F", "Female"],
    "product_id": [f"PROD{i}" for i in range(9)],
    "product_category": ["Sports", "Grocery"],
    "quantity": ["1", "2", "3", "7"],
    "unit_price": ["0.05", "1.01", "19.99", "250"],
    "discount_pct": ["0", "10", "33.33", "50"],
    "city": ["Mossvane", "Peñavira"],
    "state": ["CA", "TX", "NY"],
    "payment_type": ["Card", "COD", "UPI"],
    "order_status": ["Delivered", "Cancelled", "Returned"],
}
EDGE_CASE_VALUES = {
    "transaction_id": [
        "007",
        "+7",
        " 7 ",
        "-7",
        "7.0",
        "TX-7",
        "9223372036854775807",
        "9223372036854775808",
    ],
    "order_date": _EDGE_CASE_DATES,
    "ship_date": [*_EDGE_CASE_DATES, "1970-01-01", "9999-12-31", "1500-03-01"],
    "ingestion_date": _EDGE_CASE_DATES,
    "customer_id": ["cust7", " CUST7 ", "CUST7\t"],
    "customer_age": [
        "-1",
        "96",
        "110",
        "111",
        "120",
        "121",
        "133",
        "29.0",
        " 30 ",
        "old",
        "3000000000",
    ],
    "gender": ["m", " male ", "FEMALE", "f ", "non binary", "M\t"],
    "product_id": ["prod1", " PROD1"],
    "product_category": [
        "sports",
        " home  décor ",
        "Toys, Games",
        "bel-air o'neil",
        "NULL",
    ],
    "quantity": ["0", "-3", "+2", "2.0", "1e1", "two", "2147483647", "2147483648"],
    "unit_price": [
        *(
            "0",
            "0.004",
            "0.005",
            "1.005",
            "-0.004",
            "-21.0075022",
            "1.25e2",
            "125E-2",
            ".5",
            "5.",
            " 3.33335 ",
        ),
        *(
            "$5.00",
            "1,299.00",
            "NaN",
            "99999999.995",
            "9999999999.99",
            "99999999999999999999",
        ),
    ],
    "discount_pct": [
        "100",
        "100.004",
        "100.01",
        "-0.004",
        "-1",
        "140.25",
        "999.995",
        "1000",
        "12.34565",
        "10%",
    ],
    "city": [
        "mossvane",
        " Mossvane ",
        "Mossvane\u00a0",
        'Dock "B", rear 🎁',
        "NULL",
        "a|b",
        "a",
        "C:\\dock",
    ],
    "state": ["ca", " TX ", "WA", "b|CA", "Unknown"],
    "payment_type": ["card", " COD ", "Crypto", "Gift voucher"],
    "order_status": ["returned", " Cancelled ", "ON HOLD"],
}
HEADERS = [
    list(RAW_FIELDS),
    sorted(RAW_FIELDS),
    [f" {name.upper()} " for name in RAW_FIELDS],
    [name for name in RAW_FIELDS if name != "discount_pct"],
    [*RAW_FIELDS, "sales_channel"],
    ["gift_note", *RAW_FIELDS, "city", "loyalty_points"],
    [*RAW_FIELDS, "", "source_file", "unit.of `measure`", "a,b"],
]


def write_tables(output_dir, seed=1):
    rng = random.Random(seed)
    feed = _generate_feed(rng, 900, datetime(2024, 12, 31, 23, 30, tzinfo=UTC))
    files, lines = _generate_landing_data(rng)
    customers = _versions(
        rng,
        "customer_id",
        [[None, 30, 40], ["Male", "Female"], SOUND["city"], SOUND["state"]],
    )
    tables = {
        "order_feed": feed,
        "order_arrivals": _generate_feed(rng, 250, datetime(2026, 1, 11, tzinfo=UTC))
        + feed[:20],
        "landing_files": files,
        "landing_lines": lines,
        "customer_versions": customers,
        "product_versions": _versions(
            rng, "product_id", [[None, "Sports", "sports", "Grocery"]]
        ),
        "ship_locations": [
            (1, "Mossvane", "CA"),
            (2, "Mossvane", "TX"),
            (3, "Mossvane", "CA"),
            (4, "Peñavira", "NY"),
        ],
        "posted_orders": [_random_posted_order(rng) for _ in range(300)] * 2,
        "events": [_random_event(rng) for _ in range(300)],
    }
    _write(output_dir, tables)


def write_empty_tables(output_dir):
    _write(output_dir, {name: [] for name in SCHEMAS})


def _write(output_dir, tables):
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_value(rng, field, odd_share=0.17):
    if field not in SOUND:
        return rng.choice([None, None, "12", 'say "hi", twice'])
    return rng.choice(
        [*EDGE_CASE_VALUES[field], None, None, "", "  "]
        if rng.random() < odd_share
        else SOUND[field]
    )


def _generate_feed(rng, num_orders, first_load_time):
    orders = [
        [_random_value(rng, field) for field in RAW_FIELDS] for _ in range(num_orders)
    ]
    orders += [
        *rng.choices(orders, k=num_orders // 8),
        [None] * len(RAW_FIELDS),
        [None] * len(RAW_FIELDS),
    ]
    load_times = [
        first_load_time + timedelta(days=days, microseconds=days)
        for days in (0, 1, 200, 360)
    ]
    return [
        (*fields, rng.choice(["a.csv", "B.csv", "é.csv"]), rng.choice(load_times))
        for fields in orders
    ]


def _generate_landing_data(rng):
    file_names = [f"drop_{i}.csv" for i in range(9)] + [
        "_odd name+%20.csv",
        "sub/é.csv.gz",
        ".hidden",
        "x",
        "y",
    ]
    lines_by_file = {
        name: _file(rng, HEADERS[i % len(HEADERS)], odd_share=0.15 if i % 4 else 0)
        for i, name in enumerate(file_names)
    }
    lines_by_file.update(
        {
            "empty.csv": [],
            "blank.csv": ["", "  "],
            "header_only.csv": ["only_here,quantity"],
        }
    )
    mtimes = [
        datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC),
        *(datetime(2025, 1, day, tzinfo=UTC) for day in (1, 20)),
    ]
    files = [(name, rng.choice(mtimes), rng.randrange(10**6)) for name in lines_by_file]
    lines_by_file["unlisted.csv"] = _file(rng, HEADERS[0], 0)
    # Sparse line numbers make each file long enough to be reconstructed in multiple chunks.
    lines = [
        (name, 1 + i * 9_000, text)
        for name, texts in lines_by_file.items()
        for i, text in enumerate(texts)
    ]
    rng.shuffle(lines)
    return files, lines


def _file(rng, header, odd_share):
    lines = [
        _to_csv_line(
            [_random_value(rng, name.strip().lower(), odd_share) for name in header]
        )
        for _ in range(35)
    ]
    if odd_share:
        lines += [
            lines[0],
            lines[1] + ",",
            lines[2] + ",extra",
            "5000000001,2024-06-01",
            "",
            "   ",
            _to_csv_line(header),
        ]
        rng.shuffle(lines)
    return [*[" "] * rng.choice([0, 0, 1, 14]), _to_csv_line(header), *lines]


def _to_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _versions(rng, id_field, attribute_choices):
    end_dates = [None] * 8 + _DAYS + [date(9999, 12, 31)]
    natural_keys = SOUND[id_field][:-2]
    inconsistent_versions = [
        (
            key,
            rng.choice(natural_keys),
            *map(rng.choice, attribute_choices),
            rng.choice(_DAYS),
            rng.choice(end_dates),
        )
        for key in range(-3, 70)
    ]
    old_attrs, new_attrs = (
        [rng.choice(values) for values in attribute_choices] for _ in range(2)
    )
    return [
        *inconsistent_versions,
        (70, "SOUND", *old_attrs, _DAYS[0], _DAYS[5]),
        (71, "SOUND", *new_attrs, _DAYS[5], None),
    ]


def _random_posted_order(rng):
    keys = [
        rng.choice([None, *range(-3, upper_bound)]) for upper_bound in (100, 80, 80, 6)
    ]
    price = Decimal(rng.choice(["0.05", "19.99", "99999999.99"]))
    discount = rng.choice([None, 0, 15, 140])
    dates = rng.choices(_DAYS, k=2)
    return (
        *keys,
        *dates,
        rng.choice([0, 1, 7, 2**31 - 1]),
        price,
        discount,
        "Card",
        rng.choice([None, "sent"]),
    )


def _random_event(rng):
    event_time = rng.choice(
        [
            None,
            *(
                datetime(2024, 3, 10, 2, 30) + timedelta(minutes=17 * i)
                for i in range(25)
            ),
        ]
    )
    return (
        rng.randrange(4),
        event_time,
        rng.choice([None, 1, 1, 2, 3]),
        rng.choice([None, "view", "View", "buy"]),
    )
