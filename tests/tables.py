"""Small input tables for tests. All names, IDs and invalid values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.schema import EXPORT_HEADERS, LINE_COLUMNS

_KEY = pa.int64()
_TEXT = pa.string()
_INT = pa.int32()
_MONEY = pa.decimal128(14, 2)
_TIME = pa.timestamp("us", "UTC")
_FACT_COLUMN_TYPES = {
    "fact_id": _KEY,
    "order_id": _TEXT,
    **dict.fromkeys(["date_key", "customer_key", "product_key", "location_key"], _KEY),
    "ship_mode": _TEXT,
    "sales": _MONEY,
    "quantity": _INT,
    **dict.fromkeys(["discount", "profit", "profit_margin"], _MONEY),
    "days_to_ship": _INT,
}
SCHEMAS = {
    "raw_order_lines": {
        "src_pos": _KEY,
        **dict.fromkeys(LINE_COLUMNS, _TEXT),
        "uploaded_at": _TIME,
        "source_label": _TEXT,
    },
    "export_lines": {"line_id": _KEY, "file_id": _KEY, "content": pa.binary()},
    "wh_fact_orders": _FACT_COLUMN_TYPES,
    "fact_order_changes": {
        "change_id": _KEY,
        "changed_at": _TIME,
        "change_kind": _TEXT,
        **_FACT_COLUMN_TYPES,
    },
    "wh_dim_customer": {
        "customer_key": _KEY,
        **dict.fromkeys(["customer_id", "customer_name", "segment"], _TEXT),
    },
    "wh_dim_product": {
        "product_key": _KEY,
        **dict.fromkeys(
            ["product_id", "product_name", "category", "sub_category"], _TEXT
        ),
    },
    "wh_dim_location": {
        "location_key": _KEY,
        **dict.fromkeys(["country", "city", "state", "postal_code", "region"], _TEXT),
    },
    "wh_dim_date": {
        "date_key": _KEY,
        "order_date": pa.date32(),
        "order_year": _INT,
        "order_month": _INT,
        "order_month_name": _TEXT,
        "order_quarter": _INT,
    },
}

HEADER = list(EXPORT_HEADERS)
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all tables as Parquet, leaving omitted ones empty. Rows are mappings or sequences in column order."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            row if isinstance(row, Mapping) else dict(zip(schema, row))
            for row in tables.pop(name, ())
        ]
        columns = {
            column: [_coerce_value(row.get(column), dtype) for row in rows]
            for column, dtype in schema.items()
        }
        pq.write_table(
            pa.table(columns, schema=pa.schema(schema)), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def make_raw_line(src_pos: int, **overrides) -> dict:
    """Build a valid raw order line with an order ID derived from ``src_pos``, then apply ``overrides``."""
    defaults = (
        f"O{src_pos}|5/3/2024|8/3/2024|Courier|C1|Ann Ash|Household|Velmarra|Alton|Orvon|01040|Highmoor"
        "|P1|Gadgets|Audio|Speaker|100|2|0.2|25"
    )
    metadata = {
        "src_pos": src_pos,
        "uploaded_at": BASE_TIMESTAMP,
        "source_label": "tills",
    }
    return {**dict(zip(LINE_COLUMNS, defaults.split("|"))), **metadata, **overrides}


def make_dim_date_row(key: int, day: date) -> tuple:
    return key, day, day.year, day.month, day.strftime("%B"), (day.month + 2) // 3


def make_csv_line(
    fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue().encode("latin-1", errors="replace")


def export(
    lines: Iterable[Mapping],
    header: Sequence[str] = HEADER,
    quoting: int = csv.QUOTE_MINIMAL,
) -> list[bytes]:
    """Serialize order lines as CSV with a header. Columns other than the 20 standard ones are left empty."""
    columns = [
        name.strip().lower().replace(" ", "_").replace("-", "_") for name in header
    ]
    return [
        make_csv_line(header, quoting),
        *[make_csv_line(map(line.get, columns), quoting) for line in lines],
    ]


def archive(exports: Mapping[int, Sequence[bytes]]) -> list[tuple]:
    """Convert exports to ``export_lines`` rows, interleaving lines from different files."""
    lines = sorted(
        (index, file_id, line)
        for file_id, lines in exports.items()
        for index, line in enumerate(lines)
    )
    return [
        (7 * position - 50, file_id, line)
        for position, (_, file_id, line) in enumerate(lines)
    ]


def generate_dirty_tables(seed: int = 1) -> dict[str, list]:
    """Generate all tables with dirty data, random row order and skew (a third of the rows share a hot key)."""
    rng = random.Random(seed)
    facts = [
        _generate_dirty_fact(rng, fact_id)
        for fact_id in rng.sample(range(-500, 5000), 1800)
    ]
    tables = {
        "raw_order_lines": [
            _generate_dirty_line(rng, position)
            for position in rng.sample(range(-(2**61), 2**61), 900)
        ],
        "export_lines": archive(_generate_dirty_exports(rng)),
        "wh_fact_orders": facts,
        "fact_order_changes": _generate_dirty_changes(rng, facts),
        **_generate_dirty_dimensions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


_MISSING_VALUES = [None, "", "N/A", "NaN", "null", "#N/A N/A", "-1.#IND"]
_LABELS = [
    "Far Reach",
    " far reach\t",
    "FAR  REACH",
    "østmere\xa0",
    "2nd day",
    "next-DAY",
    "o'neil",
]
_LABELS += [" ", " NA", "Ωmega"]
_BAD_DATES = [
    "31/2/2024",
    "12/25/2024",
    "2024-03-05",
    "5/3/24",
    " 5/3/2024",
    "5/3/2024 10:00",
]
_BAD_DATES += ["0/1/2024", "29/02/2023"]
_NUMBERS = [
    "0",
    "0.004",
    "-0.001",
    "0.125",
    "1.015",
    "2.675",
    " 4 ",
    "5e-2",
    "+3.",
    ".5",
    "2.0",
    "-7",
    "3000000000",
]
_BAD_NUMBERS = [
    "$12.5",
    "3,75",
    "20%",
    "two",
    "1d",
    "0x10",
    "Infinity",
    "1e999",
    "-",
    "1_000",
]
_NAMES = [
    "Café",
    "CAFE",
    "Café",
    "café ",
    'Desk 48", oak',
    "back\\slash",
    "",
    "N/A",
    "😀" * 200,
    "～",
    "x" * 5000,
]

_CUSTOMER_KEYS = [*range(-3, 60), 2**53 + 1]
_PRODUCT_KEYS = [*range(-70, 330), 2**40]
_LOCATION_KEYS = list(range(0, 60, 3))
_DATE_KEYS = list(range(1, 45))


def _generate_dirty_line(rng: random.Random, src_pos: int) -> dict:
    def random_date() -> str:
        return f"{rng.randint(1, 28):0{rng.randint(1, 2)}}/{rng.randint(1, 12)}/{rng.choice([2022, 2024])}"

    def random_number() -> str:
        return rng.choice(
            [rng.choice(_NUMBERS + _BAD_NUMBERS), f"{rng.uniform(-50, 900):.3f}"]
        )

    product_number = rng.randint(1, 150)
    line = make_raw_line(
        src_pos,
        order_id=rng.choice("OOOo") + str(rng.randint(1, 60)),
        product_id=f"P{product_number}" + rng.choice([""] * 9 + [" "]),
        product_name=(
            rng.choice(_NAMES)
            if rng.random() < 0.03
            else f"Item {product_number + rng.randint(0, 1)}"
        ),
        customer_id=rng.choice(
            ["C1", f"C{rng.randint(1, 90)}", f"C{rng.randint(1, 9)}"]
        ),
        customer_name=rng.choice(["Ann Ash", "Ann Ash", "ANN ASH", "Renée, Jr"]),
        country=rng.choice(["Velmarra"] * 5 + ["Zévrane"]),
        city=rng.choice(["Alton", "alton", *[f"Town {n}" for n in range(20)]]),
        postal_code=rng.choice(["01040", "1040", None]),
        uploaded_at=BASE_TIMESTAMP
        + timedelta(
            days=rng.choice([-31, -31, -3, 0, 1, 59]), microseconds=rng.choice([-1, 0])
        ),
        source_label=rng.choice(["tills", "tills", "Tills", ""]),
        **{
            name: rng.choice(_LABELS)
            for name in ("segment", "region", "category", "sub_category", "ship_mode")
        },
        **{
            name: rng.choice(_BAD_DATES) if rng.random() < 0.15 else random_date()
            for name in ("order_date", "ship_date")
        },
        **{
            name: random_number()
            for name in ("sales", "quantity", "discount", "profit")
        },
    )
    missing_columns = [column for column in LINE_COLUMNS if rng.random() < 0.05]
    if rng.random() < 1 / 3:
        missing_columns += ["order_id", "product_id"]
    return {
        **line,
        **{column: rng.choice(_MISSING_VALUES) for column in missing_columns},
    }


def _generate_dirty_exports(rng: random.Random) -> dict[int, list[bytes]]:
    def generate_lines(count: int) -> list[dict]:
        return [_generate_dirty_line(rng, 0) for _ in range(count)]

    malformed_lines = [
        b"",
        b" ",
        b",,,",
        b'""',
        b"O1,1/1/2024",
        b"a\\,b\x00\x85\xff,c",
        b"x," * 30,
    ]
    return {
        -4: export(generate_lines(1000)),
        0: [
            b"",
            b"",
            *export(
                generate_lines(1000), ["Till - No", *reversed(HEADER), "", "ship-mode"]
            ),
            *malformed_lines,
        ],
        9: export(generate_lines(999), quoting=csv.QUOTE_ALL),
        10: export(
            generate_lines(1000), [name for name in HEADER if name != "Product ID"]
        ),
        11: export(
            generate_lines(20), [" order id\xa0", "SALES", "Sales", 'Say "when", É']
        ),
        12: [b""],
        2**40: export([]),
    }


def _generate_dirty_dimensions(rng: random.Random) -> dict[str, list[tuple]]:
    def inject_nulls(key: int, *values) -> tuple:
        return key, *[None if rng.random() < 0.06 else value for value in values]

    def random_product_name() -> str:
        return (
            rng.choice(_NAMES) if rng.random() < 0.3 else f"Item {rng.randint(1, 200)}"
        )

    days = [
        date(2020, 2, 27) + timedelta(days=rng.randrange(0, 1030, 15))
        for _ in _DATE_KEYS
    ]
    segments = [
        "Household",
        "Household",
        "Small Business",
        "household",
        "Household ",
        "",
        "s" * 31,
    ]
    categories = ["Gadgets", "Furnishings", "GADGETS", "Décor"]
    regions = ["Saltcoast", "Highmoor", "Østmere", "Far Reach"]
    return {
        "wh_dim_date": [
            inject_nulls(*make_dim_date_row(key, day))
            for key, day in zip(_DATE_KEYS, days)
        ],
        "wh_dim_customer": [
            inject_nulls(
                key,
                f"C{rng.randint(1, 70)}",
                rng.choice(["Ann Ash", "😀" * 100]),
                rng.choice(segments),
            )
            for key in _CUSTOMER_KEYS
        ],
        "wh_dim_product": [
            inject_nulls(
                key,
                f"P{rng.randint(1, 300)}",
                random_product_name(),
                rng.choice(categories),
                rng.choice("ABCDEFé"),
            )
            for key in _PRODUCT_KEYS
        ],
        "wh_dim_location": [
            inject_nulls(
                key,
                "Velmarra",
                rng.choice(["Alton", "Burke"]),
                rng.choice(["Orvon", "Pel"]),
                "01040",
                region,
            )
            for key, region in zip(
                _LOCATION_KEYS, rng.choices(regions, k=len(_LOCATION_KEYS))
            )
        ],
    }


def _generate_dirty_fact(rng: random.Random, fact_id: int) -> dict:
    def random_foreign_key(dimension_keys: list[int]) -> int:
        return (
            max(dimension_keys) + 1
            if rng.random() < 0.02
            else rng.choice(dimension_keys)
        )

    def random_amount(low: int, high: int) -> float:
        edge_value = rng.choice([0, 0, 0.01, -5, 99_999_999.99, 100_000_000])
        return (
            edge_value
            if rng.random() < 0.02
            else rng.randint(100 * low, 100 * high) / 100
        )

    in_bulk_order = rng.random() < 1 / 3
    values = {
        "order_id": (
            "BULK"
            if in_bulk_order
            else rng.choice(["", "o1", *[f"O{n}" for n in range(300)]])
        ),
        "date_key": random_foreign_key(_DATE_KEYS),
        "customer_key": (
            1 if rng.random() < 1 / 3 else random_foreign_key(_CUSTOMER_KEYS[2:])
        ),
        "product_key": (
            random_foreign_key(_PRODUCT_KEYS)
            if in_bulk_order
            else rng.choice([7, random_foreign_key(_PRODUCT_KEYS[60:90])])
        ),
        "location_key": random_foreign_key(_LOCATION_KEYS),
        "ship_mode": rng.choice(["Courier", "Next-Day", "Courier" + " " * 30]),
        "sales": random_amount(1, 900),
        "quantity": rng.choice([1, 2, 3, 127, 128, -128]),
        "discount": rng.choice([0, 0, 0.1, 0.2, 0.2, 0.5, 0.7, 100]),
        "profit": random_amount(-100, 110),
        "profit_margin": rng.choice([10, 20, -9999.99, -10000]),
        "days_to_ship": rng.choice([-129, -1, 0, 1, 2, 3, 3, 5, 8, 400]),
    }
    return {
        "fact_id": fact_id,
        **{name: value for name, value in values.items() if rng.random() > 0.03},
    }


def _generate_dirty_changes(rng: random.Random, facts: list[dict]) -> list[dict]:
    fact_ids = [fact["fact_id"] for fact in facts if fact.get("date_key") in (1, 2)] + [
        9001,
        9002,
        9003,
    ]
    changes = []
    for change_id in rng.sample(range(-100, 900), 150):
        change_kind = rng.choice(["insert", "update", "delete", "delete", "DELETE"])
        fact_id = rng.choice(fact_ids)
        row = {"fact_id": fact_id}
        if change_kind != "delete":
            row = {**_generate_dirty_fact(rng, fact_id), "date_key": rng.randint(2, 4)}
        changes.append(
            {
                "change_id": change_id,
                "changed_at": BASE_TIMESTAMP,
                "change_kind": change_kind,
                **row,
            }
        )
    return changes + changes[:10] + changes[:1] * 80


def _coerce_value(value, dtype: pa.DataType):
    return Decimal(f"{value:.2f}") if dtype == _MONEY and value is not None else value
