"""Four small edge-case tables with nulls, ties, boundary values, malformed data and key skew.

Skewed tables have a third of their rows on one key. All values are synthetic; malformed text is intentional.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import HEADER, make_archive_rows, csv_line, record, sale, staged

TEXT_VALUES = {
    "status": [
        "Open",
        "Delivered",
        "Delivered",
        "Returned",
        "Unknown",
        "",
        None,
        "s" * 50,
    ],
    "product_line": ["Kitchenware", "Garden Tools", "Uncategorized", " ", None, "Café"],
    "country": [
        "Veldoria",
        "Lusmeria",
        "veldoria",
        "Unknown",
        "",
        None,
        "\U0001f30d",
        "～",
    ],
    "deal_size": ["Small", "Medium", "Large", "Unknown", None, "\U0001f4e6" * 20],
    "customer_name": [
        *["Acme"] * 7,
        *[
            "acme",
            " Acme  ",
            "Acne",
            "Acnes",
            "Acmes Ltd",
            "Unknown Customer",
            "",
            " ",
            None,
        ],
        *["Café", "Café", 'O"Hara, Sons', "\U0001f600x", "x", "n" * 255],
    ],
}
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "9.99",
    "10",
    "10",
    "10.01",
    "10.02",
    "1000",
    "99999999.99",
    None,
]
OUTLIER_DATES = [
    date(1970, 1, 1),
    date(1969, 12, 31),
    date(2024, 6, 30),
    date(2042, 2, 28),
]

FAULTY_FIELDS = {
    "ordernumber": [
        None,
        "NA",
        "tbd",
        "7.5",
        "9223372036854775808",
        "+7.0",
        "0.7e1",
        " 7 ",
    ],
    "orderlinenumber": ["", "2147483648", "-1", "1e0", "01"],
    "orderdate": [
        None,
        "now",
        "45477",
        "2/30/2024",
        "13/7/2024",
        "1/7/2024",
        "Jul 1, 2024",
    ],
    "status": [None, "n/a", "none", "s" * 51, "é" * 50],
    "productcode": [None, "null", " ", "p" * 51],
    "productline": ["#N/A", "l" * 101],
    "customername": ["<NA>", "Unknown Customer", "n" * 256],
    "country": ["NA", " NA", "c" * 101],
    "quantityordered": ["0", "-1", "2.5", "1,000", "inf", "nan", "3."],
    "priceeach": ["-0.001", "-0.00", ".755", "$5", "99999999.995", "99999999.994"],
    "sales": [None, "NaN", "-5", "1e3", "1e8", "12d"],
    "dealsize": ["", "d" * 21],
}
FAULTY_COLUMNS = {
    "order_number": [None, -3, 2**63 - 1],
    "order_line_number": [None, 2**31, -(2**31), 2**31 - 1],
    "order_date": [None],
    "product_code": [None, "", "p" * 51],
    "status": ["s" * 51],
    "product_line": ["l" * 101],
    "customer_name": ["n" * 256],
    "country": ["c" * 100 + " "],
    "deal_size": ["d" * 21],
    "quantity": [None, 0, -(2**40), 2**31],
    "unit_price": ["-0.0049", "-0.005", "99999999.9949", "99999999.995", "1.005"],
    "total_amount": ["-0.0049", "-0.005", "-100000000", "2.675"],
}


def generate_edge_case_tables(seed=7):
    """Return rows for each of the four tables, deterministic for a given seed."""
    rng = Random(seed)
    return {
        "raw_sales": _generate_sales(rng),
        "extract_rows": _generate_records(rng),
        "staged_sales": _generate_staged_rows(rng),
        "csv_lines": _make_csv_lines(),
    }


def _generate_line_details(rng):
    base_dates = [
        date(2021, 1, 4),
        date(2022, 12, 5),
        date(2023, 11, 6),
        date(2024, 4, 1),
    ]
    typical_date = rng.choice(base_dates) + timedelta(weeks=rng.randrange(12))
    return {name: rng.choice(values) for name, values in TEXT_VALUES.items()} | {
        "order_date": (
            rng.choice(OUTLIER_DATES) if rng.random() < 0.02 else typical_date
        ),
        "product_code": rng.choice(["P1", "P1", "P1", "p1", "P2", "P3", "Ä", "", "P4"]),
        "quantity": rng.choice([1, 2, 2, 7, 2**31 - 1, None]),
        "unit_price": rng.choice(AMOUNTS),
        "total_amount": rng.choice(AMOUNTS),
    }


def _generate_sales(rng):
    rows = [
        (
            sale(
                n,
                order_number=1,
                order_line_number=n - 3,
                **_generate_line_details(rng),
            )
            if n % 3 == 0
            else sale(
                n,
                order_number=2 + n // 8,
                order_line_number=n % 8,
                **_generate_line_details(rng),
            )
        )
        for n in range(900)
    ]
    duplicate_order_rows = [
        row | {"id": row["id"] + 1000, "order_number": row["order_number"] + 2**40}
        for row in rows
        if row["order_number"] in (5, 6)
    ]
    outlier_rows = [
        sale(
            2000,
            order_date="2030-05-05",
            total_amount=None,
            product_code="N",
            country="N",
        ),
        sale(2001, order_date="2031-05-05", total_amount="0", created_at=None),
        sale(
            2002,
            order_line_number=2**31 - 1,
            created_at=datetime(2023, 3, 26, 2, 30, 0, 5),
        ),
        sale(2003, order_line_number=-1, customer_name="Null Ltd", total_amount=None),
    ]
    return [*rows, *duplicate_order_rows, *outlier_rows]


def _generate_records(rng):
    rows = []
    for i in range(600):
        key = (4, 1) if i % 3 == 0 else (rng.randrange(90, 150), rng.randrange(1, 4))
        overrides = {
            "ordernumber": str(key[0]),
            "orderlinenumber": str(key[1]),
            "orderdate": rng.choice(
                ["7/1/2024 0:00", "2024-07-01", "1/7/2024", "3/15/23"]
            ),
            "file_name": rng.choice(["a.csv", "a.csv", "A.csv", "b.csv", ""]),
            "received_at": rng.choice(
                [datetime(2024, 7, 31, 23, 59, 59), datetime(2024, 8, 1)]
            ),
        }
        for field in rng.sample(sorted(FAULTY_FIELDS), rng.choice([0, 0, 1, 2])):
            overrides[field] = rng.choice(FAULTY_FIELDS[field])
        rows.append(record(3 * i - 50, **overrides))
    rows += [record(5000 + n, file_name="bad.csv", orderdate="?") for n in range(20)]
    rng.shuffle(rows)
    return rows


def _generate_staged_rows(rng):
    rows = []
    for i in range(600):
        key = (4, 1) if i % 3 == 0 else (rng.randrange(90, 150), rng.randrange(1, 4))
        staged_at = datetime(2024, 7, 1) + timedelta(minutes=30 * rng.randrange(20))
        overrides = _generate_line_details(rng) | {
            "order_number": key[0],
            "order_line_number": key[1],
            "batch_id": rng.randrange(150),
            "staged_at": rng.choice(
                [staged_at, staged_at, staged_at + timedelta(microseconds=1), None]
            ),
        }
        for column in rng.sample(
            sorted(FAULTY_COLUMNS), rng.choice([0, 0, 0, 0, 1, 2])
        ):
            overrides[column] = rng.choice(FAULTY_COLUMNS[column])
        rows.append(staged(7 * i - 100, **overrides))
    rng.shuffle(rows)
    return rows


def _make_csv_lines():
    reversed_header = ",".join(reversed(HEADER.split(",")))
    return [
        *make_archive_rows(
            "b plain.csv",
            "  ",
            HEADER,
            csv_line(500, customername='"O""Hara, Café"'),
            csv_line(501, customername='5" \\ 6"'),
            csv_line(502, country='"NA"', status='""'),
            "",
            csv_line(503, customername='"broken'),
            csv_line(504) + ",extra",
            "505,1,3/15/2023",
            csv_line(4),
            HEADER,
            "Total: 6",
        ),
        *make_archive_rows(
            "a+%20.csv",
            HEADER + "\r",
            csv_line(500, sales="x") + "\r",
            " \r",
            csv_line(7),
        ),
        *make_archive_rows(
            "_é/x.csv", reversed_header, ",".join(reversed(csv_line(501).split(",")))
        ),
        *make_archive_rows("twice.csv", f'"SALES",{HEADER}', f"1.50,{csv_line(506)}"),
        *make_archive_rows(
            "utf8.csv", HEADER, csv_line(507, country="Côte …").encode()
        ),
        *make_archive_rows(
            "marked.csv", b"\xef\xbb\xbf" + HEADER.encode(), csv_line(508)
        ),
        *make_archive_rows("lower.csv", HEADER.lower(), csv_line(509)),
        *make_archive_rows("headless.csv", csv_line(510), HEADER, csv_line(511)),
        *make_archive_rows(
            "partial.csv", HEADER.replace("STATUS", "STATUS "), csv_line(512)
        ),
        *make_archive_rows("header only.csv", HEADER),
        *make_archive_rows("blank.csv", "", " "),
        *make_archive_rows(f"~*[{'é' * 30}]?.csv", HEADER, csv_line(514)),
        *make_archive_rows("", HEADER, csv_line(513)),
    ]
