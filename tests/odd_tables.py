"""Small edge-case versions of the standard tables. All data is synthetic, and much of it is deliberately malformed."""

import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballspark.sources.tables import SCHEMAS, get_table_path

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Includes signed zeros and values that place points exactly on the boundaries of the query balls.
COORDINATES = [0.0, -0.0, 3.0, 4.0, 5.0, 50.0, -500.0, 1500.0, 2000.0, 1e-9, 1e15]
INVALID_POINTS = [None, [], [1.0, None, 2.0], [math.nan] * 3]
WEIGHTS = [0.0, -0.0, 0.5, 1.0, 3.0, 500.0, None, -1.0, math.inf]
TIMESTAMPS = [
    None,
    datetime(1582, 10, 10, 1),
    datetime(1969, 12, 31, 23, 59),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10),
]
LOAD_DATES = [date(1969, 12, 31), date(9000, 12, 31)]
RANKS = [2**31 - 1, 0, 7, -3, 2]

# The last two strings sort in opposite order by code point and by UTF-16 code unit.
TEXTS = ["", "all", 'q"\\', "\U0001f600", "\uff5e"]
PRODUCTS = [
    *TEXTS,
    None,
    " ",
    "a",
    "A",
    "x\x00y",
    "\u00e9",
    "e\u0301",
    "a'b",
    *map(str, range(12)),
]
COUNTRIES = [*TEXTS, None, "Ostrevia"]
CUSTOMERS = [None, LOWEST, HIGHEST, *range(-1, 40)]
QUANTITIES = [None, 0, -1, 1, 2**31 - 1, 2**31 - 1]

INTEGERS = [
    "1",
    "3",
    "4",
    "-0",
    "+2",
    "0" * 30 + "7",
    str(2**31 - 1),
    str(2**31),
    str(LOWEST),
]
INVALID_INTEGERS = ["", "+", " 1", "1\t", "1.0", "\u0661", str(2**63)]
DECIMALS = [
    "0",
    "-0",
    "1",
    "4",
    "7",
    ".5",
    "5.",
    "1e1",
    "+2E-1",
    " 3 ",
    "1e-400",
    "00012",
]
INVALID_DECIMALS = [
    "",
    " ",
    ".",
    "e1",
    "1e",
    "1 2",
    "1d",
    "0x1",
    "1e999",
    "\t1",
    "--1",
    "1_0",
    "NaN",
]
FILE_DIMENSIONS = {"": 1, "a/b=c": 2, "x y": 3, "\U0001f600": 20}


def make_edge_case_rows(seed):
    """Generate edge-case rows for each standard table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count):
        return [LOWEST, HIGHEST, *rng.sample(range(-(10**6), 10**6), count - 2)]

    def make_point():
        if rng.random() < 0.1:
            return choice(INVALID_POINTS)
        return [choice(COORDINATES), choice(COORDINATES[:4]), choice(COORDINATES[:2])]

    def make_feature_vector():
        return [choice([0.0, -0.0, 1.0])] * 21 + (make_point() or [])

    def make_invoice_row():
        item = (
            choice([None, "", "1", "2"]),
            choice(PRODUCTS),
            None,
            choice(QUANTITIES),
            choice(TIMESTAMPS),
            None,
        )
        return *item, choice(CUSTOMERS), choice(COUNTRIES), choice(LOAD_DATES)

    def make_invoice_csv_line():
        quantity, customer = (choice(INTEGERS + INVALID_INTEGERS) for _ in range(2))
        fields = [
            "1",
            choice(PRODUCTS) or "",
            "d",
            quantity,
            "t",
            "p",
            customer,
            choice(["Ostrevia", "", "all"]),
            "x",
        ]
        return ",".join(fields[: choice([0, 3, 4, 6, 7, 8, 8, 8, 9])])

    def make_point_csv_line(dimension):
        n_fields = dimension + (rng.random() < 0.05)
        return ",".join(
            choice(INVALID_DECIMALS if rng.random() < 0.02 else DECIMALS)
            for _ in range(n_fields)
        )

    def make_point_file_row():
        file_name = choice(list(FILE_DIMENSIONS))
        return file_name, make_point_csv_line(FILE_DIMENSIONS[file_name])

    centers = [
        (name, rank, make_point() or [])
        for name in ("current", "proposed", "regional", *TEXTS)
        for rank in RANKS
    ]
    return {
        "invoice_lines": [make_invoice_row() for _ in range(500)],
        "invoice_text": [
            (i, choice(TEXTS), make_invoice_csv_line()) for i in make_ids(600)
        ],
        "point_text": [
            (i, choice(TEXTS), make_point_csv_line(7)) for i in make_ids(200)
        ],
        "point_files": [(i, *make_point_file_row()) for i in make_ids(200)],
        "points": [
            (i, make_point(), choice([None, 0, 5, LOWEST]), choice(TIMESTAMPS))
            for i in make_ids(160)
        ],
        "weighted_points": [(i, make_point(), choice(WEIGHTS)) for i in make_ids(120)],
        "sites": [(i, make_point()) for i in make_ids(20)],
        "centers": [(i, *center) for i, center in enumerate(centers)],
        "feature_vectors": [
            (i, make_feature_vector(), choice([None, "", "a", "fault"]))
            for i in make_ids(30)
        ],
        "embeddings": [
            (i, choice([None, [], [3e38] * 64, [-3e38] * 64, [0.1] * 64]))
            for i in make_ids(12)
        ],
    }


def write_edge_case_tables(folder, seed=3):
    for table, rows in make_edge_case_rows(seed).items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        parquet.write_table(
            pa.Table.from_pylist(records, schema), get_table_path(folder, table)
        )
