"""Two small test datasets: one with edge cases (ties, nulls, duplicates, extremes) and one empty.

All names, amounts and malformed strings are synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

from starmart.schema import SALES_SCHEMA
from starmart.sources.dataset import INCREMENT, SALES, STORED_SCHEMAS, UNTYPED
from tests.support import write_file

INCREMENT_SCHEMA = SALES_SCHEMA.replace("units_sold", "warranty_months int, units_sold")
UNTYPED_SCHEMA = (
    "line_id bigint, sale_id string, branch_id string, branch_name string, dealer_id string, "
    "dealer_name string, model_id string, date_id string, sale_year string, units_sold string, "
    "revenue string, ingested_at timestamp"
)
SCHEMAS = {
    SALES: SALES_SCHEMA,
    INCREMENT: INCREMENT_SCHEMA,
    UNTYPED: UNTYPED_SCHEMA,
    **STORED_SCHEMAS,
}

IDS = [None, -5, 0, 1, 1, 1, 1, 2, 3, 4, 5, 2**63 - 1]
# The last two names sort differently in code point order and UTF-16 order.
NAMES = [None, None, "", " ", "Ash", "ash", " Ash  Co", "ash co", "é", "é", "Ａ", "🚗"]
MODELS = [
    None,
    "",
    "-x",
    "A-1",
    "A-1",
    "A-2-e",
    "a-1",
    " A-1",
    "A–1",
    "B",
    "B-1",
    "C.D-1",
]
DAYS = [
    None,
    "1969-12-31",
    "1970-01-01",
    "2021-01-31",
    "2021-02-01",
    "2021-06-15",
    "2021-12-31",
    "2022-01-01",
    "2022-01-27",
    "2022-01-28",
    "2024-02-29",
    "2024-11-03",
    "2099-12-31",
]
INSTANTS = [
    "2021-01-31 23:59:59.999999",
    "2021-02-01 00:00:00",
    "2021-03-03 23:59:59",
    "2021-03-04 00:00:00",
    "2022-01-01 01:00:00",
    "2024-03-30 12:00:00",
    "2024-11-03 03:45:00",
    "2024-11-03 04:45:00",
]
YEARS = [None, 24, 2021, 2023, 2023, 2024, 2024, 2**31 - 1, -(2**31)]
UNITS = [None, -2, 0, 1, 1, 1, 3, 2**31 - 1, -(2**31)]
REVENUES = [None, "-20.50", "0", "0.01", "100", "100", "400.01", "999999999999.99"]
FIELDS = [
    *(
        None,
        "",
        "  ",
        "7",
        " 7 ",
        "+7",
        "-0",
        "007",
        "7\n",
        "\t7",
        "７",
        "- 7",
        "N/A",
        "NaN",
    ),
    *(
        "2.0",
        "2.",
        ".5",
        "1.234",
        "1,234.50",
        "1.2E+04",
        "999999999999.99",
        "1000000000000",
    ),
    *(
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "0" * 30 + "1",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "1899-12-31",
        "1900-01-01",
        "2024-2-9",
        "2024-02-29T00:00",
    ),
]
# The largest key is an orphan: it appears in the fact table but not in any dimension.
KEYS = [-3, 0, 1, 2, 5, 8, 9, 13, 2**33, 2**33 + 7, 2**34]


def _generate_delivery(rng: random.Random, size: int, first_sale: int) -> list[dict]:
    versions = {}
    for _ in range(size):
        row = {
            "sale_id": first_sale + rng.randrange(size // 2),
            "branch_id": rng.choice([*IDS, rng.randrange(6, 30)]),
            "branch_name": rng.choice(NAMES),
            "dealer_id": rng.choice([*IDS, rng.randrange(6, 30)]),
            "dealer_name": rng.choice(NAMES),
            "model_id": rng.choice(MODELS),
            "date_id": rng.choice(DAYS),
            "sale_year": rng.choice(YEARS),
            "warranty_months": rng.choice([None, 24]),
            "units_sold": rng.choice(UNITS),
            "revenue": rng.choice(REVENUES),
            "channel": rng.choice([None, "fleet", "online"]),
            "remarks": rng.choice([None, None, "", 'a "long"\n\tremark 🚗' * 700]),
            "ingested_at": rng.choice(INSTANTS),
        }
        versions[row["sale_id"], row["ingested_at"]] = row
    rows = list(versions.values())
    return rows + rng.choices(rows, k=size // 8)


def _generate_members(
    rng: random.Random, natural_keys: list, described: bool = True
) -> list[tuple]:
    return [
        (
            rng.choice(natural_keys),
            *([rng.choice(NAMES)] if described else []),
            surrogate_key,
        )
        for surrogate_key in KEYS[:-1]
    ]


def _write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    keys = [None] * 6 + KEYS
    fact_rows = [
        (*rng.choices(keys, k=4), rng.choice(REVENUES), rng.choice(UNITS), 1.5)
        for _ in range(600)
    ]
    tables = {
        SALES: _generate_delivery(rng, 400, first_sale=-20),
        INCREMENT: _generate_delivery(rng, 160, first_sale=130),
        UNTYPED: [
            (line_id, *rng.choices(FIELDS, k=10), INSTANTS[0]) for line_id in range(300)
        ],
        "stored_dim_dealer": _generate_members(rng, [*IDS, 99]),
        "stored_dim_branch": _generate_members(rng, [*IDS, 99]),
        "stored_dim_model": _generate_members(rng, [*MODELS, "Z-9"]),
        "stored_dim_date": _generate_members(
            rng, [*DAYS, "2018-12-31"], described=False
        ),
        "stored_fact": fact_rows + fact_rows[:30],
    }
    return _write_tables(data_dir, tables)


def write_empty_dataset(data_dir: Path) -> str:
    return _write_tables(data_dir, {})
