"""A small synthetic dataset of edge cases, including many corrupt values.

IDs are drawn from small ranges, so duplicate keys are common, and most days contain invalid rows.
Only ``CLEAN_DAYS`` load successfully, with text and numbers at the limits of what the tables accept.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.rows import make_arrow_table
from tillbook.functions.values import MISSING_MARKERS
from tillbook.model import (
    COUNT_TYPE,
    DATE,
    FIELDS,
    ID_TYPE,
    SOURCE_COLUMNS,
    TABLES,
    TEXT,
    build_table_schema,
)
from tillbook.sources import dataset

CLEAN_DAYS = [date(2025, 6, day) for day in (3, 15, 16, 17, 19, 30)]
DIRTY_DAYS = [date(2025, 6, day) for day in (1, 14, 18, 20)]

EDGE_CASE_STRINGS = [
    *("a", "A", " a", "a ", " ", "b", "b", "b", "é", "é", "￮", "😀" * 10),
    *(
        '"',
        '""',
        'x, "y"',
        ",",
        "\\",
        'a\\"',
        "#1",
        "'",
        "\t",
        "﻿a",
        "na",
        " NA",
        "a\0b",
    ),
]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n"]
PERCENTS = [
    "0%",
    "0.00%",
    "-0",
    "12.5 %",
    "%5%",
    ".5",
    "5.",
    "-3%",
    "%",
    "1,5%",
    "1e1",
    "٣",
]
AMOUNTS = [
    "0.00",
    "0.01",
    "-0.01",
    "1.00",
    "9.99",
    "10.00",
    "10.00",
    "30.01",
    "30.02",
    "-150.50",
]
EXTREME_AMOUNTS = ["99999999.99", "-99999999.99"]
SIGNUP_DATES = [
    "2024-02-29",
    "2024-02-29T10:00:00",
    "2025-06-30",
    "0001-01-01",
    "9999-12-31",
]
INVALID_DATES = [
    *("2025", "2025-02-30", "0000-01-01", " 2025-06-16", "2025-06-16 ", "2025-6-16"),
    *("2025-06-16 24:00:00", "2025-06-16 10:00", "2025-06-16T10:00:60", "16/06/2025"),
]
EDGE_CASE_NUMBERS = [
    *(
        "2.0",
        " 2 ",
        "+3",
        "-0",
        "007",
        "3.",
        ".0",
        "2.5",
        "1.005",
        "-1.005",
        ".",
        "+",
        "1e3",
    ),
    *(
        "1,5",
        "1 2",
        "\t2",
        "0x1",
        "1d",
        "٣",
        "99999999.994",
        "99999999.995",
        "2147483648",
    ),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), "9" * 45, "1." + "0" * 45),
]
N_IDS = {"customer_id": 30, "product_id": 14, "sale_id": 70, "item_id": 400}


def table_schemas() -> dict[str, StructType]:
    """Return the schema of each table in a dataset folder. Requires an active Spark session."""
    return {
        "sales_extract": dataset.EXTRACT_SCHEMA,
        "csv_lines": StructType.fromDDL(dataset.CSV_LINES_SCHEMA),
        "delete_requests": StructType.fromDDL(dataset.DELETE_REQUESTS_SCHEMA),
        "key_changes": StructType.fromDDL(dataset.KEY_CHANGES_SCHEMA),
        "load_runs": StructType.fromDDL(dataset.LOAD_RUNS_SCHEMA),
        **{f"stored_{table.name}": build_table_schema(table) for table in TABLES},
    }


def write_dataset(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write the given rows to a dataset folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in table_schemas().items():
        arrow_table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    generator = _DatasetGenerator(seed)
    return {
        "sales_extract": generator.extract(600),
        "csv_lines": generator.csv_lines(),
        "delete_requests": generator.delete_requests(),
        "key_changes": generator.key_changes(),
        "load_runs": generator.load_runs(),
        **{f"stored_{table.name}": generator.stored(table) for table in TABLES},
    }


class _DatasetGenerator(random.Random):
    def id(self, column: str, spread: int = 1) -> int:
        if self.random() < 0.04:
            return self.choice([-(2**63), 2**63 - 1, -1])
        return self.randrange(N_IDS[column] * spread)

    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def value(self, column: str):
        """Return a random valid value for the column."""
        field = FIELDS[column]
        if field.data_type == ID_TYPE:
            value = self.id(column)
        elif field.data_type == COUNT_TYPE:
            value = self.choice([0, 1, 1, 3, -1])
        elif field.data_type == DATE:
            value = self.choice(SIGNUP_DATES)
        elif column == "discount_percent":
            value = self.choice(PERCENTS)
        elif field.data_type == TEXT:
            edge_cases = self.choice(
                [EDGE_CASE_STRINGS, EDGE_CASE_STRINGS, LINE_BREAKS, MISSING_MARKERS]
            )
            max_length_text = "😀" * (field.max_length or 3000)
            value = (
                self.choice([*edge_cases, max_length_text])
                if self.random() < 0.15
                else "b"
            )
        else:
            value = Decimal(self.choice(AMOUNTS))
        return value if field.required else self.maybe(value)

    def flat_row(self, dirty: bool) -> dict:
        row = {column: self.value(column) for column in SOURCE_COLUMNS}
        time_suffix = self.choice(["", "", " 00:00:00", "T23:59:59"])
        row["sale_date"] = (
            f"{self.choice(DIRTY_DAYS if dirty else CLEAN_DAYS)}{time_suffix}"
        )
        if dirty:
            column = self.choice(SOURCE_COLUMNS)
            row[column] = (
                self.maybe("x" * 256, 0.7) if FIELDS[column].data_type == TEXT else None
            )
            row |= self.choice(
                [
                    {},
                    {"signup_date": self.choice(INVALID_DATES)},
                    {"sale_date": self.choice(MISSING_MARKERS)},
                    {
                        "quantity": 2**31 - 1,
                        "unit_price": Decimal(self.choice(EXTREME_AMOUNTS)),
                    },
                    {"sale_id": 1, "item_total": Decimal(EXTREME_AMOUNTS[0])},
                ]
            )
        return row | {"brand": self.choice(["only", "NA", None])}

    def moment(self) -> datetime:
        return datetime(2025, 6, self.randint(14, 21), 2) + timedelta(
            seconds=self.randint(-1, 1)
        )

    def extract(self, n_rows: int) -> list[dict]:
        rows = []
        for line_no in self.sample(range(-5, 3 * n_rows), n_rows):
            is_duplicate = rows and self.random() < 0.25
            row = (
                self.choice(rows)
                if is_duplicate
                else self.flat_row(dirty=self.random() < 0.35)
            )
            rows.append(row | {"line_no": line_no, "arrived_at": self.moment()})
        return rows

    def stored(self, table) -> list[dict]:
        rows_by_key = {}
        for _ in range(N_IDS[table.key]):
            row = {column: self.value(column) for column in table.columns}
            row[table.key] = self.id(table.key, spread=self.choice([1, 1, 2]))
            if "sale_date" in row:
                row["sale_date"] = self.choice(
                    [*CLEAN_DAYS, date(2024, 2, 1), date(1500, 1, 31)]
                )
            if row.get("signup_date"):
                row["signup_date"] = date.fromisoformat(row["signup_date"][:10])
            rows_by_key[row[table.key]] = row
        return list(rows_by_key.values())

    def csv_field(self, value) -> str:
        text = "" if value is None else str(value).replace("\n", "").replace("\r", "")
        needs_quotes = "," in text or '"' in text or self.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def csv_record(self, header: list[str]) -> str:
        row = self.flat_row(dirty=self.random() < 0.2)
        if self.random() < 0.4:
            column = self.choice(
                ["item_id", "quantity", "unit_price", "cost_price", "sale_date"]
            )
            row[column] = self.choice(
                INVALID_DATES if column == "sale_date" else EDGE_CASE_NUMBERS
            )
        fields = [
            self.csv_field(row.pop(column, self.choice(["1", "2.5"])))
            for column in header
        ]
        variants = [
            fields,
            fields[:-1],
            fields[:3],
            [*fields, ""],
            [],
            map(self.csv_field, header),
        ]
        return ",".join(self.choices(variants, [40, 2, 1, 2, 1, 1])[0])

    def csv_lines(self) -> list[dict]:
        columns = list(SOURCE_COLUMNS)
        file_specs = {
            "a 1.csv": (columns, 120),
            "a+2.csv": (self.sample(columns, len(columns)), 120),
            "b%20é.csv": (["till", *columns, "quantity", "till", "x,y", "Email"], 120),
            "c.csv": (
                [column for column in columns if column not in ("color", "order_note")],
                120,
            ),
            "c.csv.1": (columns, 0),
            "d.csv": (columns[1:], 5),
        }
        lines = []
        for file_name, (header, n_records) in file_specs.items():
            lines.append((file_name, ",".join(map(self.csv_field, header))))
            lines += [(file_name, self.csv_record(header)) for _ in range(n_records)]
        rows = [
            {"line_no": 2 * index, "file_name": file_name, "line_text": text}
            for index, (file_name, text) in enumerate(lines)
        ]
        return self.sample(rows, len(rows))

    def delete_requests(self) -> list[dict]:
        keys = ("customer_id", "product_id", "sale_id")
        return [
            {"request_id": self.randrange(50)}
            | {key: self.maybe(self.id(key, spread=2), 0.35) for key in keys}
            for _ in range(120)
        ]

    def key_changes(self) -> list[dict]:
        keys = ("customer_id", "product_id", "sale_id")
        return [
            {"change_id": change_id}
            | {f"old_{key}": self.maybe(self.id(key), 0.7) for key in keys}
            | {
                f"new_{key}": self.maybe(self.id(key, self.choice([1, 1, 3])))
                for key in keys
            }
            for change_id in self.sample(range(200), 90)
        ]

    def load_runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "load_day": self.choice([*CLEAN_DAYS[:4], *DIRTY_DAYS[:3]]),
                "started_at": self.moment(),
                "attempt": 1,
                "run_kind": "scheduled",
                "status": self.choice(
                    ["success", "success", "no_data", "failed", "Success", None]
                ),
            }
            for run_id in range(24)
        ]
