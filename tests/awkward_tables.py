"""Small test tables that follow the lake's schemas and are filled with edge-case values.

All names, SSNs and phone numbers are synthetic. The data is skewed: a third of the records share
one client, one dose ID and one county.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakestage import registry
from tests.support import DOSE_SCHEMA

NULL_LIKE_VALUES = [None, "", "NA", "NULL", "N/A", "nan", " ", "NA ", "Null"]
EDGE_CASE_STRINGS = [
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    " edge ",
    "back\\",
    '\\"',
    "é🙂",
    "#x",
    "\0,",
]
NUMBERS = [
    "12",
    "-0",
    "007",
    "+5",
    " 8 ",
    "-1",
    "4.5",
    "1.",
    "-.5",
    "2e3",
    "3000000000",
]
DATES = [
    "2024-02-29",
    "02/29/2024",
    "2023-12-31",
    "2024-03-10",
    "1900-01-01",
    "1582-10-10",
]
BAD_DATES = [
    "2024-02-30",
    "2024-3-7",
    "13/01/2024",
    "2024-01-01 ",
    "2024-01-01\n",
    "0000-00-00",
]
PHONES = ["(201) 555-0101", "201.555.0102", "2015550103", "555-0104", "1111111111"]

VALUE_POOLS = {
    "client_first_name": ["Ana", " ana ", "Bo", "Cy", "Dee", "下"],
    "client_last_name": ["Ruiz", "RUIZ", "None", "Li", "O'Hara, Jr"],
    "client_ssn": [
        *[f"900-00-{n:04}" for n in range(150)],
        "900000001",
        "000-00-0000",
        "refused",
    ],
    "client_age": [*NUMBERS, "6 mo", "99999999999999999999"],
    "apartment": ["4D", "2F", "12"],
    "street_number": NUMBERS,
    "po_box": ["55", "056"],
    "zip_code": ["02134", "2134", "21340001", "021340001", "0213400011", " 2134"],
    "client_gender": ["true", "FALSE", "True"],
    "county": ["North/West", "north/west", "..", "unknown", "Peña", "Peña", "x" * 300],
    "vaccine_name": ["Flu", " flu ", "MMR", "all", "unknown"],
    "lot_number": ["l1", "L1 ", "L2"],
    "reaction": ["Mild: sore", "  SEVERE", "\tmild", "No reaction", "None", "not mild"],
    "administered_indicator": ["Y", "Y", "Y", "N", "y", "Y "],
    "administered_at": ["East", "east", "unknown", "West, 2"],
    "dose_sequence": ["1", " 2", "Booster"],
    "patient_program_close_reason": [
        " OPTED out ",
        "Opted out\n",
        *["Moved away"] * 40,
    ],
    "client_birth_date": [*DATES, *BAD_DATES, *[f"19{n}-05-05" for n in range(10, 99)]],
    "vaccination_date": DATES * 3 + BAD_DATES,
    "remarks": [
        *EDGE_CASE_STRINGS,
        "call 201 555 0101 or 2015550102",
        "1111111111",
        'long "x",\n' * 5000,
    ],
    **dict.fromkeys(registry.PHONE_COLUMNS, PHONES),
}
TIED_TIMESTAMP = datetime(2025, 2, 1)
INTEGER_COLUMNS = ("client_age", "street_number", "po_box", "zip_code")
# Columns that are entirely numeric or boolean, provided missing values use recognized null markers.
TYPED_COLUMNS = ("street_number", "po_box", "client_gender")


def write_tables(folder: Path, empty: bool = False, seed: int = 7) -> str:
    rng = random.Random(seed)
    history = _make_doses(rng, 400, datetime(2023, 11, 30))
    tables = {
        "immunizations": pa.Table.from_pylist(history + history[:40], DOSE_SCHEMA),
        "immunization_updates": _make_updates(rng, history),
        "lake_objects": _make_objects(rng),
        "catalog_columns": _make_catalog(),
        "reviewed_pairs": _make_review_pairs(rng),
        "employee_rows": _make_employees(),
        "exam_sheets": _make_exams(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _random_value(rng: random.Random, name: str) -> str | None:
    if rng.random() < 0.06 and name != "zip_code":
        return rng.choice(
            NULL_LIKE_VALUES[:6] if name in TYPED_COLUMNS else NULL_LIKE_VALUES
        )
    return rng.choice(VALUE_POOLS.get(name, ["N"] * 30 + EDGE_CASE_STRINGS))


def _make_doses(rng: random.Random, count: int, start: datetime) -> list[dict]:
    def sample_skewed_id(upper_bound: int) -> int | None:
        return rng.choices([7, None, rng.randrange(-5, upper_bound)], [10, 1, 19])[0]

    return [
        {
            **{name: _random_value(rng, name) for name in DOSE_SCHEMA.names},
            "immunization_id": sample_skewed_id(200),
            "client_id": sample_skewed_id(150),
            "received_at": start
            + timedelta(
                days=rng.choice([0, 1, 32, 101, 214, 400]),
                minutes=rng.choice([0, 1, 2, 61, 150]),
                microseconds=rng.choice([0, 0, 1]),
            ),
        }
        for _ in range(count)
    ]


def _make_updates(rng: random.Random, history: list[dict]) -> pa.Table:
    # Versions with the same key and timestamp, so the remaining columns must break the tie.
    tied_records = [
        {
            **record,
            "immunization_id": 800 + n // 4,
            "client_id": 1,
            "received_at": TIED_TIMESTAMP,
        }
        for n, record in enumerate(_make_doses(rng, 60, TIED_TIMESTAMP))
    ]
    records = [
        {
            **record,
            **{name: rng.choice([None, 5, 2134, 2134, -1]) for name in INTEGER_COLUMNS},
            "funding_source": rng.choice(["Public", "Private", "", None]),
            "immunization_id": rng.choice([record["immunization_id"]] * 5 + [900]),
        }
        for record in history[:60]
        + tied_records
        + _make_doses(rng, 60, datetime(2024, 1, 1))
        if record["vaccination_date"] != "2023-12-31"
    ]
    leading_columns = [
        *registry.ID_COLUMNS,
        "received_at",
        "vaccine_name",
        "vaccination_date",
    ]
    types = {field.name: field.type for field in DOSE_SCHEMA} | {
        "funding_source": pa.string()
    }
    types |= dict.fromkeys(INTEGER_COLUMNS, pa.int32())
    names = dict.fromkeys([*leading_columns, "funding_source", *DOSE_SCHEMA.names])
    schema = pa.schema(
        [(name, types[name]) for name in names if name not in ("race_4", "race_5")]
    )
    return pa.Table.from_pylist(records, schema)


def _make_csv(rng: random.Random, records: list[list[str | None]]) -> str:
    """Serialize records as CSV, randomizing quoting, line endings, blank lines and final newline."""

    def format_field(field: str | None) -> str:
        text = field or ""
        omit_quotes = not set(text) & set('",\r\n') and rng.random() < 0.9
        return text if omit_quotes else '"' + text.replace('"', '""') + '"'

    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    lines = [
        ",".join(map(format_field, record)) + rng.choice(line_endings)
        for record in records
    ]
    content = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + "".join(lines)
    return rng.choice([content, content.rstrip("\r\n")])


def _make_objects(rng: random.Random) -> pa.Table:
    def make_upload(
        header: list[str], count: int, extra: list[list[str]] | None = None
    ) -> str:
        records = [[_random_value(rng, name) for name in header] for _ in range(count)]
        ragged_records = [record[: rng.choice([3, 99, 99])] for record in records]
        return _make_csv(rng, [header, *ragged_records, *(extra or [])])

    columns = list(registry.UPLOAD_COLUMNS)
    employee_columns = registry.EMPLOYEE_SCHEMA.names
    prefix = registry.IMMUNIZATION_PREFIX
    inbox_prefix = registry.INBOX_PREFIX
    contents = {
        f"{prefix}A header only.csv": make_upload(columns[::-1], 0),
        f"{prefix}B.csv": make_upload(columns[:-1], 2),
        f"{prefix}_staging/.hidden/a=b+c (1).csv": make_upload(
            rng.sample(columns, 40), 9
        ),
        f"{prefix}../../../climbs.csv": make_upload(
            ["City", *columns, "city", "", "a.b `c`"], 9
        ),
        f"{prefix}deep//12:30 100% [x]{{y}}*.csv.gz": make_upload(
            [*columns, "record_no", "row_index"], 9
        ),
        f"{prefix}é/🙂%%5F.csv": make_upload(columns, 9),
        f"{prefix}_notes=1.csv": "not,data\n1,2,3\n",
        f"{prefix}folder/": "",
        f"{prefix}folder": make_upload(columns, 1),
        f"{prefix}blank lines.csv": "\r\n\n",
        f"{inbox_prefix}sound.csv": make_upload(
            columns, 5, [columns, [""] * 9, [""] * 60, [*columns, ""], [" "]]
        ),
        f"{inbox_prefix}repeats.csv": make_upload(
            ["a", "a", "a.1", "", "Unnamed: 3", "Unnamed: 3", "a"], 4
        ),
        f"{inbox_prefix}renamed.csv": make_upload(
            [name.replace("zip_code", "ZIP") for name in columns], 30
        ),
        f"{inbox_prefix}lacking.csv": make_upload(columns[1:], 2),
        "bronzehealth/Employees/1.csv": make_upload(
            employee_columns, 30, [EDGE_CASE_STRINGS, [""] * 6]
        ),
        "bronzehealth/Exams/1.csv": "name,score,attempts,qualify,retake\nIda, 7 ,+1,yes,TRUE\n",
        "bronzehealth/Exams/2.csv": "attempts,name,score,score\n2.5,NA,4D,1\n3, Raj ,1e1,x",
        "bronzehealth/Immunization.csv": "stray\n1\n",
        "other/Headers/only.csv": "a,b\n",
        "other/Nothing/_SUCCESS": "",
    }
    contents |= {f"{prefix}copy {n}.csv": contents[f"{prefix}B.csv"] for n in range(4)}
    contents[f"{inbox_prefix}copy.csv"] = contents[f"{prefix}B.csv"]
    mtimes = [datetime(2024, 1, rng.choice([1, 2])) for _ in contents]
    return pa.table(
        {
            "object_key": list(contents),
            "last_modified": mtimes,
            "content": list(contents.values()),
        }
    )


def _make_catalog() -> pa.Table:
    types = {
        "client_id": "int",
        "client_age": "int",
        "street_number": "bigint",
        "county": "double",
    }
    types |= {"vaccination_date": "date", "client_birth_date": "date"}
    required = ("immunization_id", "zip_code", "never_sent")
    tables = {
        registry.IMMUNIZATION_TABLE: [*registry.UPLOAD_COLUMNS[:-1], "never_sent"],
        registry.INBOX_TABLE: registry.UPLOAD_COLUMNS[:-1],
    }
    rows = [
        (table, name, ordinal, types.get(name, "string"), name in required)
        for table, names in tables.items()
        for ordinal, name in reversed(list(enumerate(names, 1)))
    ]
    names = ["table_name", "column_name", "ordinal", "data_type", "required"]
    schema = pa.schema(
        zip(names, [pa.string(), pa.string(), pa.int32(), pa.string(), pa.bool_()])
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)


def _make_review_pairs(rng: random.Random) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "review_id": review_id,
                "client_id_a": rng.randrange(200),
                "client_id_b": rng.choice([7, rng.randrange(200)]),
                "same_person": rng.choice([True, False, None]),
                "queued_at": datetime(2024, rng.randint(1, 12), 1),
            }
            for review_id in range(60)
        ]
    )


def _make_employees() -> pa.Table:
    salaries = [
        None,
        "",
        "-1",
        "+0620",
        " 7 ",
        "5,250",
        "4.50",
        "1\n",
        str(2**31 - 1),
        str(2**31),
    ]
    cells = [["Ana", "", None, "007", " F", salary] for salary in salaries]
    cells += [None, [], ["a"] * 5, ["1"] * 7, cells[2]]
    return pa.table({"row_id": range(len(cells)), "cells": cells})


def _make_exams() -> pa.Table:
    return pa.table(
        {
            "sheet_id": range(4),
            "name": [["Ida", None, "Ida"], [], None, ["Raj"]],
            "score": [[float("nan"), None, 7.0], [], [], [1.0, 2.0]],
            "attempts": [[1, None, 1], [], [], [1]],
            "qualify": [["yes", "", None], [], [], ["no"]],
        }
    )
