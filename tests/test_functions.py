"""Tests comparing column expressions with Python, NumPy and pandas reference results."""

import csv
import io
import random
import struct
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions import csv_text, values
from lakestage.functions.text import MISSING_MARKERS, missing_to_null, varied_digits
from lakestage.operators.inference import apply_types, infer_types, stringify_columns
from tests.support import COMPLETE_ADDRESS, doses, parse_csv, table


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in inputs])
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            "int",
            {"+0620": 620, " -1 ": -1, "2147483647": 2**31 - 1},
            ["", "2147483648", "1.0", "5,250", "1\n", "\t1", "１", "1L", "- 1"],
        ),
        ("bigint", {"-9223372036854775808": -(2**63)}, ["9223372036854775808"]),
        (
            "double",
            {"1.": 1.0, "-.5": -0.5, " 2e3 ": 2000.0, "12": 12.0},
            ["4D", "2F", ".", "e3", "1e", "NaN", "inf", "0x10", "99999999999999999999"],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["yes", "1", "t", " true"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "03/07/2024": date(2024, 3, 7)},
            [
                "2023-02-29",
                "2024-3-7",
                "3/7/2024",
                "2024-01-01 ",
                "2024-01-01T00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_parsers_accept_only_strict_formats(spark, data_type, fitting, unfitting):
    parsed = evaluate_expression(
        spark, lambda text: values.parse_as(text, data_type), [*fitting, *unfitting]
    )
    assert parsed == [*fitting.values(), *[None] * len(unfitting)]


def test_missing_markers_require_exact_case_sensitive_match(spark):
    non_markers = [" ", "NA ", "Null", "none"]
    cleaned = evaluate_expression(
        spark, missing_to_null, [*non_markers, "", None, *MISSING_MARKERS]
    )
    assert [text for text in cleaned if text is not None] == non_markers


def test_repeated_digit_placeholders_become_null(spark):
    texts = ["000000000", "000000001", "100000000", "12a", "7", ""]
    assert evaluate_expression(spark, varied_digits, texts) == [
        None,
        *texts[1:3],
        None,
        None,
        None,
    ]


def test_doubles_use_shortest_format_without_exponent(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        12.0,
        1e7,
        5000007196.0,
        2.0**53,
        2e23,
        1e23,
        1e-7,
        0.002,
        12345678.5,
    ]
    for _ in range(2000):
        numbers.append(
            float(f"{rng.randrange(-(10**9), 10**9)}e{rng.randint(-30, 30)}")
        )
        numbers.append(rng.uniform(-1e9, 1e9))
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        evaluate_expression(spark, values.print_double, numbers, "double") == expected
    )


def test_double_formatting_round_trips(spark):
    rng = random.Random(2)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    numbers = [number for number in numbers if not np.isnan(number)] + [
        float("-inf"),
        5e-324,
    ]
    assert (
        list(
            map(
                float,
                evaluate_expression(spark, values.print_double, numbers, "double"),
            )
        )
        == numbers
    )


def test_null_and_nan_are_formatted_as_nan(spark):
    formatted = evaluate_expression(
        spark,
        lambda value: values.print_or_nan(value, "double"),
        [None, np.nan, 1.5],
        "double",
    )
    assert formatted == ["nan", "nan", "1.5"]


def test_type_inference_and_formatting_match_pandas(spark):
    columns = {
        "zip": ["02134", "7", "+5"],
        "gaps": ["12", "NA", "5000007196"],
        "mixed": ["1", "2.50", "1e3"],
        "nothing": ["", "NULL", "nan"],
        "flags": ["TRUE", "false", "True"],
        "answers": ["yes", "no", "n/a"],
        "apartments": ["4D", "2F", "3"],
        "dates": ["2024-01-02", "2024-01-03", "2024-01-04"],
        "flag_and_number": ["true", "1", "0"],
    }
    pandas_df = pd.read_csv(io.StringIO(pd.DataFrame(columns).to_csv(index=False)))
    df = table(
        spark, ", ".join(f"{name} string" for name in columns), zip(*columns.values())
    )
    inference = infer_types(df)
    spark_types = {
        "int64": "bigint",
        "float64": "double",
        "bool": "boolean",
        "object": "string",
    }
    assert inference.types == {
        name: spark_types[str(dtype)] for name, dtype in pandas_df.dtypes.items()
    }
    assert inference.non_missing == pandas_df.count().to_dict()
    formatted_df = stringify_columns(
        apply_types(df, inference.types), list(columns)
    ).fillna("nan")
    assert [list(row) for row in formatted_df.collect()] == pandas_df.astype(
        str
    ).values.tolist()


@settings(max_examples=15, deadline=None, database=None)
@given(
    files=st.lists(
        st.lists(
            st.lists(st.text('a ,"\r\n\\é', max_size=4), min_size=1, max_size=4),
            max_size=5,
        ),
        min_size=10,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ending=st.sampled_from(["\n", "\r\n", "\n\r\n"]),
)
def test_csv_parsing_round_trips_csv_writer_output(spark, files, quoting, ending):
    def serialize_csv(records):
        lines = [io.StringIO() for _ in records]
        for line, record in zip(lines, records):
            csv.writer(line, quoting=quoting).writerow(record)
        return ending.join(line.getvalue().removesuffix("\r\n") for line in lines)

    parsed = evaluate_expression(
        spark,
        lambda text: F.concat(
            F.array(csv_text.parse_header(text)), csv_text.records_of(text)
        ),
        [serialize_csv(records) for records in files],
    )
    assert parsed == [records or [[]] for records in files]


def test_csv_parsing_handles_large_fields_and_unescaped_quotes(spark):
    large_field_csv = '\N{BYTE ORDER MARK}"a",b\n"' + 'x"",\n' * 30_000 + '",1'
    files = [large_field_csv, 'a,b\n5/8" needle,1\nx,2\n']
    assert evaluate_expression(spark, csv_text.records_of, files) == [
        parse_csv(text)[1:] for text in files
    ]


def test_unique_names_matches_sequential_reference(spark):
    def deduplicate_names(header):
        assigned_names = {}
        for position in sorted(range(len(header)), key=lambda i: header[i] == ""):
            name = base = header[position] or f"Unnamed: {position}"
            suffix = 0
            while name in assigned_names.values() or (suffix and name in header):
                suffix += 1
                name = f"{base}.{suffix}"
            assigned_names[position] = name
        return [assigned_names[position] for position in range(len(header))]

    rng = random.Random(3)
    names = ["a", "a", "a.1", "a.2", "a.1.1", "", "", "Unnamed: 1", "Unnamed: 1.1", "A"]
    headers = [["a", "a", "a.1"]]
    headers += [rng.choices(names, k=rng.randint(1, 8)) for _ in range(500)]
    resolved = evaluate_expression(
        spark, csv_text.unique_names, headers, "array<string>"
    )
    assert resolved[0] == ["a", "a.2", "a.1"]
    assert resolved == [deduplicate_names(header) for header in headers]


def test_address_is_null_when_any_field_is_missing(spark):
    overrides = [
        {name: missing} for name in registry.ADDRESS.fields for missing in (None, "")
    ]
    rendered = doses(spark, {}, *overrides).select(registry.ADDRESS.render()).collect()
    assert [address for (address,) in rendered] == [
        COMPLETE_ADDRESS,
        *[None] * len(overrides),
    ]


def test_partial_address_renders_present_fields(spark):
    df = doses(
        spark,
        {},
        {"apartment": "", "city": None},
        dict.fromkeys(registry.ADDRESS.fields),
    )
    assert [
        address for (address,) in df.select(registry.ADDRESS.render_present()).collect()
    ] == [
        COMPLETE_ADDRESS,
        "St 7 N Elm Ave SW Post 55 QZ ZIP: 02134",
        None,
    ]


def test_zip_code_normalization_is_idempotent(spark):
    codes = {
        "2134": "02134",
        "21340001": "02134",
        "021340001": "02134",
        "2134 ": "2134 ",
        "": "",
    }
    assert evaluate_expression(spark, registry.five_digit_zip, codes) == list(
        codes.values()
    )
    assert evaluate_expression(spark, registry.five_digit_zip, codes.values()) == list(
        codes.values()
    )
