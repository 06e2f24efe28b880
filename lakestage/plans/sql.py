"""SQL fragments shared by the plans' DuckDB queries. Not used by any job."""

from collections.abc import Callable, Iterable

from lakestage.functions.text import MISSING_MARKERS
from lakestage.registry import DROPPED_COLUMNS, ID_COLUMNS, PASSTHROUGH_COLUMNS

DOSE_COLUMNS = (*ID_COLUMNS, *DROPPED_COLUMNS, *PASSTHROUGH_COLUMNS, "received_at")

MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a select list that applies ``build_expr`` to each column, keeping its name."""
    return ", ".join(f'{build_expr(name)} AS "{name}"' for name in columns)


def filled(value: str) -> str:
    return f"nullif({value}::VARCHAR, '')"


def present(value: str) -> str:
    return f"CASE WHEN {value}::VARCHAR NOT IN ('', {MARKERS}) THEN {value} END"


def label(text: str) -> str:
    return f"upper(trim({present(text)}, ' '))"


def integer(text: str, data_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast({text} AS {data_type}) END"
    )


def number(text: str) -> str:
    decimal_pattern = (
        r" *[+-]?(([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+) *"
    )
    return (
        f"CASE WHEN {integer(text)} IS NOT NULL OR regexp_full_match({text}, '{decimal_pattern}') "
        f"THEN try_cast({text} AS DOUBLE) END"
    )


def day(text: str) -> str:
    return rf"""CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        END::DATE"""


def inferred_type(value: str, row_count: str = "count(*)") -> str:
    """Build an aggregate expression that infers a column's type. Missing values must be null."""
    return f"""CASE
        WHEN count({integer(value)}) = {row_count} THEN 'bigint'
        WHEN count({number(value)}) = count({value}) THEN 'double'
        WHEN count(*) FILTER (lower({value}) IN ('true', 'false')) = count({value}) THEN 'boolean'
        ELSE 'string' END"""


def stringify(value: str, data_type: str) -> str:
    """Build an expression that formats ``value`` as a string according to ``data_type``.

    Correct for doubles from 0.0001 to 10^15; DuckDB uses scientific notation outside that range.
    """
    return f"""CASE {data_type}
        WHEN 'bigint' THEN try_cast({value} AS BIGINT)::VARCHAR
        WHEN 'double' THEN try_cast({value} AS DOUBLE)::VARCHAR
        WHEN 'boolean' THEN upper({value}[1]) || lower({value}[2:])
        ELSE {value} END"""


def with_stringified(source: str, columns: Iterable[str]) -> str:
    """Add ``printed_<name>`` to ``source`` for each given column, formatted by inferred type."""
    columns = list(columns)
    type_exprs = ", ".join(
        f"{inferred_type(present(name))} AS type_{name}" for name in columns
    )
    value_exprs = ", ".join(
        f"{stringify(f'({present(name)})', f'type_{name}')} AS printed_{name}"
        for name in columns
    )
    return f"(SELECT {source}.*, {value_exprs} FROM {source}, (SELECT {type_exprs} FROM {source}))"


def full_name(build_expr: Callable[[str], str] = filled) -> str:
    return f"({build_expr('client_first_name')} || ' ' || {build_expr('client_last_name')})"


def address(build_expr: Callable[[str], str] = filled) -> str:
    return f"""('Apt ' || {build_expr("apartment")} || ' St ' || {build_expr("street_number")}
        || ' ' || {build_expr("primary_direction")} || ' ' || {build_expr("street_name")}
        || ' ' || {build_expr("street_type")} || ' ' || {build_expr("secondary_direction")}
        || ' Post ' || {build_expr("po_box")} || ' ' || {build_expr("city")} || {build_expr("state")}
        || ' ZIP: ' || {build_expr("zip_code")})"""


def lenient(name: str) -> str:
    """Return a ``with_stringified`` column as the type-inference rules render it in a template."""
    if name in ("apartment", "street_number", "po_box", "zip_code"):
        return f"coalesce(printed_{name}, 'nan')"
    return f"printed_{name}"


def cells(table: str, *id_exprs: str) -> str:
    """Unpivot a table to ``column_name`` and ``value``, retaining ``id_exprs`` as ``kept_<n>``."""
    id_columns = [
        f"{expression} AS kept_{position}"
        for position, expression in enumerate(id_exprs)
    ]
    return f"""(SELECT * FROM (SELECT {", ".join([*id_columns, "COLUMNS(*)::VARCHAR"])} FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(lambda c: c NOT LIKE 'kept%'))))"""


def upload_ctes(prefix: str = "") -> str:
    """Build CTEs for the data ``files`` under a prefix and their parsed ``records``."""
    return rf"""
    parsed AS (
        SELECT object_key, list_transform(
            regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                lambda field: CASE WHEN starts_with(field, '"')
                    THEN replace(field[2:-2], '""', '"') ELSE field END)) AS lines
        FROM lake_objects
        WHERE starts_with(object_key, '{prefix}') AND {IS_DATA_FILE}),
    files AS (
        SELECT object_key, coalesce(lines[1], []) AS header, lines[2:] AS body,
            string_split(object_key, '/') AS segments,
            segments[1] || '.' || segments[2] AS table_name
        FROM parsed),
    records AS (
        SELECT object_key, table_name, segments, header,
            unnest(body) AS fields, unnest(range(1, len(body) + 1)) AS record_no
        FROM files)"""


def field(name: str) -> str:
    """Build an expression that looks up a field of ``records`` by header name."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


def present_field(name: str) -> str:
    return present(field(name))


IS_DATA_FILE = "(content <> '' AND NOT regexp_matches(object_key, '(^|/)[_.][^/]*$'))"
ROW_INDEX = "row_number() OVER (ORDER BY object_key, record_no) - 1"
FACILITY = "coalesce(nullif(administered_at, ''), 'unknown')"
DOSE_MONTH = f"coalesce(strftime({day('vaccination_date')}, '%Y-%m'), 'unknown')"
DERIVED_COLUMNS = f"{full_name()} AS client_full_name, {address()} AS Address"
STAGED_COLUMNS = f"immunization_id, client_id, {select_list(PASSTHROUGH_COLUMNS, filled)}, received_at, {DERIVED_COLUMNS}"
BOTH_DELIVERIES = "(FROM immunizations UNION ALL BY NAME FROM immunization_updates)"
OPTED_OUT = f"""(
    SELECT client_id FROM {BOTH_DELIVERIES}
    WHERE lower(trim(patient_program_close_reason, ' ')) = 'opted out')"""
