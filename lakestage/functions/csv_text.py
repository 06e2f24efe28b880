"""Parse RFC 4180 CSV text into records and fields.

Spark's CSV source applies one header to all files in a scan and exposes neither record positions
nor field counts. Jobs on unvalidated uploads need per-file headers, positions and field counts, so
they use these expressions instead. All quantifiers are possessive, which keeps matching linear and
avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Quoting can only begin at the start of a field, so a stray quote does not consume later lines.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT}"|"|\r(?!\n))++'
_COMMA_AND_FIELD = rf',"?+((?<="){_QUOTED_TEXT}|[^,]*+)'


def _strip_byte_order_mark(content: Column) -> Column:
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoted but otherwise unchanged."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD), 1
    )
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(record.contains('""'), unescaped).otherwise(fields)


def parse_header(content: Column) -> Column:
    """Return the fields of a file's first record, or an empty array if all lines are empty."""
    first_record = F.regexp_extract(_strip_byte_order_mark(content), _RECORD, 0)
    return F.flatten(
        F.transform(F.array_remove(F.array(first_record), ""), split_fields)
    )


def extract_raw_records(content: Column) -> Column:
    """Return the unparsed records after the header, skipping empty lines."""
    records = F.regexp_extract_all(_strip_byte_order_mark(content), F.lit(_RECORD), 0)
    return F.filter(records, lambda _, position: position > 0)


def records_of(content: Column) -> Column:
    """Parse each record after the header into an array of fields."""
    return F.transform(extract_raw_records(content), split_fields)


def find_duplicate_names(header: Column) -> Column:
    """Return the duplicate column names in a header, sorted in byte order."""
    duplicates = F.filter(
        header, lambda name, position: F.array_position(header, name) <= position
    )
    return F.sort_array(F.array_distinct(duplicates))


def unique_names(header: Column) -> Column:
    """Rename blank and duplicate columns: ``a,a,a.1,`` becomes ``a,a.2,a.1,Unnamed: 3``.

    The n-th duplicate of a name gets the n-th suffix not already used in the header. If the name
    generated for a blank column collides with existing names, those take precedence.
    """

    def resolve_name(raw_name: Column, position: Column) -> Column:
        is_blank = raw_name == ""
        name = F.when(is_blank, F.format_string("Unnamed: %d", position)).otherwise(
            raw_name
        )
        used_names = F.when(is_blank, header).otherwise(F.slice(header, 1, position))
        collision_count = F.size(
            F.filter(used_names, lambda used_name: used_name == name)
        )
        candidates = F.transform(
            header, lambda _, n: F.format_string("%s.%d", name, n + 1)
        )
        return F.when(collision_count == 0, name).otherwise(
            F.get(F.array_except(candidates, header), collision_count - 1)
        )

    return F.transform(header, resolve_name)
