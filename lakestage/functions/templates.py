"""String templates that combine columns into values such as a full name or postal address."""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestage.functions.text import as_text, blank_to_null

FieldText = Callable[[str], Column]


def field_text(name: str) -> Column:
    """Cast the named column to string, converting empty strings to null."""
    return blank_to_null(as_text(name))


class Template:
    """A template of segments such as ``"Apt {apartment}"``, joined by single spaces.

    The render methods take a formatter that returns a field as a string, or null if it is missing.
    The formatter defines what counts as missing and how numbers are formatted.
    """

    def __init__(self, *segments: str):
        self.pieces = segments
        self.fields = tuple(name for segment in segments for name in _fields(segment))

    def render(self, format_field: FieldText = field_text) -> Column:
        """Render the full template, or return null if any field is missing."""
        return F.concat(*_render_parts(" ".join(self.pieces), format_field))

    def render_present(self, format_field: FieldText = field_text) -> Column:
        """Render segments with at least one non-missing field, or return null if there are none."""
        segments = [
            _render_if_present(segment, format_field) for segment in self.pieces
        ]
        return blank_to_null(F.concat_ws(" ", *segments))


def _render_if_present(segment: str, format_field: FieldText) -> Column:
    fields = _fields(segment)
    if len(fields) <= 1:
        return F.concat(*_render_parts(segment, format_field))
    has_any_field = F.coalesce(*map(format_field, fields)).isNotNull()
    return F.when(has_any_field, F.concat_ws("", *_render_parts(segment, format_field)))


def _fields(pattern: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(pattern) if name]


def _render_parts(pattern: str, format_field: FieldText) -> list[Column]:
    parts = []
    for literal, name, _, _ in Formatter().parse(pattern):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(format_field(name))
    return parts
