"""The staging transformation: derive string columns from templates, then drop columns.

Staging is a projection, so it needs no shuffle and Spark prunes the dropped columns from the scan.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from lakestage.functions.templates import Template
from lakestage.functions.text import column
from lakestage.functions.values import print_or_nan, print_value
from lakestage.operators.columns import empty_strings_to_null, drop_columns
from lakestage.operators.inference import apply_types, stringify_columns, typed_value


@dataclass(frozen=True)
class StagingRules:
    """The columns to derive and drop when staging a dataset. Other columns pass through in order.

    With type inference, missing values in ``lenient`` fields render as ``nan``, and ``verbatim``
    columns are never cast, since a long ID would lose precision as a double.
    """

    derived: Mapping[str, Template]
    dropped: tuple[str, ...]
    lenient: frozenset[str] = frozenset()
    verbatim: frozenset[str] = frozenset()

    @property
    def fields(self) -> list[str]:
        """The distinct columns referenced by the templates."""
        names = (name for template in self.derived.values() for name in template.fields)
        return list(dict.fromkeys(names))

    def derive(self) -> dict[str, Column]:
        """Build derived columns from raw strings. Each is null if any input is null or empty."""
        return {name: template.render() for name, template in self.derived.items()}

    def derive_inferred(self, types: Mapping[str, str]) -> dict[str, Column]:
        """Build derived columns using the inferred ``types`` of the string columns.

        Missing-value markers are treated as null, and numbers are formatted by column type:
        ``02134`` becomes ``2134``, and ``12`` becomes ``12.0`` if the column has missing values.
        """

        def format_field(name: str) -> Column:
            value = (
                typed_value(column(name), types[name])
                if name in types
                else column(name)
            )
            formatter = print_or_nan if name in self.lenient else print_value
            return formatter(value, types.get(name, "string"))

        return {
            name: template.render(format_field)
            for name, template in self.derived.items()
        }

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage raw strings. Empty strings become null, and missing drop columns are ignored."""
        return empty_strings_to_null(
            drop_columns(df.withColumns(self.derive()), self.dropped)
        )

    def stage_inferred(self, df: DataFrame, types: Mapping[str, str]) -> DataFrame:
        """Stage using inferred types. Raises an error if a column to drop is missing."""
        types = {
            name: dtype for name, dtype in types.items() if name not in self.verbatim
        }
        derived_df = df.withColumns(self.derive_inferred(types))
        projected_df = drop_columns(derived_df, self.dropped, strict=True)
        passthrough_types = {
            name: types[name] for name in types if name not in self.derived
        }
        return stringify_columns(
            apply_types(projected_df, passthrough_types), list(passthrough_types)
        )
