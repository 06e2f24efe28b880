"""Dataset file formats, with the read and write options needed to round-trip values."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import column
from lakestage.session import overridden


@dataclass(frozen=True, eq=False)
class FileFormat:
    """A Spark data source with its options.

    ``matches_by_name`` means columns are resolved by name, so existing files stay readable after a
    column is added.
    """

    source: str
    matches_by_name: bool
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        folder: str,
        partition_by: str | None = None,
        **options: object,
    ) -> None:
        """Append ``df`` to a folder as new files, committed only if the whole write succeeds."""
        columns = [name for name in df.columns if name != partition_by]
        if self.source == CSV.source and len(columns) == 1:
            # A single-column null becomes a blank line, which readers skip. Write "" instead.
            df = df.withColumn(
                columns[0], F.coalesce(column(columns[0]).cast("string"), F.lit(""))
            )
        writer = df.write.format(self.source).options(
            **{**self.write_options, **options}
        )
        # Headers such as "City" and "city" are distinct columns, which Spark rejects by default.
        has_case_collision = len({name.lower() for name in columns}) < len(set(columns))
        settings = {"spark.sql.caseSensitive": "true"} if has_case_collision else {}
        with overridden(df.sparkSession, settings):
            writer.save(folder, mode="append", partitionBy=partition_by)


_RFC_4180 = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

CSV = FileFormat(
    "csv",
    matches_by_name=False,
    read_options={
        **_RFC_4180,
        "multiLine": True,
        # Fail on a header mismatch instead of reading columns by position.
        "enforceSchema": False,
        # The default is the NUL character, which the reader would then drop from quoted text.
        "charToEscapeQuoteEscaping": '"',
    },
    write_options={
        **_RFC_4180,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV is not splittable, so each file must be small enough for one task.
        "maxRecordsPerFile": 500_000,
    },
)

# Read like any CSV dataset and with the same parallelism, since uncompressed files are not split
# either. Whole-file jobs, such as compaction, cannot open gzipped files.
GZIPPED_CSV = replace(
    CSV,
    write_options={
        **CSV.write_options,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
)

PARQUET = FileFormat("parquet", matches_by_name=True)

FORMATS = {file_format.source: file_format for file_format in (CSV, PARQUET)}
