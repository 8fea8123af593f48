"""File formats for stored tables and exports."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file source with read and write options that round-trip data."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str) -> None:
        """Append ``df`` to a directory as new files."""
        df.write.save(path, self.source, "append", **self.write_options)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the files in a directory with an explicit schema."""
        return spark.read.load(path, self.source, schema, **self.read_options)

    def register(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType | None = None,
    ) -> None:
        """Register a directory as an external table in the catalog."""
        spark.catalog.createTable(name, path, self.source, schema, **self.read_options)


PARQUET = FileFormat("parquet")

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Standard CSV where null is an empty field and an empty string is "". Spark reads both as null
# unless nullValue is overridden. A random sentinel avoids collisions with real data.
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)


def external_csv_format(**options: str) -> FileFormat:
    """Build a format for reading third-party CSV files with a header.

    An empty field is null and "" is an empty string. All common line endings are accepted, and
    large files are splittable. ``options`` are Spark CSV options, such as ``sep`` or ``encoding``.
    Values with line breaks need ``multiLine`` or a ``lineSep`` that they do not contain.
    """
    defaults = {
        name: value
        for name, value in LOSSLESS_CSV.read_options.items()
        if name != "lineSep"
    }
    return FileFormat("csv", read_options={**defaults, "multiLine": "false", **options})
