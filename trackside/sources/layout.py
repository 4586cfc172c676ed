"""Table specifications: schema, key, partitioning and file format."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Mapping, Sequence

# RFC 4180 quoting: null is an empty field and an empty string is a pair of quotes.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_WRITE_OPTIONS = {"parquet": {}, "csv": {**_CSV, "maxRecordsPerFile": "1000000"}}
# Spark reads empty strings as null unless nullValue is a sentinel that matches no real value.
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV, "nullValue": uuid.uuid4().hex}}

# Default partition value for rows with a null date.
UNDATED = "1970-01-01"


@dataclasses.dataclass(frozen=True)
class Partition:
    """A table's partition column and the SQL expression that derives it.

    The value is never null. ``rows_move`` means that it depends on a non-key column, so a merge
    can move a row between partitions. Such a table maintains an index from each value of its first
    key column to the partitions that contain it.
    """

    name: str
    type: str
    sql: str
    rows_move: bool = False

    @classmethod
    def by_day(cls, name: str, seconds_sql: str, rows_move: bool = False) -> Partition:
        """Partition by the UTC date of ``seconds_sql``, a SQL expression in epoch seconds.

        Rows where the expression is null go to the ``UNDATED`` partition.
        """
        sql = f"coalesce(date_from_unix_date(int(floor({seconds_sql} / 86400))), DATE '{UNDATED}')"
        return cls(name, "date", sql, rows_move)


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and storage layout.

    An existing table partitioned by one of ``other_partitions`` is opened with that partitioning.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    partition: Partition | None = None
    format: str = "parquet"
    other_partitions: Sequence[Partition] = ()

    def but(self, **overrides) -> TableSpec:
        """Return a copy of this spec with the given fields replaced."""
        return dataclasses.replace(self, **overrides)

    @property
    def read_options(self) -> Mapping[str, str]:
        """Spark reader options that round-trip every value unchanged."""
        return _READ_OPTIONS[self.format]

    @property
    def write_options(self) -> Mapping[str, str]:
        """Spark writer options for the table's file format."""
        return _WRITE_OPTIONS[self.format]
