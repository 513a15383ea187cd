"""JDBC access to an external relational warehouse."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaitway.functions.numbers import finite_or_null, is_finite
from gaitway.functions.times import from_utc_ntz, to_utc_ntz
from gaitway.sources import files
from gaitway.sources.tables import cached

SETTINGS_PREFIX = "spark.gaitway.warehouse."

_PRIMARY_KEY = ("partition_id", "log_offset")
# Many databases do not support NaN or infinity. These are stored as null, and as a string in a column with this suffix.
_SPECIAL = "_special"
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Warehouse:
    """A database of log records, deduplicated by partition and offset. Timestamps are stored in UTC.

    ``properties`` are the JDBC connection properties, such as the user. The account needs permission to create
    tables: records are written to ``<table>_staging`` in parallel, then inserted into the target table in chunks of
    about ``rows_per_move``. Strings longer than ``text_type`` allows fail the load; they are never truncated.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    activity_table: str = "activities"
    reading_table: str = "readings"
    connections: int = 8
    text_type: str = "VARCHAR(32000)"
    rows_per_move: int = 1_000_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Warehouse | None:
        """The warehouse that the session's ``spark.gaitway.warehouse.*`` settings name, if they give a ``url``.

        Settings that are not named after a field of this class are connection properties.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        converters = dict.fromkeys(
            ("url", "activity_table", "reading_table", "text_type"), str
        )
        converters |= dict.fromkeys(("connections", "rows_per_move"), int)
        fields = {
            name: convert(options.pop(name))
            for name, convert in converters.items()
            if name in options
        }
        return cls(properties=options, **fields) if "url" in fields else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create an embedded Derby warehouse for trying the export locally. It does not open a port."""
        if not files.is_local(spark):
            raise ValueError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        folder = folder.removeprefix("file:")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(f"jdbc:derby:{folder}/database;create=true")

    def deliver(self, records: DataFrame, table: str) -> None:
        """Insert decoded records not already in the table, creating it if needed. Supports one writer per table."""
        df = _to_warehouse_rows(records)
        staging_table = f"{table}_staging"
        with cached(df):
            offset_ranges = self._move_ranges(df, self._checked_count(df))
            # Decoding has already run at full parallelism. Only the write is capped by the connection limit.
            df.repartition(self.connections).write.jdbc(
                self.url, staging_table, "overwrite", dict(self.properties)
            )

        column_types = {
            name: self.text_type if dtype == "string" else _SQL_TYPES[dtype]
            for name, dtype in df.dtypes
        }
        select_list = ", ".join(
            f'CAST(s."{name}" AS {sql_type})' for name, sql_type in column_types.items()
        )
        key_condition = " AND ".join(
            f't."{name}" = s."{name}"' for name in _PRIMARY_KEY
        )
        with self._statement(records.sparkSession) as statement:
            _create_if_absent(statement, table, column_types)
            for start_offset, end_offset in offset_ranges:
                # DISTINCT removes duplicates staged by a task that was retried after committing.
                statement.executeUpdate(
                    f"INSERT INTO {table} ({_quote_identifiers(column_types)}) SELECT DISTINCT {select_list} FROM {staging_table} s "
                    f'WHERE s."log_offset" BETWEEN {start_offset} AND {end_offset} '
                    f"AND NOT EXISTS (SELECT 1 FROM {table} t WHERE {key_condition})"
                )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table over parallel JDBC connections and restore the records to their original form."""
        properties = {**self.properties, "preferTimestampNTZ": "true"}
        bounds_query = f'(SELECT MIN("log_offset") AS low, MAX("log_offset") AS high FROM {table}) extent'
        low, high = (
            int(bound or 0)
            for bound in spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
        )
        df = spark.read.jdbc(
            self.url,
            table,
            "log_offset",
            low,
            high,
            self.connections,
            properties=properties,
        )
        return _from_warehouse_rows(df)

    def _checked_count(self, df: DataFrame) -> int:
        """Validate string lengths and return the row count. Lengths are in bytes, as some databases count them so."""
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        row_count, *max_lengths = df.agg(
            F.count("*"), *(F.max(F.octet_length(name)) for name in string_columns)
        ).first()
        limit_match = re.search(r"\(\s*(\d+)\b", self.text_type)
        for name, length in zip(string_columns, max_lengths):
            if limit_match and (length or 0) > int(limit_match[1]):
                raise ValueError(
                    f"a {name} of {length} bytes exceeds {self.text_type}; set {SETTINGS_PREFIX}text_type"
                )
        return row_count

    def _move_ranges(self, df: DataFrame, row_count: int) -> list[tuple[int, int]]:
        """Return disjoint, inclusive offset ranges that split the rows into chunks of roughly equal size."""
        if not row_count:
            return []
        num_chunks = -(-row_count // self.rows_per_move)
        quantiles = F.percentile_approx(
            "log_offset", [i / num_chunks for i in range(num_chunks)]
        )
        min_offset, starts, max_offset = df.agg(
            F.min("log_offset"), quantiles, F.max("log_offset")
        ).first()
        return [
            (start, next_start - 1)
            for start, next_start in pairwise(
                sorted({min_offset, *starts, max_offset + 1})
            )
        ]

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection), closing(connection.createStatement()) as statement:
            yield statement


def _to_warehouse_rows(records: DataFrame) -> DataFrame:
    columns = {}
    for name, dtype in records.dtypes:
        if dtype == "timestamp":
            columns[name] = to_utc_ntz(name)
        elif dtype == "double":
            columns[name] = finite_or_null(F.col(name))
            columns[name + _SPECIAL] = F.when(
                ~is_finite(name), F.col(name).cast("string")
            )
    return records.withColumns(columns)


def _from_warehouse_rows(df: DataFrame) -> DataFrame:
    special_columns = {
        name.removesuffix(_SPECIAL): name
        for name in df.columns
        if name.endswith(_SPECIAL)
    }
    doubles = {
        name: F.coalesce(name, F.col(special).cast("double"))
        for name, special in special_columns.items()
    }
    timestamps = {
        name: from_utc_ntz(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return df.withColumns(doubles | timestamps).drop(*special_columns.values())


def _create_if_absent(
    statement: JavaObject, table: str, column_types: Mapping[str, str]
) -> None:
    try:
        statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0").close()
    except Py4JJavaError:
        column_defs = ", ".join(
            f'"{name}" {sql_type}{" NOT NULL" if name in _PRIMARY_KEY else ""}'
            for name, sql_type in column_types.items()
        )
        statement.executeUpdate(
            f"CREATE TABLE {table} ({column_defs}, PRIMARY KEY ({_quote_identifiers(_PRIMARY_KEY)}))"
        )


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
