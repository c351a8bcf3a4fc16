"""Relational database tables accessed over JDBC."""

import dataclasses
import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import DataType, StructField, StructType

from footfall.errors import ConfigurationError, WriteError
from footfall.functions.clock import DateLike, as_day, day_of
from footfall.schemas import DATE, TEXT, TIMESTAMP
from footfall.session import create_empty_df, is_local_mode
from footfall.sources.scratch import materialize, create_scratch_dir

# Spark config prefix for the database settings: ``url``, ``connections``, and any Spark JDBC
# option, such as ``user`` and ``password``.
SETTING_PREFIX = "spark.footfall.jdbc."
_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 3
_EMBEDDED_DERBY_PROPERTIES = {
    # Avoid creating a log file in the working directory.
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    # Table-level locking serializes writers, which is far faster than contending for the last page.
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}


@dataclasses.dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table read and written with at most ``connections`` concurrent connections.

    Timestamps are stored in ``TIMESTAMP`` columns but transferred as strings, because JDBC would
    convert them using the JVM time zone. Column names use standard SQL quoting.
    """

    name: str
    url: str = dataclasses.field(repr=False)
    options: Mapping[str, str] = dataclasses.field(default_factory=dict, repr=False)
    connections: int = 4
    text_length: int = 32_000

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "DatabaseTable":
        """Return the table ``name`` in the database configured on the Spark session."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            raise ConfigurationError(
                f"set {SETTING_PREFIX}url to reach the table {name}"
            )
        url = options.pop("url")
        connections = options.pop("connections", cls.connections)
        return cls(name, url, options, int(connections))

    def replace(self, df: DataFrame) -> int:
        """Recreate the table with explicit column types, load ``df`` and return the row count.

        Each task commits independently, so a task retried after its commit writes duplicates.
        The row count is therefore verified in the database, and the load is retried on a mismatch.
        """
        string_casts = {
            name: col(name).cast("string") for name in self._text_types(df.schema)
        }
        # Materialize first so that the connection limit does not cap upstream parallelism.
        materialized_df = materialize(df.withColumns(string_casts), "outgoing")
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._create(df, "overwrite")
            n_written = self._send(materialized_df)
            if self.count(df.sparkSession) == n_written:
                return n_written
        raise WriteError(
            f"{self.name} does not hold the {n_written} rows that were sent to it"
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` atomically and exactly once via a staging table; return the row count."""
        return self._add(df, replacing=())

    def replace_days(self, df: DataFrame, days: Iterable[DateLike] = ()) -> int:
        """Delete existing rows for the dates in ``df`` and in ``days``, then insert ``df``."""
        df = materialize(df, "days")
        input_days = (
            df.select(day_of(_find_time_column(df.schema).name))
            .dropna()
            .distinct()
            .collect()
        )
        return self._add(
            df, replacing={*map(as_day, days), *(day for (day,) in input_days)}
        )

    def read(
        self, spark: SparkSession, schema: StructType, day: DateLike | None = None
    ) -> DataFrame:
        """Read all rows or one ``day``, range-partitioned on the first timestamp or date column."""
        options, predicates = self._options(), None
        if timestamp_columns := _get_columns_by_type(schema, TIMESTAMP):
            options["customSchema"] = ", ".join(
                f"{name} STRING" for name in timestamp_columns
            )
        if column := _find_time_column(schema):
            predicates = (
                self._day_ranges(column, day)
                if day
                else self._whole_ranges(spark, column)
            )
        df = spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )
        return df.select(*[col(field.name).cast(field.dataType) for field in schema])

    def count(self, spark: SparkSession) -> int:
        """Return the row count, computed in the database."""
        return int(self._ask(spark, "COUNT(*) AS n")[0])

    def _add(self, df: DataFrame, replacing: Iterable[DateLike]) -> int:
        staging = dataclasses.replace(self, name=_generate_unique_name(self.name))
        n_rows = staging.replace(df)
        self._create(df, "ignore")
        time_column = _find_time_column(df.schema)
        columns_sql = ", ".join(f'"{name}"' for name in df.columns)
        delete_predicates = [
            " OR ".join(self._day_ranges(time_column, day)) for day in replacing
        ]
        self._in_one_transaction(
            df.sparkSession,
            *[
                f"DELETE FROM {self.name} WHERE {predicate}"
                for predicate in delete_predicates
            ],
            f"INSERT INTO {self.name} ({columns_sql}) SELECT * FROM {staging.name}",
            f"DROP TABLE {staging.name}",
        )
        return n_rows

    def _text_types(self, schema: StructType) -> dict[str, str]:
        """Map each column transferred as a string to its storage type."""
        sql_types = {TEXT: f"VARCHAR({self.text_length})", TIMESTAMP: "TIMESTAMP_NTZ"}
        return {
            field.name: sql_types[field.dataType]
            for field in schema
            if field.dataType in sql_types
        }

    def _create(self, df: DataFrame, mode: str) -> None:
        column_types = self._text_types(df.schema)
        options = self._options()
        if column_types:
            options["createTableColumnTypes"] = ", ".join(
                map(" ".join, column_types.items())
            )
        create_empty_df(df.sparkSession, df.schema).write.jdbc(
            self.url, self.name, mode, options
        )

    def _send(self, df: DataFrame) -> int:
        # Spark binds null strings as CLOBs, which Derby rejects for the declared column types.
        # On Derby, group rows by which string columns are null and omit those from each insert.
        string_columns = (
            _get_columns_by_type(df.schema, TEXT) if ":derby:" in self.url else []
        )
        null_pattern = concat_ws(
            " ", *[when(col(name).isNull(), name) for name in string_columns]
        )
        group_counts = dict(df.groupBy(null_pattern).count().collect())
        for null_columns in group_counts:
            group_df = df.filter(null_pattern == null_columns).drop(
                *null_columns.split()
            )
            writer = group_df.coalesce(self.connections).write
            writer.jdbc(self.url, self.name, "append", self._options())
        return sum(group_counts.values())

    def _in_one_transaction(self, spark: SparkSession, *statements: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self._options())
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().executeUpdate(statement)
                conn.commit()
            finally:
                conn.rollback()

    def _day_ranges(self, column: StructField, day: DateLike) -> list[str]:
        start = as_day(day)
        if column.dataType == TIMESTAMP:
            start = dt.datetime.combine(start, dt.time())
        return self._ranges(f'"{column.name}"', start, start + dt.timedelta(days=1))

    def _whole_ranges(self, spark: SparkSession, column: StructField) -> list[str]:
        name = f'"{column.name}"'
        start, end = self._ask(spark, f"MIN({name}) AS lo, MAX({name}) AS hi")
        if start is None:
            return [f"{name} IS NULL"]
        null_or_out_of_range = (
            f"{name} IS NULL OR {name} < '{start}' OR {name} >= '{end}'"
        )
        return [*self._ranges(name, start, end), null_or_out_of_range]

    def _ranges(self, name: str, start: dt.date, end: dt.date) -> list[str]:
        bounds = {
            start + (end - start) * i / self.connections
            for i in range(self.connections + 1)
        }
        return [
            f"{name} >= '{low}' AND {name} < '{high}'"
            for low, high in pairwise(sorted(bounds))
        ]

    def _ask(self, spark: SparkSession, aggregates: str):
        query = f"(SELECT {aggregates} FROM {self.name}) answer"
        return spark.read.jdbc(self.url, query, properties=self._options()).first()

    def _options(self) -> dict[str, str]:
        defaults = {"batchsize": _JDBC_BATCH_SIZE, "fetchsize": _JDBC_BATCH_SIZE}
        if self.url.startswith("jdbc:postgresql:"):
            # Let the server implicitly cast strings to timestamps.
            defaults["stringtype"] = "unspecified"
        return defaults | dict(self.options)


def new_scratch_table(spark: SparkSession, prefix: str) -> DatabaseTable:
    """Return a uniquely named table in the configured database, for trial runs of a job.

    A local session with no database configured falls back to Spark's embedded Derby. Derby is only
    visible within its own process, so a cluster must configure an external database.
    """
    name = _generate_unique_name(prefix)
    if spark.conf.get(f"{SETTING_PREFIX}url", None) or not is_local_mode(spark):
        return DatabaseTable.from_settings(spark, name)
    for key, value in _EMBEDDED_DERBY_PROPERTIES.items():
        spark._jvm.System.setProperty(key, value)
    derby_dir = create_scratch_dir(spark, "derby").removeprefix("file:")
    return DatabaseTable(name, f"jdbc:derby:{derby_dir}/database;create=true")


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _find_time_column(schema: StructType) -> StructField | None:
    return next(
        (field for field in schema if field.dataType in (TIMESTAMP, DATE)), None
    )


def _get_columns_by_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]
