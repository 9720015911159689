"""Source definitions: each table's location, expected schema, selected columns and row filter."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from listwright.functions.clock import to_utc_ntz
from listwright.functions.flags import column
from listwright.sources.scratch import materialize

# For each declared type, the other source types that can be cast to it losslessly.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


class Location(Protocol):
    """A location that a table can be read from."""

    def open(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class Folder:
    """A file or directory in a self-describing format, such as Parquet or ORC."""

    path: str
    format: str = "parquet"

    def open(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).load(self.path)


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session's catalog."""

    name: str

    def open(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class WarehouseQuery:
    """A SELECT statement run against a warehouse over JDBC.

    Unless the table is small, set ``split_by`` to a numeric or date partition column. Its range is
    then read over ``splits`` parallel connections, with nulls included in the first partition.
    """

    url: str = field(repr=False)
    sql: str
    split_by: str | None = None
    splits: int = 32
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(self, spark: SparkSession) -> DataFrame:
        if self.split_by:
            bounds_query = f"SELECT MIN({self.split_by}) lo, MAX({self.split_by}) hi FROM ({self.sql}) q"
            lower_bound, upper_bound = self._read(spark, bounds_query).first()
            if lower_bound is not None:
                partition_options = {
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self.splits,
                }
                return self._read(
                    spark, self.sql, partitionColumn=self.split_by, **partition_options
                )
        return self._read(spark, self.sql)

    def _read(
        self, spark: SparkSession, sql: str, **partition_options: object
    ) -> DataFrame:
        options = {
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **self.options,
            **partition_options,
        }
        return spark.read.format("jdbc").load(
            url=self.url, dbtable=f"({sql}) src", **options
        )


@dataclass(frozen=True)
class Source:
    """A configured input table.

    schema: the declared schema, as DDL.
    columns: the columns to select; defaults to all declared columns.
    condition: a filter predicate, which Spark pushes down to the scan where possible.
    test_twin: an alternative location to read in test mode.
    keep_undeclared: whether to keep undeclared columns, preserving the source column order.
    copy_first: whether to snapshot the table once to the shared checkpoint directory. This avoids
        repeated warehouse queries and ensures that every step of a run sees the same rows.
    """

    location: Location
    schema: str
    columns: tuple[str, ...] | None = None
    condition: str | Column | None = None
    test_twin: Location | None = None
    keep_undeclared: bool = False
    copy_first: bool = False

    def scan(
        self, spark: SparkSession, *, test: bool = False, verify: bool = True
    ) -> DataFrame:
        """Read the table, failing fast if it does not match the declared schema.

        With ``verify=False``, a ``Folder`` is assumed to have the declared schema, which avoids
        reading a file footer first.
        """
        declared_schema = StructType.fromDDL(self.schema)
        location = self.test_twin if test and self.test_twin else self.location
        if isinstance(location, Folder) and not verify and not self.keep_undeclared:
            df = (
                spark.read.format(location.format)
                .schema(declared_schema)
                .load(location.path)
            )
        else:
            df = conform_to_schema(location.open(spark), self.schema, str(location))
        available_columns = (
            df.columns if self.keep_undeclared else declared_schema.names
        )
        if missing_columns := [
            name for name in self.columns or () if name not in available_columns
        ]:
            raise SchemaMismatchError(
                f"{location} has no column {', '.join(missing_columns)}"
            )
        if self.condition is not None:
            df = df.filter(self.condition)
        selected_columns = list(self.columns or available_columns)
        if selected_columns != df.columns:
            df = df.select(*map(column, selected_columns))
        return materialize(df) if self.copy_first else df


def conform_to_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Apply the declared column names and types, preserving other columns and column order."""
    actual_fields = {actual.name.lower(): actual for actual in df.schema}
    errors, casts = [], {}
    for expected in StructType.fromDDL(schema):
        actual = actual_fields.get(expected.name.lower())
        if actual is None:
            errors.append(f"{expected.name} is missing")
        elif not _is_compatible_type(actual, expected):
            errors.append(
                f"{expected.name} is {_type_name(actual)}, not {_type_name(expected)}"
            )
        elif (actual.name, actual.dataType) != (expected.name, expected.dataType):
            casts[expected.name] = _cast_column(actual, expected)
    if errors:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def _type_name(struct_field: StructField) -> str:
    return struct_field.dataType.simpleString()


def _is_compatible_type(actual: StructField, expected: StructField) -> bool:
    return _type_name(actual) in {
        _type_name(expected),
        *_NARROWER_TYPES.get(_type_name(expected), ()),
    }


def _cast_column(actual: StructField, expected: StructField) -> Column:
    if (_type_name(actual), _type_name(expected)) == ("timestamp", "timestamp_ntz"):
        return to_utc_ntz(column(actual.name))
    return column(actual.name).cast(expected.dataType)
