"""Read and write the CSV files exchanged with the warehouse and the campaign service.

Files are comma-separated UTF-8 with a header row. Embedded quotes are escaped by doubling.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from listwright.functions.flags import column
from listwright.sources.tables import StoredTable

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_CORRUPT_RECORD_COLUMN = "_uneven_row"
_QUOTED_FIELD = r'(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"'


class RejectedBatchError(ValueError):
    """Raised when a batch of files contains a malformed row. None of the batch is loaded."""


def write_csv(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write a new CSV directory, optionally partitioned by the given columns."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.partitionBy(*partition_columns).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_csv``. Empty values are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def bulk_load(table: StoredTable, path: str, label: str | None = None) -> None:
    """Atomically append staged files to a table in one pass, matching columns by position.

    Header names are ignored and short rows are padded with nulls. An extra field, an unclosed
    quote or an unparsable value raises ``RejectedBatchError`` with the reason and the file path.
    Passing a ``label`` makes the load idempotent.
    """
    if label and label in table.labels():
        return
    try:
        table.append(_read_typed_rows(table.spark, path, table.read().schema), label)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise RejectedBatchError(
            error.getMessageParameters()["errorMessage"]
        ) from error


def _read_typed_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # With an all-string schema, Spark marks a row as corrupt only if its field count is wrong.
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    raw_df = spark.read.schema(string_schema).options(**options).csv(path)

    unquoted = F.regexp_replace(_CORRUPT_RECORD_COLUMN, _QUOTED_FIELD, "")
    error_reason = F.when(unquoted.rlike('(^|,)"'), "quote left open").when(
        F.regexp_count(unquoted, F.lit(",")) >= len(schema),
        f"surplus field after the {len(schema)} declared ones",
    )
    for field in schema:
        raw_value = column(field.name)
        error_reason = error_reason.when(
            raw_value.isNotNull() & _parse_field(field).isNull(),
            F.concat(
                F.lit("unreadable value '"), raw_value, F.lit(f"' for {field.name}")
            ),
        )
    message = F.concat(error_reason, F.lit(" in "), F.col("_metadata.file_path"))
    validated_df = raw_df.filter(
        F.when(error_reason.isNull(), True).otherwise(F.raise_error(message))
    )
    return validated_df.select(
        *(_parse_field(field).alias(field.name) for field in schema)
    )


def _parse_field(field: StructField) -> Column:
    raw_value = column(field.name)
    if field.dataType == DateType():
        # A cast alone would accept "2024" or "2024-01-31 or so" as a date.
        raw_value = F.when(raw_value.rlike(r"\A\d{4}-\d\d-\d\d\z"), raw_value)
    return raw_value.try_cast(field.dataType)
