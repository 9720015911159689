"""Read a directory of Excel workbooks as a table.

Spark distributes the files across tasks. The xlsx format limits a sheet to about a million rows,
so each workbook fits in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.config import Rules
from listwright.sources import xlsx
from listwright.sources.files import Path
from listwright.sources.scratch import materialize
from listwright.sources.tables import literal_table

# Serialize the parser with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class Workbooks:
    """Reads the ``heading`` column of ``sheet`` from every workbook in a directory."""

    path: str
    sheet: str = Rules.request_sheet
    heading: str = Rules.request_heading

    def open(self, spark: SparkSession) -> DataFrame:
        """Parse each file once into rows of (``workbook``, ``sheet_name``, ``row_no``, ``email``).

        A workbook that cannot be read produces one row with no cell data and a ``problem`` code:
        ``no_sheet``, ``no_heading``, ``unreadable``, ``empty``, or ``hidden`` if its name starts
        with a dot or an underscore, since Spark skips such files.
        """
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.[xX][lL][sS][xX]"
        )
        parsed_df = _parse_workbooks(reader.load(self.path), self.sheet, self.heading)
        skipped_df = literal_table(
            spark, "workbook string, problem string", self._skipped(spark)
        )
        sheet_name = F.when(F.col("problem").isNull(), self.sheet).alias("sheet_name")
        combined_df = materialize(parsed_df).unionByName(
            skipped_df, allowMissingColumns=True
        )
        return combined_df.select("workbook", sheet_name, "row_no", "email", "problem")

    def _skipped(self, spark: SparkSession) -> Iterator[tuple[str, str]]:
        """Yield the path and reason for each workbook that Spark silently skips."""
        for file_path, size in Path(spark, self.path).file_sizes().items():
            if file_path.lower().endswith(".xlsx"):
                if file_path.rpartition("/")[2].startswith((".", "_")):
                    yield file_path, "hidden"
                elif not size:
                    yield file_path, "empty"


def _parse_workbooks(files_df: DataFrame, sheet_name: str, header: str) -> DataFrame:
    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    cells = xlsx.read_column_cells(content, sheet_name, header)
                    rows = [(path, row_no, text, None) for row_no, text in cells]
                except xlsx.WorkbookError as error:
                    rows = [(path, None, None, str(error))]
                yield pd.DataFrame(
                    rows, columns=["workbook", "row_no", "email", "problem"]
                )

    schema = "workbook string, row_no bigint, email string, problem string"
    return files_df.select("path", "content").mapInPandas(parse_batches, schema)
