"""CSV exports for the campaign service to import. A rerun supersedes the previous output."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.sources.csv_files import read_csv, write_csv
from listwright.sources.files import Path
from listwright.sources.versions import VersionedFolder

# Internal column names mapped to the headers the campaign service expects, in file order.
EDITORIAL_HEADERS = {
    "channel_type": "ChannelType",
    "address": "Address",
    "address_md5": "Attributes.md5",
    "include_id": "Attributes.includeId",
}
NEWSLETTER_HEADERS = {
    **EDITORIAL_HEADERS,
    "attribute": "Attributes.newsletter",
    "banner_img": "Attributes.tipo_usuario_img",
    "banner_url": "Attributes.tipo_usuario_url",
}


class EditorialExport(VersionedFolder):
    """A single CSV directory containing all subscribers."""

    def write(self, df: DataFrame, label: str | None = None) -> None:
        with self.new_version(label) as path:
            write_csv(df.select(*_alias_to_headers(EDITORIAL_HEADERS)), path)

    def read(self) -> DataFrame:
        return _read_export(self, list(EDITORIAL_HEADERS))


class NewsletterExports(VersionedFolder):
    """A CSV export partitioned into ``newsletter=<name>`` directories by a single write."""

    def write(
        self, df: DataFrame, newsletter_names: Iterable[str], label: str | None = None
    ) -> None:
        """Write the export, adding a header-only file for each listed newsletter with no rows."""
        with self.new_version(label) as path:
            write_csv(
                df.select("newsletter", *_alias_to_headers(NEWSLETTER_HEADERS)),
                path,
                "newsletter",
            )
            written_partitions = {
                unquote(name) for name in Path(self.spark, path).names()
            }
            for name in newsletter_names:
                if name and f"newsletter={name}" not in written_partitions:
                    empty_file = Path(
                        self.spark,
                        f"{path}/newsletter={_escape_partition_value(name)}/empty.csv",
                    )
                    empty_file.create(",".join(NEWSLETTER_HEADERS.values()) + "\n")

    def read(self) -> DataFrame:
        df = _read_export(self, [*NEWSLETTER_HEADERS, "newsletter"])
        return df.select("newsletter", *NEWSLETTER_HEADERS)


def _alias_to_headers(headers: dict[str, str]) -> list[Column]:
    return [F.col(name).alias(header) for name, header in headers.items()]


def _read_export(folder: VersionedFolder, column_names: list[str]) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in column_names)
    # Exports contain no nulls, so an empty field represents an empty string.
    return read_csv(folder.spark, folder.latest().path, schema).fillna("")


def _escape_partition_value(value: str) -> str:
    """Percent-encode ASCII punctuation, as Spark expects in partition directory names."""
    return re.sub(
        r"[^\w \x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", value
    )
