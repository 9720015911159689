"""Deployment configuration loaded from a TOML file: sources, store and settings."""

from __future__ import annotations

import datetime as dt
import os
import tomllib
from dataclasses import dataclass
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from listwright.config import Campaign, Rules, Run, Safeguards, Schedule
from listwright.plans.store import SHAREABLE_TABLES, Store
from listwright.sources import schemas
from listwright.sources.scan import (
    CatalogTable,
    Folder,
    Location,
    Source,
    WarehouseQuery,
)
from listwright.sources.warehouse import Warehouse, build_source, build_folder_sources
from listwright.sources.workbooks import Workbooks

_CONFIG_KEYS = ("store", "folder", "sources", "shared", "reimport_preferences")
_SETTINGS_CLASSES = {
    "rules": Rules,
    "safeguards": Safeguards,
    "campaign": Campaign,
    "schedule": Schedule,
}


class ConfigError(ValueError):
    """Raised when the config file has an invalid setting or is missing a required one."""


@dataclass(frozen=True)
class Installation:
    """Everything a job needs to run, apart from a Spark session."""

    sources: dict[str, Source]
    store_root: str
    run: Run
    shared: dict[str, str]
    reimport_preferences: bool

    @classmethod
    def load(cls, path: str, at: dt.datetime, *, test: bool = False) -> Installation:
        """Load a TOML config file, rejecting unknown keys so a mistyped safeguard is not ignored."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        shared = config.get("shared", {})
        if unknown_keys := (config.keys() - {*_CONFIG_KEYS, *_SETTINGS_CLASSES}) | (
            shared.keys() - SHAREABLE_TABLES
        ):
            raise ConfigError(f"{path}: unknown keys {', '.join(sorted(unknown_keys))}")
        try:
            settings = {
                name: settings_cls(**config.get(name, {}))
                for name, settings_cls in _SETTINGS_CLASSES.items()
            }
            run = Run(at, test, **settings)
            reimport = config.get("reimport_preferences", False)
            return cls(
                _parse_sources(config, run.rules),
                config["store"],
                run,
                shared,
                reimport,
            )
        except KeyError as missing_key:
            raise ConfigError(f"{path}: {missing_key} is not set") from missing_key
        except (TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the warehouse of input tables. Test mode uses test tables where configured."""
        return Warehouse(spark, self.sources, test=self.run.test)

    def store(self, spark: SparkSession) -> Store:
        """Return the store of job-managed tables. Test mode uses their test counterparts."""
        prod_warehouse = Warehouse(spark, self.sources)
        return Store(
            spark,
            self.store_root,
            prod_warehouse,
            shared=self.shared,
            test=self.run.test,
        )


def _parse_sources(config: dict[str, Any], rules: Rules) -> dict[str, Source]:
    sources = build_folder_sources(config["folder"]) if "folder" in config else {}
    for name, entry in config.get("sources", {}).items():
        if name not in schemas.TABLES:
            raise ValueError(f"there is no table {name}")
        if entry is False:
            sources.pop(name, None)
            continue
        settings = {
            key: entry.pop(key) for key in ("condition", "copy_first") if key in entry
        }
        if "test_twin" in entry:
            settings["test_twin"] = _parse_location(entry.pop("test_twin"), rules)
        sources[name] = build_source(name, _parse_location(entry, rules), **settings)
    return sources


def _parse_location(entry: dict[str, Any], rules: Rules) -> Location:
    match entry:
        case {"path": _}:
            return Folder(**entry)
        case {"table": name, **others} if not others:
            return CatalogTable(name)
        case {"workbooks": path, **others} if not others:
            return Workbooks(path, rules.request_sheet, rules.request_heading)
        case {"url": _}:
            # Expand ${NAME} in options from environment variables to keep secrets off disk.
            raw_options = entry.get("options", {}).items()
            options = {
                key: Template(str(value)).substitute(os.environ)
                for key, value in raw_options
            }
            return WarehouseQuery(**{**entry, "options": options})
    raise ValueError(
        f"a source is one of path, table, workbooks or url, not {', '.join(entry)}"
    )
