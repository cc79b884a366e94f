"""Pipeline settings, loaded from arguments or a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from skyledger.sources.tables import Warehouse


@dataclass(frozen=True)
class Settings:
    """Run configuration. `years` lists the years to expect source files for and to filter reports by.

    `file_pattern` is a glob whose `{year}` placeholder expands to each of those years.
    `max_rows_per_file` limits rows for trial runs. Partially loaded files are reloaded on the next run.
    """

    landing_dir: str
    target_dir: str
    report_dir: str | None = None
    file_pattern: str | None = None
    years: Sequence[int] = ()
    max_rows_per_file: int | None = None

    @classmethod
    def load(cls, config_path: str | None = None, **overrides: Any) -> Settings:
        """Load settings from the config file's top-level keys and apply any overrides that are not None."""
        file_config = (
            tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
            if config_path
            else {}
        )
        config = file_config | {
            name: value for name, value in overrides.items() if value is not None
        }
        if not {"landing_dir", "target_dir"} <= config.keys():
            raise ValueError(
                "Name the landing and the target folder, as options or in the config file"
            )
        return cls(**config)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.target_dir, self.report_dir)
