"""Helpers for matching result file names and extracting country codes from station ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import substring


@dataclass(frozen=True)
class FileRule:
    """Case-sensitive filter for paths that end with ``suffix`` and contain ``fragment``."""

    suffix: str
    fragment: str = ""

    def accepts(self, path: str) -> bool:
        """Check whether a single path matches the rule."""
        return path.endswith(self.suffix) and self.fragment in path

    def matches(self, path: Column) -> Column:
        """Return a boolean column indicating whether each path matches the rule."""
        return path.endswith(self.suffix) & path.contains(self.fragment)

    def __str__(self) -> str:
        return f"{self.fragment}*{self.suffix}"


ANY_CSV = FileRule(".csv")
PART_CSV = FileRule(".csv", "part-")


def country_code(station_id: Column) -> Column:
    """Extract the two-character country code prefix from a station id."""
    return substring(station_id, 1, 2)
