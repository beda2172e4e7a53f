"""Exceptions that abort a job."""

from __future__ import annotations


class AdtallyError(Exception):
    """Base class for all adtally exceptions."""


class ConfigError(AdtallyError):
    """A parameter, setting or configuration file is invalid."""


class CoercionError(AdtallyError):
    """A column contains values that cannot be cast according to its strict type tag."""

    def __init__(self, column: str, tag: str, row_count: int) -> None:
        super().__init__(
            f"{row_count} value(s) of column '{column}' do not fit type tag '{tag}'"
        )
        self.column = column
        self.tag = tag
        self.rows = row_count


class DuplicateKeyError(AdtallyError):
    """A batch contains duplicate keys for its target table, so an upsert would be ambiguous."""

    def __init__(self, table: str, keys: tuple[str, ...], duplicate_count: int) -> None:
        super().__init__(
            f"upsert into '{table}' refused: {duplicate_count} key(s) ({', '.join(keys)}) are repeated"
        )
        self.table = table
        self.repeated = duplicate_count


class DataLossError(AdtallyError):
    """Persisted data that a job depends on is missing, so continuing would give wrong results."""


class CheckError(AdtallyError):
    """A check in the verification report failed to execute."""

    def __init__(self, check: str, cause: Exception) -> None:
        super().__init__(f"check '{check}' failed: {cause}")
        self.check = check
