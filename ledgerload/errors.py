"""Exceptions raised by ledgerload jobs."""

from __future__ import annotations


class LoadError(Exception):
    """Base class for all input and target errors raised by this package."""


class MissingTableError(LoadError):
    """A required table does not exist."""

    def __init__(self, name: str):
        super().__init__(f"table {name} does not exist")
        self.name = name


class UnfinishedRewriteError(LoadError):
    """A table is partway through a rewrite, so reading it would miss rows."""

    def __init__(self, name: str):
        super().__init__(
            f"table {name} is being rewritten; if that job has stopped, run it again"
        )
        self.name = name


class MissingFilesError(LoadError):
    """No input files were found at the expected path."""

    def __init__(self, path: str):
        super().__init__(f"no files at {path}")
        self.path = path


class MalformedFileError(LoadError):
    """An input file cannot be parsed because of a file-level error."""

    def __init__(self, path: str, fault: str):
        super().__init__(f"{fault} in {path}")
        self.path = path
        self.fault = fault


class RecordTooLongError(LoadError):
    """A record is too large for a task to hold safely, most likely because of two stray quotes."""

    def __init__(self, path: str, size: int):
        super().__init__(f"a record of {size} bytes in {path}")
        self.path = path


class RejectedRowsError(LoadError):
    """Rows were rejected in a load that does not allow rejects."""

    def __init__(self, name: str, count: int):
        super().__init__(f"{count} rows for {name} were rejected")
        self.count = count


class UnknownColumnsError(LoadError):
    """The input has columns missing from the target schema, so writing it would lose data."""

    def __init__(self, columns: list[str]):
        super().__init__(f"the target has no column named {', '.join(columns)}")
        self.columns = columns
