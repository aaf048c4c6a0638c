"""Exception types for failures that callers may want to handle separately."""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from farehouse.plans.publish import FileValidationResult


class FarehouseError(Exception):
    """Base class for errors that deliberately abort a job. The message gives the reason."""


class MissingFileError(FarehouseError):
    """A month's file has not arrived, or is still being written."""


class UnreadableFileError(FarehouseError):
    """A monthly file is truncated or corrupt."""


class NoValidTripsError(FarehouseError):
    """A file was rejected because no valid trips could be read from it."""

    def __init__(self, validation_result: FileValidationResult) -> None:
        super().__init__(validation_result)
        self.check = validation_result


class EmptyStagingError(FarehouseError):
    """Staging is empty, so loading the fact table would only delete data."""


class ReusedRunIdError(FarehouseError):
    """A run ID already logged for a file was reused with different rows, so it is not a retry."""


class ConvergenceError(FarehouseError):
    """An algorithm did not converge within the maximum number of iterations."""


class StorageError(FarehouseError):
    """Output could not be written or moved to its destination."""


class ConfigurationError(FarehouseError):
    """A setting is missing or conflicts with the stored state."""
