"""Application errors raised by jobs, as distinct from Spark or storage failures."""


class ObsflowError(Exception):
    """Base class for application errors. The CLI logs the message and exits with a non-zero status."""


class ConfigurationError(ObsflowError):
    """A required setting is missing, unsafe, or inconsistent with existing output."""


class NoReadingsError(ObsflowError):
    """The archive contains no usable readings, so there is no series to write."""


class MissingResultError(ObsflowError):
    """A result folder is missing or contains no file with the expected name."""


class UnreadableResultError(ObsflowError):
    """A result file cannot be read or lacks a required column."""


class DatabaseTimeoutError(ObsflowError):
    """The database connection attempt timed out."""


class ReconciliationError(ObsflowError):
    """The two yearly series have no years in common, or their match rate is below the threshold."""
