"""Exceptions that indicate invalid input or configuration rather than a bug."""


class RowsieveError(ValueError):
    """Base class for errors that the CLI reports without a traceback."""


class InputError(RowsieveError):
    """Raised when an input does not exist or is missing required columns."""


class TooFewRowsError(RowsieveError):
    """Raised when the input has too few valid rows for a detector."""


class TooLargeError(RowsieveError):
    """Raised when an object such as a model or a list of category levels exceeds its size limit."""


class ConfigurationError(RowsieveError):
    """Raised when a setting required on a cluster is missing, or a job's settings conflict with its stored results."""
