"""Exception types that callers can catch individually."""


class AirshedError(Exception):
    """Base class for all errors explicitly raised by this library."""


class NoDataError(AirshedError):
    """Raised when a step has no rows to process."""


class NoModelError(AirshedError):
    """Raised when a step requires a model that has not been stored."""


class SchemaError(AirshedError):
    """Raised when a table is missing required columns."""
