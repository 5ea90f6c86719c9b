"""Custom exceptions raised by jobs."""


class SchemaError(ValueError):
    """Raised when a table or batch does not match its declared schema."""


class DataQualityError(ValueError):
    """Raised when rows violate a data quality rule that the caller chose to enforce."""


class DatabaseUnavailableError(ConnectionError):
    """Raised when a connection to a relational database cannot be opened."""
