"""Exceptions raised when a job's input is missing or invalid."""


class MissingInputError(FileNotFoundError):
    """A required input file is missing."""


class DataQualityError(ValueError):
    """The data fails a quality check enabled by the caller."""


class SchemaMismatchError(ValueError):
    """Tables that must share a schema have different columns."""
