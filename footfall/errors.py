"""Exceptions raised for expected job failures."""


class FootfallError(Exception):
    """Base error for a job that cannot continue with the given data or configuration."""


class ConfigurationError(FootfallError):
    """A required setting is missing from the Spark session."""


class FeedError(FootfallError):
    """Feed data for a required date was not fetched or cannot be read."""


class ModelError(FootfallError):
    """There are no rows to fit on, no valid parameters or no saved model."""


class WriteError(FootfallError):
    """A table does not contain the rows that were written to it."""
