"""Errors that jobs raise for their callers to handle."""


class GridWeatherError(Exception):
    """Base class for all errors defined by this package."""


class InvalidArgument(GridWeatherError, ValueError):
    """A date, range or setting passed to a job is missing or malformed."""


class SchemaMismatch(GridWeatherError):
    """A write would change the schema of an existing table."""


class MissingTable(GridWeatherError):
    """A required table does not exist in the warehouse."""


class DuplicateKey(GridWeatherError):
    """A batch contains duplicate keys, so merging it would be ambiguous."""


class MissingDocuments(GridWeatherError):
    """A strict scan found feed days without a raw document."""


class UnreachableStorage(GridWeatherError):
    """Tasks cannot access a directory in which they must read or write files by path."""


class LoadFailed(GridWeatherError):
    """Some of the requested data could not be loaded."""


class ChecksFailed(GridWeatherError):
    """Data-quality checks found violations; ``failed`` lists those checks."""

    def __init__(self, failed):
        self.failed = tuple(failed)
        super().__init__("failed checks: " + ", ".join(map(str, self.failed)))
