"""Exceptions raised by the library."""


class TermgroveError(Exception):
    """Base class for termgrove exceptions."""


class SchemaError(TermgroveError):
    """An input table is missing a declared column."""


class VersionConflictError(TermgroveError):
    """Another job has already published the version that this one was about to write."""


class VersionExpiredError(TermgroveError):
    """The requested version has expired, and its files may have been deleted."""


class RequestRejectedError(TermgroveError):
    """A single import or delete request was rejected. ``status`` gives the reason."""

    def __init__(self, status: str, message: str):
        super().__init__(f"{status}: {message}")
        self.status = status


class IdCollisionError(TermgroveError):
    """A reused seed would generate an id that already exists."""
