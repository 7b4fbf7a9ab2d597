"""Exception types that callers may want to handle separately."""


class EpitallyError(Exception):
    """Base class for all epitally exceptions."""


class SourceColumnError(EpitallyError, ValueError):
    """A required source column is missing or duplicated in the input."""


class EmptySliceError(EpitallyError, ValueError):
    """No rows match the selected year and regions."""


class SizeLimitError(EpitallyError):
    """A lookup table that must fit in a single process exceeds its size limit."""


class ConcurrentCommitError(EpitallyError):
    """Another writer committed to the store while this write was in progress."""
