"""Exceptions raised by jobs. None of them leaves a table partially written."""


class CandlemillError(Exception):
    """Base class for all errors raised explicitly by this library."""


class InvalidArgumentError(CandlemillError, ValueError):
    """An asset class, model, stage or date argument is invalid."""


class MissingColumnsError(CandlemillError):
    """An input is missing columns declared in its table schema."""


class ConstraintViolationError(CandlemillError):
    """A batch would violate a table's key or not-null constraints."""


class ConcurrentWriteError(CandlemillError):
    """Another process modified the store while this one was preparing its commit."""


class MissingInputError(CandlemillError):
    """A required watch list, instrument snapshot or model version is missing."""


class TrainingError(CandlemillError):
    """The training data does not produce a usable model."""


class ConvergenceError(TrainingError):
    """The optimizer failed or reached its iteration limit, although an optimum may exist."""
