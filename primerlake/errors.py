"""Exceptions that jobs raise to their caller or scheduler."""


class LakeError(RuntimeError):
    """Base class for job failures. The message explains how to resolve the problem."""


class MissingInput(LakeError):
    """A required input table does not exist in the lake yet."""


class CheckFailed(LakeError):
    """The data failed a validation check that a job relies on."""


class ReconciliationError(CheckFailed):
    """The data read back after a write does not match the input."""


class NotConverged(LakeError):
    """An iterative method reached its iteration limit without converging."""
