"""Exceptions raised by linkloom."""


class LinkloomError(Exception):
    """Base class for all linkloom exceptions."""


class SettingsError(LinkloomError, ValueError):
    """A setting or parameter is missing, out of range or inconsistent with stored state."""


class EmptyInputError(LinkloomError, ValueError):
    """A job aborted on empty input to avoid overwriting existing results with an empty table."""


class VerificationError(LinkloomError, RuntimeError):
    """The data read back from a table does not match the data written to it."""
