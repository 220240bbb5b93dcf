"""Exceptions for user configuration errors, as opposed to cluster failures."""


class SpecError(ValueError):
    """A job cannot run as specified."""


class FieldError(SpecError):
    """A rule references a field that is missing or has an unsupported type."""


class UnreadableSource(SpecError):
    """A source is missing, empty, or in a format that a batch flow cannot read."""


class OverlappingPaths(SpecError):
    """A write would overwrite files that the same step still has to read."""


class UnwritablePath(SpecError):
    """A sink references a folder that cannot exist under the storage root."""
