"""Exceptions raised for expected job failures."""


class RallylakeError(Exception):
    """Base class for all rallylake errors."""


class DeliveryError(RallylakeError):
    """A delivered source is missing, unreadable, empty or has an unsupported layout."""


class PublishError(RallylakeError):
    """Staged data cannot be published to the target table."""


class ConcurrentPublishError(PublishError):
    """Another writer published the table after this one read it."""


class MissingTableError(RallylakeError):
    """A required input table has not been published."""


class UpstreamError(RallylakeError):
    """The upstream layer has no usable run."""


class ReconciliationError(RallylakeError):
    """The written rows do not reconcile with the source rows."""


class ConvergenceError(RallylakeError):
    """A model fit did not converge within the iteration limit."""


class CheckCrashedError(RallylakeError):
    """A check failed to execute, so the validity of its data is unknown."""


class LogSchemaError(RallylakeError):
    """A declaration or append is incompatible with a log's schema. ``field`` names the offending field."""

    def __init__(self, log: str, field: str, reason: str):
        super().__init__(f"The field {field} of the log {log} {reason}")
        self.field = field
