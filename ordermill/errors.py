"""Job exceptions and their process exit codes."""


class OrderJobError(Exception):
    """Base class for failures that the job operator is expected to handle."""

    exit_code = 1


class QualityGateError(OrderJobError):
    """The run published its artifacts, but rejected rows exceeded the configured threshold."""


class ReconciliationError(OrderJobError):
    """Summary totals do not match the source orders.

    Attributes:
        table: Parquet directory containing all mismatches, if there are too many for the message.
    """

    def __init__(self, message: str, table: str | None = None) -> None:
        super().__init__(message)
        self.table = table


class InputError(OrderJobError):
    """The input is missing, empty, not UTF-8 or not well-formed CSV."""

    exit_code = 2


class SchemaError(OrderJobError):
    """The input is missing a required column or has duplicate column names."""

    exit_code = 2


class SettingError(OrderJobError):
    """The Spark session is missing a required configuration setting."""

    exit_code = 2


class ExportError(OrderJobError):
    """Output could not be written. Previously published output remains current."""

    exit_code = 3
