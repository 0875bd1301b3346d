"""Order validation, quarantine and revenue reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

from ordermill.errors import (
    ExportError,
    InputError,
    OrderJobError,
    QualityGateError,
    ReconciliationError,
    SchemaError,
)
from ordermill.model import DuplicatePolicy, RowLayout, RunSettings
from ordermill.plans.report_run import (
    RunResult,
    run_folder_report,
    run_report,
    run_table_report,
)
from ordermill.session import build_session
from ordermill.sinks.report_set import ReportFolder, current_set

__all__ = [
    "DuplicatePolicy",
    "ExportError",
    "InputError",
    "OrderJobError",
    "QualityGateError",
    "ReconciliationError",
    "ReportFolder",
    "RowLayout",
    "RunResult",
    "RunSettings",
    "SchemaError",
    "build_session",
    "current_set",
    "run_folder_report",
    "run_report",
    "run_table_report",
]

# Pickle task code by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
