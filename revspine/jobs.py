"""Registry of jobs by name. Each job takes a SparkSession and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from revspine.analytics import jobs as analytics
from revspine.audits import jobs as audits
from revspine.finance import jobs as finance
from revspine.incremental import jobs as incremental
from revspine.ingest import jobs as ingest
from revspine.models import jobs as models
from revspine.plans import jobs as plans
from revspine.prediction import jobs as prediction
from revspine.quality import jobs as quality
from revspine.reports import jobs as reports
from revspine.streaming import jobs as streaming

_MODULES = (
    plans,
    models,
    reports,
    quality,
    ingest,
    incremental,
    streaming,
    analytics,
    finance,
    audits,
    prediction,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
