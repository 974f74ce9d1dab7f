"""Registry of all jobs, keyed by name.

A job is a function `job(spark, folder, **options)` that returns a DataFrame. `folder` contains its input tables.
The supported options are `lake_root` and `as_of`; see `wardlake.plans.run.RunContext`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake.models import forecasts, predictions
from wardlake.plans import (
    daily,
    database_load,
    gold,
    history,
    ingest,
    silver,
    snapshots,
    warehouse,
)
from wardlake.quality import audits, keys, profile
from wardlake.reports import admissions, beds, kpis, labs, patients, pharmacy
from wardlake.streaming import beds as live_beds
from wardlake.streaming import labs as live_labs
from wardlake.streaming import pharmacy as live_pharmacy

_JOB_MODULES = (
    ingest,
    silver,
    gold,
    warehouse,
    database_load,
    daily,
    snapshots,
    history,
    profile,
    keys,
    audits,
    kpis,
    admissions,
    beds,
    labs,
    pharmacy,
    patients,
    live_labs,
    live_pharmacy,
    live_beds,
    predictions,
    forecasts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getfullargspec(function).varkw == "options"
}
