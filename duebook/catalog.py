"""Registry of jobs that can be run by name.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also accept ``output``, the target warehouse directory, and default to scratch storage.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.models import anomalies, pricing, risk, segments
from duebook.plans import (
    arrears,
    balances,
    charges,
    customers,
    delinquency,
    lending,
    migration,
    repayments,
    schedule,
)
from duebook.quality import audits, health, parsing, profiles, sketches, structure
from duebook.streaming import ingest, signals, totals
from duebook.warehouse import (
    current,
    evolution,
    facts,
    gate,
    loans,
    publish,
    refresh,
    trace,
)

AREAS = {
    "Warehouse": (refresh, publish, gate, trace),
    "Incremental loads": (current, facts, loans, evolution),
    "Streaming": (ingest, totals, signals),
    "Delinquency and arrears": (delinquency, schedule, arrears, migration),
    "Loans, payments and customers": (
        lending,
        balances,
        repayments,
        charges,
        customers,
    ),
    "Data quality": (health, audits, parsing, structure, profiles, sketches),
    "Models": (risk, pricing, segments, anomalies),
}


def get_jobs_in_area(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs keyed by name, in definition order."""
    return {
        name: obj
        for module in AREAS[area]
        for name, obj in vars(module).items()
        if inspect.getmodule(obj) is module and _is_job(name, obj)
    }


def _is_job(name: str, obj: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(obj):
        return False
    signature = inspect.signature(obj)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS = {name: job for area in AREAS for name, job in get_jobs_in_area(area).items()}


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
