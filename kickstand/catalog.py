"""The queries that can be run by name. Each is a function of a session and a warehouse folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.fines import queries as fine_queries
from kickstand.plans.fines import steps as fine_steps
from kickstand.plans.fleet import queries as fleet_queries
from kickstand.plans.models import queries as model_queries
from kickstand.plans.partners import queries as partner_queries
from kickstand.plans.partners import steps as partner_steps
from kickstand.plans.riders import queries as rider_queries
from kickstand.plans.warehouse import queries as warehouse_queries
from kickstand.plans.warehouse import steps as warehouse_steps

Query = Callable[[SparkSession, str], DataFrame]


def _collect_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


REPORTS = _collect_queries(
    fine_queries,
    partner_queries,
    rider_queries,
    fleet_queries,
    warehouse_queries,
    model_queries,
)
STEPS = _collect_queries(fine_steps, partner_steps, warehouse_steps)
QUERIES = {**REPORTS, **STEPS}
