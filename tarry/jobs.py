"""Job registry and discovery."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tarry.plans import (
    audience,
    crowding,
    footfall,
    loading,
    movement,
    predictions,
    presence,
    privacy,
    radio,
    rebuilds,
    reports,
    sensors,
    sharing,
    tuning,
    upkeep,
)
from tarry.streaming import boards, intake, live, watches

Job = Callable[..., DataFrame]

JOB_MODULES = (
    radio,
    presence,
    loading,
    rebuilds,
    upkeep,
    privacy,
    reports,
    sharing,
    live,
    intake,
    boards,
    watches,
    tuning,
    sensors,
    footfall,
    crowding,
    audience,
    movement,
    predictions,
)


def discover_jobs(modules: Iterable[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name.

    A job is a public function that takes ``(spark, data_dir, ...)`` and is annotated to return a DataFrame.
    """
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }
