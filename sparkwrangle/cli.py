"""Runs a job from the command line: ``sparkwrangle <job> data_dir=<folder> [key=value ...]``."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkwrangle import plans
from sparkwrangle.session import build_session
from sparkwrangle.sinks.datasets import write_on_conflict
from sparkwrangle.sources.database import Database
from sparkwrangle.sources.downloads import open_archived_body, open_url

Job = Callable[..., DataFrame]

# Passwords come from the environment, because command lines end up in process lists and logs.
DOWNLOAD_PASSWORD_VARIABLE = "SPARKWRANGLE_DOWNLOAD_PASSWORD"
_ARGUMENT_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "dt.date": dt.date.fromisoformat,
    "dt.datetime": dt.datetime.fromisoformat,
}
_CHOICES = {
    "bool": {"true": True, "false": False},
    "Opener": {"http": open_url, "archive": open_archived_body},
}


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the functions defined in the modules whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in ``sparkwrangle.plans``."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return collect_jobs(*map(importlib.import_module, module_names))


def parse_arguments(tokens: Sequence[str]) -> dict[str, str]:
    """Parse ``key=value`` tokens into a dict. Values may contain ``=``, and duplicate keys keep the last value."""
    if invalid_tokens := [token for token in tokens if "=" not in token]:
        raise ValueError(f"arguments must be key=value: {', '.join(invalid_tokens)}")
    return dict(token.split("=", 1) for token in tokens)


def _postgres_from_environment(db_name: str) -> Database:
    if missing := [
        variable
        for variable in ("PGHOST", "PGUSER", "PGPASSWORD")
        if variable not in os.environ
    ]:
        raise ValueError(
            f"a database needs the environment variables {', '.join(missing)}"
        )
    port = int(os.environ.get("PGPORT", "5432"))
    return Database.postgres(
        os.environ["PGHOST"],
        port,
        db_name,
        os.environ["PGUSER"],
        os.environ["PGPASSWORD"],
    )


def _parse_value(parameter: inspect.Parameter, raw_value: str) -> Any:
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name.endswith("Database"):
        return _postgres_from_environment(raw_value)
    if raw_value.lower() in _CHOICES.get(type_name, ()):
        return _CHOICES[type_name][raw_value.lower()]
    if type_name not in _ARGUMENT_PARSERS or parameter.name == "password":
        raise ValueError(
            f"{parameter.name} can't be given like that on the command line"
        )
    return _ARGUMENT_PARSERS[type_name](raw_value)


def convert_arguments(job: Job, arguments: Mapping[str, str]) -> dict[str, Any]:
    """Validate the arguments against the job's signature and convert them to the annotated types."""
    parameters = dict(inspect.signature(job).parameters)
    del parameters["spark"]
    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    }
    if not required <= set(arguments) <= set(parameters):
        raise ValueError(
            f"{job.__name__} needs {', '.join(sorted(required))} and takes {', '.join(parameters)}"
        )
    job_kwargs = {
        name: _parse_value(parameters[name], raw_value)
        for name, raw_value in arguments.items()
    }
    if "password" in parameters:
        job_kwargs["password"] = os.environ.get(DOWNLOAD_PASSWORD_VARIABLE, "")
    return job_kwargs


def _usage(jobs: Mapping[str, Job]) -> str:
    summaries = (
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in sorted(jobs.items())
    )
    return "\n".join([__doc__, *summaries]).replace("``", "")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job and write its output to ``result=<path>``, or show the first rows if no path is given.

    If the job name is missing or unknown, list the available jobs.
    """
    job_name, *tokens = (sys.argv[1:] if argv is None else argv) or [None]
    jobs = jobs or find_jobs()
    if job_name not in jobs:
        print(_usage(jobs))
        return 2 if job_name else 0
    try:
        arguments = parse_arguments(tokens)
        result_path = arguments.pop("result", None)
        job_kwargs = convert_arguments(jobs[job_name], arguments)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sparkwrangle").setLevel(logging.INFO)
    result_df = jobs[job_name](
        SparkSession.getActiveSession() or build_session(job_name), **job_kwargs
    )
    if result_path:
        print(write_on_conflict(result_df, result_path))
    else:
        result_df.show()
    return 0
