"""Plan checks: every job stays in JVM expressions (no Python UDF operator in its plan)."""

import importlib
import inspect
import pkgutil

import pytest

import opsframe.plans

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _jobs():
    found = []
    for info in pkgutil.iter_modules(opsframe.plans.__path__):
        module = importlib.import_module(f"opsframe.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"]:
                found.append((f"{info.name}.{name}", fn))
    return found


JOBS = _jobs()


def test_jobs_are_found():
    assert len(JOBS) > 70


@pytest.mark.parametrize("name, job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_operator_in_plan(spark, sf0001, name, job):
    out = job(spark, sf0001)
    df = out[0] if isinstance(out, tuple) else out
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS), name
