"""Plan checks: every query stays in built-in expressions, with no unpartitioned window."""

from __future__ import annotations

import inspect

import pytest

from aerolake import jobs
from aerolake.operators import readings
from tests import builders as b

# Workflows that write tables as they run; their plans are the stored reads.
WRITING = {"full_rebuild", "published_views", "pollution_only_refresh", "schema_init", "column_cleanup"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == "aerolake.jobs" and not n.startswith("_") and n not in WRITING)
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_and_no_global_window(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert "], [], [" not in line.replace(" ", "").replace("],[],[", "], [], ["), line


@pytest.mark.parametrize("step", [readings.flatten_readings, readings.parsed_readings])
def test_filters_reuse_the_resolved_fields_of_an_element(spark, step):
    raw = b.measurements(spark, [("A_1", 11, "pm25", {"results": [{"value": 1}]}, None)])
    plan = step(raw)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line and "parameter_code" in line]
    assert filters and not [line for line in filters if "from_json" in line]
