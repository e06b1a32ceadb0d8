"""Helpers for running jobs concurrently and with Spark config overrides."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from clientloom import settings

# Exercise the code paths meant for billions of rows with only a few hundred: auto-broadcast is
# disabled, a handful of rows makes a hot key, and each micro-batch reads a single file.
CONSTRAINED_CONFIG = {
    settings.SLICE_ROWS: "4",
    settings.FILES_PER_BATCH: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def run_concurrently(
    request: pytest.FixtureRequest, param_name: str, run_job: Callable
) -> dict[object, Future]:
    """Call ``run_job`` for each distinct value of ``param_name`` in the module's selected tests.

    Jobs on small tables spend most of their time waiting, so concurrency greatly reduces runtime.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    param_values = dict.fromkeys(test.callspec.params[param_name] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {value: pool.submit(run_job, value) for value in param_values}
