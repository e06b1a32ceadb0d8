"""Fault injection that crashes a job during each of its writes in turn."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def run_with_crashes(job: Callable[[], DataFrame], output_dir: str) -> DataFrame:
    """Crash a job once per write to ``output_dir``, restarting it until it succeeds.

    Each crash simulates the worst case: all data files exist but the ``_SUCCESS`` marker does not.
    """
    original_write = DataFrameWriter.parquet
    crashed_writes = set()

    def write_and_crash(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        write_key = Path(path).parent, Path(path).name.partition("-")[2]
        if path.startswith(output_dir) and write_key not in crashed_writes:
            crashed_writes.add(write_key)
            Path(path, "_SUCCESS").unlink()
            raise SimulatedCrash

    with patch.object(DataFrameWriter, "parquet", write_and_crash):
        while True:
            previous_crash_count = len(crashed_writes)
            try:
                result = job()
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_writes) == previous_crash_count:
                    raise
            else:
                assert crashed_writes
                return result
