"""The result type returned by jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class JobResult(NamedTuple):
    """A job's main output as persisted, and the counts that it reports."""

    rows: DataFrame
    counts: dict[str, int]
