"""How a job that works on several years or registers ends when some of them fail."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame


class JobFailed(RuntimeError):
    """Raised at the end of a job, after everything that could be stored was.

    ``status`` has a row for each year or register, failed or not. ``result``
    is what the job would have returned.
    """

    def __init__(self, problems: dict[str, str], status: DataFrame, result: Any = None):
        super().__init__("; ".join(f"{item}: {problem}" for item, problem in problems.items()))
        self.status = status
        self.result = status if result is None else result
