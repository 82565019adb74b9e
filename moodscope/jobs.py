"""Registry of the named jobs, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodscope.plans import corpus_jobs, feed_jobs, log_jobs, model_jobs, quality_jobs, rejects, review_jobs, training_jobs
from moodscope.streaming import awaited, feed_stream, sessions

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every public job function ``(spark, root) -> DataFrame`` by name."""
    jobs: dict[str, Job] = {}
    for module in (log_jobs, review_jobs, quality_jobs, corpus_jobs, feed_jobs, rejects, training_jobs, model_jobs, feed_stream, sessions, awaited):
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
