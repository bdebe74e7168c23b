"""A durable log of a build's completed jobs and the run in which each completed."""

from pyspark.sql import SparkSession

from vitalake.storage.files import create_marker, list_names

_STARTED = "started"
_RESUMED = "resumed"


class Journal:
    """An append-only log of empty `<run>.<event>` marker files, each created atomically.

    Opening a journal starts a new run. Unless it resumes, all earlier completions are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool):
        self._spark = spark
        self._folder = folder
        self.run = max((run for run, _ in self._events()), default=0) + 1
        self.record(_RESUMED if resume else _STARTED)

    def record(self, event: str) -> None:
        """Record an event for this run, usually the name of a completed job."""
        create_marker(self._spark, f"{self._folder}/{self.run}.{event}")

    def finished(self) -> dict[str, int]:
        """Map each job completed since the build's last fresh start to its run number."""
        events = self._events()
        start_run = max((run for run, event in events if event == _STARTED), default=0)
        job_events = (
            (run, event) for run, event in events if event not in (_STARTED, _RESUMED)
        )
        return {job: run for run, job in job_events if run >= start_run}

    def _events(self) -> list[tuple[int, str]]:
        markers = (
            name.partition(".") for name in list_names(self._spark, self._folder)
        )
        return sorted((int(run), event) for run, _, event in markers if run.isdigit())
