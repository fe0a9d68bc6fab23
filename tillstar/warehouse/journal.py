"""Track the progress of the latest load in a journal file stored alongside the star schema.

The five tables cannot be replaced atomically, and a full refresh reassigns every surrogate key. Between
the dimension and fact writes, old fact rows would silently join to the wrong dimension rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillstar.sources.files import read_text_file, write_text_file

STARTED = "started"
DIMENSIONS_WRITTEN = "dimensions-written"
COMPLETE = "complete"


@dataclass(frozen=True)
class LoadJournal:
    spark: SparkSession
    data_dir: str

    def record(self, load_id: str, status: str) -> None:
        write_text_file(self.spark, self._path, f"{load_id} {status}\n")

    @contextmanager
    def loading(self, load_id: str) -> Iterator[None]:
        """Mark the load as in progress so that reads are rejected. The marker remains if the block fails."""
        self.record(load_id, STARTED)
        yield
        self.record(load_id, COMPLETE)

    def progress(self, load_id: str) -> str | None:
        """Return the status of ``load_id``, or None if it is not the latest recorded load."""
        recorded_id, _, status = (
            (read_text_file(self.spark, self._path) or "").strip().partition(" ")
        )
        return status if recorded_id == load_id else None

    def require_consistent(self) -> None:
        """Raise if a load started but has not completed. A star schema with no journal is assumed consistent."""
        entry = read_text_file(self.spark, self._path)
        if entry is not None and not entry.strip().endswith(COMPLETE):
            raise RuntimeError(
                f"a load of the star in {self.data_dir} is running or was interrupted"
            )

    @property
    def _path(self) -> str:
        return f"{self.data_dir}/_load_progress"
