"""Stream progress tracking, written with each batch to stay consistent with the output."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from ordermill.sources import folders
from ordermill.streaming.runner import Schedule


@dataclass(frozen=True)
class Extent:
    """Message count, latest timestamp in microseconds, and count with no matching customer."""

    messages: int = 0
    newest: int | None = None
    unmatched: int = 0

    def __add__(self, other: "Extent") -> "Extent":
        timestamps = [ts for ts in (self.newest, other.newest) if ts is not None]
        latest_ts = max(timestamps, default=None)
        return Extent(
            self.messages + other.messages, latest_ts, self.unmatched + other.unmatched
        )


class ProgressLog:
    """Stores the named stream's cumulative progress after each batch in its checkpoint folder."""

    def __init__(self, spark: SparkSession, schedule: Schedule, name: str):
        self._spark = spark
        self._folder = f"{schedule.checkpoints}/{name}/consumed"

    def write(self, batch_id: int, consumed: Extent) -> None:
        """Record a batch's progress. Retries read the same messages, so the first write wins."""
        folders.write_text_if_absent(
            self._spark, self._file(batch_id), json.dumps(asdict(consumed))
        )

    def after(self, batch_id: int) -> Extent | None:
        """Return cumulative progress up to and including a batch, or None if not yet recorded."""
        text = folders.read_text(self._spark, self._file(batch_id))
        return None if text is None else Extent(**json.loads(text))

    def before(self, batch_id: int) -> Extent:
        """Return cumulative progress before the given batch."""
        return self.after(batch_id - 1) or Extent()

    def latest(self) -> Extent:
        """Return cumulative progress as of the latest recorded batch."""
        files = folders.matching(self._spark, self._file("[0-9]*"))
        return self.before(
            1 + max((int(file.rsplit("/", 1)[1]) for file in files), default=-1)
        )

    def _file(self, batch_id: int | str) -> str:
        return f"{self._folder}/{batch_id}"
