"""Job cursors: the last processed id or revision time, kept beside the data.

Each save is one small file under a new name, moved into place when it is complete, so a
crash while saving leaves the previous cursor readable.  Loading takes the newest file.
Files go through Hadoop's file systems, so the folder may be in any store that Spark
reaches, and a save costs no Spark job.  Values are kept as text and typed by the caller.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class CursorStore:
    """A cursor saved as numbered files below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._last = 0

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}" if name else self.path)

    def load_text(self) -> str | None:
        if not self._files.exists(self._at("")):
            return None
        names = [s.getPath().getName() for s in self._files.listStatus(self._at(""))]
        saved = max((n for n in names if n.isdigit()), default=None)
        if saved is None:
            return None
        source = self._files.open(self._at(saved))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def save_text(self, value: str) -> None:
        """Versions are numbered by the time they are saved; one that this object saved
        before is removed."""
        before, self._last = self._last, max(time.time_ns(), self._last + 1)
        unfinished = self._at(f"_{self._last:020d}")
        target = self._files.create(unfinished, False)
        try:
            target.write(bytearray(value, "utf-8"))
        finally:
            target.close()
        if not self._files.rename(unfinished, self._at(f"{self._last:020d}")):
            raise OSError(f"could not save a cursor in {self.path}")
        if before:
            self._files.delete(self._at(f"{before:020d}"), False)

    def load_int(self, default: int) -> int:
        v = self.load_text()
        return int(v) if v is not None else default

    def save_int(self, value: int) -> None:
        self.save_text(str(int(value)))

    def load_time(self, default: datetime) -> datetime:
        v = self.load_text()
        if v is None:
            return default
        return datetime.fromisoformat(v)

    def save_time(self, value: datetime) -> None:
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        self.save_text(value.isoformat())
