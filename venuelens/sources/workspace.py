"""Stage tables in a shared work folder, written once and never deleted.

Each stage is written to a fresh attempt folder; a small commit marker names
the attempt that finished.  A reader takes the committed attempt, so a job
that stops half way leaves only an unreferenced attempt behind, and a rerun
resumes from the last committed stage instead of from raw input.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuelens.session import code_version, work_root

COMMIT_MARKER = "_COMMITTED"


class HadoopFiles:
    """Small file-system helper over the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        stream = self._fs(path).create(self._path(path), replace)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """(name, length, modification time) of the entries below ``path``, recursively."""
        fs = self._fs(path)
        out = []
        files = fs.listFiles(self._path(path), True)
        while files.hasNext():
            status = files.next()
            out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return sorted(out)


def _attempt_id() -> str:
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


class Workspace:
    """A folder of committed stage tables, models and stream checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def scoped(self, name: str, options: object) -> "Workspace":
        """A sub-workspace for stages that depend on ``options`` (keyed by their digest)."""
        digest = hashlib.sha1(repr(options).encode()).hexdigest()[:10]
        return Workspace(self.spark, self.path(f"{name}-{digest}"))

    # -- committed folders -------------------------------------------------
    def committed(self, name: str) -> str | None:
        """Folder of the committed attempt of ``name``, or None."""
        marker = self.path(name, COMMIT_MARKER)
        attempt = self.files.read_text(marker).strip() if self.files.exists(marker) else ""
        # A writer that stopped while committing leaves an empty marker, which counts as none.
        return self.path(name, attempt) if attempt else None

    def new_attempt(self, name: str) -> tuple[str, str]:
        attempt = _attempt_id()
        return attempt, self.path(name, attempt)

    def commit(self, name: str, attempt: str) -> str:
        marker = self.path(name, COMMIT_MARKER)
        if self.committed(name) is None:
            try:
                self.files.write_text(marker, attempt, replace=self.files.exists(marker))
                return self.path(name, attempt)
            except Exception:  # another writer created the marker first
                if self.committed(name) is None:
                    raise
        # Another writer committed first; keep its result.
        return self.committed(name)

    def build_once(self, name: str, build: Callable[[str], None]) -> str:
        """Run ``build(folder)`` unless ``name`` is committed; return the committed folder."""
        done = self.committed(name)
        if done is not None:
            return done
        attempt, folder = self.new_attempt(name)
        build(folder)
        return self.commit(name, attempt)

    # -- stage tables -------------------------------------------------------
    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """The committed Parquet stage ``name``, building and writing it if needed.

        The result is read back from storage, which cuts the lineage: later
        stages and lost executors restart from the written table.
        """

        def write(folder: str) -> None:
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(folder)

        return self.spark.read.parquet(self.build_once(name, write))


def _fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    base, files = data_dir.rstrip("/"), HadoopFiles(spark)
    digest = hashlib.sha1(base.encode())
    for path in [f"{base}/{name}.parquet" for name in tables] or [base]:
        for name, length, mtime in files.listing(path) if files.exists(path) else ():
            digest.update(f"{name}|{length}|{mtime}".encode())
    return digest.hexdigest()[:12]


def workspace_for(spark: SparkSession, data_dir: str, *tables: str) -> Workspace:
    """Workspace of what is derived from some ``tables`` of an input folder (from all its files if none is named).

    It is keyed by the code and by those tables' files, so nothing in it is
    rebuilt when another file arrives or changes.
    """
    root = work_root(spark)
    return Workspace(spark, f"{root}/venuelens-{code_version()}/{_fingerprint(spark, data_dir, tables)}")


class TrainingLog:
    """Which models each training of an input folder stored, oldest first; new files in the folder change nothing here."""

    def __init__(self, spark: SparkSession, data_dir: str, options: object):
        name = hashlib.sha1(repr((data_dir.rstrip("/"), options)).encode()).hexdigest()[:12]
        self.path = f"{work_root(spark)}/venuelens-{code_version()}/trainings-{name}"
        self.files = HadoopFiles(spark)

    def latest(self) -> str | None:
        """Folder of the models that the last training stored, or None."""
        entries = self.files.listing(self.path) if self.files.exists(self.path) else []
        # An entry is empty only while it is being written.
        folders = [self.files.read_text(name) for name, length, _ in entries if length]
        return folders[-1] if folders else None

    def record(self, folder: str) -> None:
        """Make ``folder`` the last training."""
        if self.latest() != folder:
            self.files.write_text(f"{self.path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", folder)
