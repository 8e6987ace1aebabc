"""A history kept as numbered generations, each written once and never overwritten.

Layout under the store's root folder (on storage shared by all executors):

* ``generations/g=<n>-<attempt>/`` -- the Parquet files of generation ``n``
  (a retried write uses a new attempt folder; only the committed one counts);
* ``commits/g=<n>/`` -- one row for the committed generation ``n``: its number,
  the last run it includes, the runs it applied and the path of its files.

Runs that are merged together share files: their rows are written once, with the
run that first saw each and the run that closed it.  Each run is still a generation
of its own, whose commit says how many of these runs it includes.

A generation becomes visible only when its commit row exists, and the commit
row is written after the generation's files are complete.  A job that stops
half way therefore leaves the previous generation as the latest readable
one, and a job never overwrites the generation it reads.  The first
generation may point at an existing history (for example the saved history
of the monthly process) without copying it.

A generation is committed only on top of the one it was made from.  If another
job has committed in the meantime, the commit is refused, so no update is lost.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchtrail.operators.history import history_after
from watchtrail.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from watchtrail.sources.literal_rows import literal_rows

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("generation", T.LongType(), False),
        T.StructField("last_run", T.DateType(), True),
        T.StructField("runs", T.ArrayType(T.DateType()), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), True),
        T.StructField("after_runs", T.IntegerType(), True),  # null: the files hold this generation only
    ]
)


class SharedFiles(NamedTuple):
    """The history after the first ``after_runs`` of the runs that ``write_runs`` wrote to ``path``."""

    path: str
    after_runs: int


class StaleHistory(RuntimeError):
    """Another job has committed a newer generation; nothing was committed."""


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/commits"
        self._latest = None

    # -- reading -------------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(self.commits_path)
            )
        except Exception as exc:  # no commit written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest_commit(self, refresh: bool = False):
        """The newest commit row (generation, last_run, runs, path), or ``None``.

        The row this object last wrote or read is reused unless ``refresh``.
        """
        if self._latest is not None and not refresh:
            return self._latest
        commits = self._commits()
        if commits is None:
            return None
        rows = commits.orderBy(F.desc("generation")).limit(1).collect()
        self._latest = rows[0] if rows else None
        return self._latest

    def read(self, commit=None) -> DataFrame:
        commit = commit or self.latest_commit()
        if commit is None:
            return literal_rows(self.spark, HISTORY_SCHEMA, [])
        rows = self.spark.read.parquet(commit["path"])
        if commit["after_runs"] is not None:
            rows = history_after(rows, commit["after_runs"])
        return rows.select(*HISTORY_COLUMNS)

    def commit_before(self, run):
        """The newest commit whose runs are all earlier than ``run``, or ``None``."""
        commits = self._commits()
        earlier = commits and commits.filter(F.col("last_run") < F.lit(run)).orderBy(F.desc("generation")).limit(1).collect()
        return earlier[0] if earlier else None

    def last_run(self):
        c = self.latest_commit()
        return None if c is None else c["last_run"]

    # -- writing -------------------------------------------------------------
    def applied(self):
        """``(runs, sources)`` of every generation after the first: what jobs have applied."""
        commits = self._commits()
        if commits is None:
            return [], set()
        rows = commits.filter(F.col("generation") > 0).select("runs", "source").collect()
        runs = sorted({r for row in rows for r in (row["runs"] or [])})
        return runs, {row["source"] for row in rows if row["source"] is not None}

    def _commit(self, generation: int, last_run, runs, path: str, source=None, after_runs=None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (generation, last_run, list(runs), path, now, source, after_runs)
        commit = literal_rows(self.spark, COMMIT_SCHEMA, [row]).coalesce(1)
        folder = f"{self.commits_path}/g={generation:06d}"
        try:
            commit.write.mode("errorifexists").parquet(folder)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            newest = self.latest_commit(refresh=True)
            if newest is not None and newest["generation"] >= generation:
                raise StaleHistory(f"generation {generation} of {self.root} exists already") from exc
            commit.write.mode("append").parquet(folder)  # a stopped job left the folder without its row
        self._latest = Row(**dict(zip(COMMIT_SCHEMA.fieldNames(), row)))

    def seed(self, path: str, last_run) -> None:
        """Register an existing history folder as generation 0, without copying it."""
        if self.latest_commit() is None:
            self._commit(0, last_run, [], path)

    def _next(self) -> tuple[int, str]:
        """The number of the next generation and a fresh folder for its files."""
        prev = self.latest_commit()
        generation = 0 if prev is None else prev["generation"] + 1
        return generation, f"{self.root}/generations/g={generation:06d}-{uuid.uuid4().hex[:8]}"

    def write_runs(self, applied: DataFrame, n_runs: int) -> list[SharedFiles]:
        """Write an ``apply_runs`` result with run numbers once; return the history after each run, to commit with ``write``."""
        _, path = self._next()
        applied.write.mode("errorifexists").parquet(path)
        return [SharedFiles(path, k) for k in range(1, n_runs + 1)]

    def write(self, history: DataFrame | SharedFiles, runs, source: str | None = None) -> int:
        """Write ``history`` as the next generation, covering ``runs``; return its number.

        ``source`` names what produced it (for example a delivery), so a
        restarted job can tell what it has already applied.
        """
        runs = sorted(runs)
        prev = self.latest_commit()
        generation, path = self._next()
        after_runs = None
        if isinstance(history, SharedFiles):
            path, after_runs = history
        else:
            history.select(*HISTORY_COLUMNS).write.mode("errorifexists").parquet(path)
        # The latest run the history includes never moves backwards.
        known = [r for r in ([runs[-1]] if runs else []) + [None if prev is None else prev["last_run"]] if r is not None]
        last = max(known) if known else None
        self._commit(generation, last, runs, path, source, after_runs)
        return generation
