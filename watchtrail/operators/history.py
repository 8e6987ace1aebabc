"""The version history: one row per distinct record version ever seen.

A version is one distinct value of the 23 snapshot columns before
``Rep_date``.  ``Rep_date`` is the run that first saw it, ``add_date`` the
first run of its entity-country pair, and ``removal_date`` the date the
monthly rule gave the pair when it went missing:

* the pair's ``last`` date is its newest ``Rep_date`` (the history keeps
  first-seen dates, so this is its newest version, not its last appearance);
* at the first run ``R`` where the pair is absent, every open row of the pair
  gets the earlier of ``R`` and the month-end after ``last``;
* a removal is never cleared: a pair that returns unchanged stays removed,
  one that returns changed gets an open row with its original add date.

``update_history`` applies one run.  ``apply_runs`` applies many runs in one
pass with the same result as applying them one by one: it finds each pair's
unbroken listings (islands of consecutive runs) and closes each version at
the end of the island in which it was first seen.

Skew: pair-level facts are computed with ``groupBy`` (partial aggregation
first) and joined back, never with a window over all rows of a pair, so a pair
holding a large share of versions is not gathered in one task.  Windows run
only over per-pair run numbers, at most one row per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtrail.functions.dates import next_month_end, removal_on_absence
from watchtrail.operators.differences import row_digest
from watchtrail.operators.runs import run_at, run_number
from watchtrail.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, PAIR, VERSION_COLUMNS
from watchtrail.session import work_folder
from watchtrail.sources.literal_rows import literal_rows


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def empty_history(spark) -> DataFrame:
    return literal_rows(spark, HISTORY_SCHEMA, [])


def stamp_run(snapshot: DataFrame, run_date) -> DataFrame:
    """Snapshot rows as history candidates: seen, and provisionally added, at the run."""
    r = _date(run_date)
    return snapshot.select(
        *VERSION_COLUMNS,
        r.alias("Rep_date"),
        F.lit(None).cast("date").alias("removal_date"),
        r.alias("add_date"),
    )


# The preferred row of a version is found with ``min`` over one long that
# orders (source or run number, Rep_date, removal date with nulls last):
# 22 bits per date (days from 1970 plus an offset, enough for every date from
# year 1 to 9999) and up to 19 bits for the source.  A ``min`` over a long keeps the aggregation hash-based with
# map-side partial aggregation; a ``min`` over a struct would force a sort
# of every version on all 23 columns.
_DAY_SHIFT = 22
_DAY_BITS = 1 << _DAY_SHIFT
_DAY_OFFSET = 1_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _day_code(d: Column, null_code: int) -> Column:
    return F.coalesce(F.datediff(d, _epoch()).cast("long") + _DAY_OFFSET, F.lit(null_code).cast("long"))


def _code_day(code: Column, null_code: int) -> Column:
    return F.when(code != null_code, F.date_add(_epoch(), (code - _DAY_OFFSET).cast("int")))


def pick_order(first: Column, rep_date: Column, removal_date: Column) -> Column:
    """One long whose minimum is the row a merge keeps for a version."""
    rep = _day_code(rep_date, 0)
    rem = _day_code(removal_date, _DAY_BITS - 1)
    return (first.cast("long") * _DAY_BITS + rep) * _DAY_BITS + rem


def _picked_dates(pick: Column) -> tuple[Column, Column]:
    """Rep_date and removal date of a ``pick_order``, by integer shifts and masks (exact for all 63 bits)."""
    mask = F.lit(_DAY_BITS - 1)
    return _code_day(F.shiftright(pick, _DAY_SHIFT).bitwiseAND(mask), 0), _code_day(pick.bitwiseAND(mask), _DAY_BITS - 1)


def pick_versions(df: DataFrame, first: str, extra=()) -> DataFrame:
    """One row per version with ``first`` (source or run), Rep_date and removal
    date of its preferred row: lowest ``first``, then earliest Rep_date, then
    earliest removal date with nulls last.  ``extra`` adds aggregates."""
    code = F.min(pick_order(F.col(first), F.col("Rep_date"), F.col("removal_date"))).alias("_pick")
    picked = df.groupBy(*VERSION_COLUMNS).agg(code, *extra)
    rep, removal = _picked_dates(F.col("_pick"))
    return picked.select(
        *VERSION_COLUMNS,
        F.shiftright(F.col("_pick"), 2 * _DAY_SHIFT).cast("int").alias(first),
        rep.alias("Rep_date"),
        removal.alias("removal_date"),
        *[e for e in picked.columns if e not in VERSION_COLUMNS and e != "_pick"],
    )


def keyed(df: DataFrame) -> DataFrame:
    """Rows that can enter the history: entity key and country both present."""
    return df.filter(F.col("Ent_num").isNotNull() & F.col("Country").isNotNull())


def update_history(history: DataFrame, snapshot: DataFrame, run_date, listed: DataFrame | None = None) -> DataFrame:
    """Merge one run's snapshot into a history, as the monthly process does.

    With ``listed``, the run's ``(Ent_num, Country)`` rows, the snapshot may leave
    out versions that the history has.
    """
    r = _date(run_date)
    if listed is not None:
        return _merge_changes(history, snapshot, r, listed)
    old = history.select(*HISTORY_COLUMNS).withColumn("_src", F.lit(0))
    new = stamp_run(snapshot, r).withColumn("_src", F.lit(1))
    union = keyed(old.unionByName(new))

    # One aggregation per version; the pair facts are rolled up from it, so
    # the snapshot join runs once and the pair roll-up reads one row per version.
    versions = pick_versions(
        union,
        "_src",
        extra=(
            F.max("Rep_date").alias("_v_last"),
            F.min(F.when(F.col("_src") == 0, F.col("add_date"))).alias("_v_orig"),
        ),
    )
    pair_facts = versions.groupBy(*PAIR).agg(
        F.max("_v_last").alias("_last"), F.min("_v_orig").alias("_orig")
    )
    versions = versions.drop("_v_last", "_v_orig").join(pair_facts, PAIR, "inner")

    # A version without stored rows belongs to a pair first seen now (its add
    # date is the run) unless the pair has stored rows, whose add date wins.
    return versions.select(
        *VERSION_COLUMNS,
        "Rep_date",
        removal_on_absence(F.col("_last"), F.col("removal_date"), r).alias("removal_date"),
        F.coalesce(F.col("_orig"), r).alias("add_date"),
    )


def _merge_changes(history: DataFrame, snapshot: DataFrame, r: Column, listed: DataFrame) -> DataFrame:
    """``update_history`` for a run that changes little of a large history.

    Only digests of versions are shuffled to find which ones the run adds or
    changes.  These are written first, so that the planner knows how few they are
    and needn't shuffle the stored rows to look them up.
    """
    digest = row_digest(VERSION_COLUMNS).alias("_digest")
    old = keyed(history).select(*HISTORY_COLUMNS, digest)
    new = keyed(stamp_run(snapshot, r)).select(*HISTORY_COLUMNS, digest)
    dates = [*PAIR, "_digest", "Rep_date", "removal_date", "add_date"]
    both = old.select(*dates, F.lit(0).alias("_src")).unionByName(new.select(*dates, F.lit(1).alias("_src")))
    versions = both.groupBy(*PAIR, "_digest").agg(
        F.min(pick_order(F.col("_src"), F.col("Rep_date"), F.col("removal_date"))).alias("_pick"),
        F.count(F.when(F.col("_src") == 0, 1)).alias("_stored"),
        F.min(F.when(F.col("_src") == 0, F.col("add_date"))).alias("_add"),
    )
    seen = both.select(*PAIR, "Rep_date", F.when(F.col("_src") == 0, F.col("add_date")).alias("_add"))
    present = keyed(listed).select(*PAIR, r.alias("Rep_date"), F.lit(None).cast("date").alias("_add"))
    pairs = seen.unionByName(present).groupBy(*PAIR).agg(F.max("Rep_date").alias("_last"), F.min("_add").alias("_orig"))
    rep, removal = _picked_dates(F.col("_pick"))
    closed, added = removal_on_absence(F.col("_last"), removal, r), F.coalesce("_orig", r)
    same = (F.col("_stored") == 1) & closed.eqNullSafe(removal) & added.eqNullSafe(F.col("_add"))
    path = f"{work_folder(history.sparkSession, 'merge')}/changes"
    versions.join(pairs, PAIR).filter(~same).select(
        "_digest", (F.col("_stored") > 0).alias("_old"), rep.alias("Rep_date"), closed.alias("removal_date"), added.alias("add_date")
    ).write.partitionBy("_old").parquet(path)
    changes = history.sparkSession.read.schema("_digest binary, Rep_date date, removal_date date, add_date date, _old boolean").parquet(path)

    amended, fresh = changes.filter("_old").drop("_old"), changes.filter("not _old").drop("_old")
    kept = old.join(amended, "_digest", "left_anti")
    changed = [rows.select(*VERSION_COLUMNS, "_digest").join(of, "_digest").dropDuplicates(["_digest"]) for rows, of in ((old, amended), (new, fresh))]
    return kept.unionByName(changed[0]).unionByName(changed[1]).select(*HISTORY_COLUMNS)


def apply_runs(
    history: DataFrame | None,
    snapshots: DataFrame,
    runs: Column,
    listed: DataFrame | None = None,
    with_run_numbers: bool = False,
) -> DataFrame:
    """Apply every run of the calendar ``runs`` to ``history`` in one pass.

    ``snapshots`` holds snapshot rows of any runs (``Rep_date`` is the run);
    rows of runs outside the calendar are ignored.  Every run must be later
    than all of ``history``'s ``Rep_date`` values (the normal catch-up case);
    ``history`` may be ``None`` for a backfill from nothing.  The calendar is
    a separate input because a run with no rows still closes open pairs.

    ``listed`` optionally gives the ``(Ent_num, Country, Rep_date)`` rows of
    the snapshots from a cheaper source (main and address lines only); by
    default they are taken from ``snapshots``.

    With ``with_run_numbers`` the result keeps ``_run`` (the calendar number
    of the run that first saw the version, 0 for stored rows) and
    ``_closed_at`` (the number of the run that gave it its removal date, null
    when stored or still open), from which ``history_after`` derives the
    history after any prefix of the calendar.
    """
    n_runs = F.size(runs)
    snap = keyed(stamp_run(snapshots, F.col("Rep_date")))
    snap = snap.withColumn("_run", run_number(F.col("Rep_date"), runs)).filter(F.col("_run") > 0)

    candidates = snap.select(*HISTORY_COLUMNS, "_run")
    if history is not None:
        old = keyed(history.select(*HISTORY_COLUMNS)).withColumn("_run", F.lit(0).cast("int"))
        candidates = old.unionByName(candidates.withColumn("_run", F.col("_run").cast("int")))
    else:
        candidates = candidates.withColumn("_run", F.col("_run").cast("int"))
    versions = pick_versions(candidates, "_run")

    # Per pair and run: present in the run, and whether a version was first seen there.
    if listed is None:
        seen = snap.select(*PAIR, "_run")
    else:
        seen = keyed(listed).select(*PAIR, run_number(F.col("Rep_date"), runs).alias("_run")).filter(F.col("_run") > 0)
    no_date, yes, no = F.lit(None).cast("date"), F.lit(True), F.lit(False)
    facts = seen.select(
        *PAIR, F.col("_run").cast("int").alias("_run"), no_date.alias("_h_last"), no_date.alias("_h_orig"), yes.alias("_listed"), no.alias("_new")
    )
    if history is not None:
        stored = keyed(history).select(*PAIR, F.lit(0).alias("_run"), "Rep_date", "add_date", yes, no)
        facts = facts.union(stored)
    firsts = versions.filter(F.col("_run") > 0).select(*PAIR, "_run", no_date, no_date, no, yes)
    timeline = (
        facts.union(firsts)
        .groupBy(*PAIR, "_run")
        .agg(F.max("_h_last").alias("_h_last"), F.min("_h_orig").alias("_h_orig"), F.max("_listed").alias("_listed"), F.max("_new").alias("_new"))
        .filter("_listed")
    )

    by_pair = Window.partitionBy(*PAIR)
    island = F.col("_run") - F.row_number().over(by_pair.orderBy("_run"))
    timeline = timeline.withColumns(
        {
            "_island": island,
            "_orig": F.coalesce(
                F.min("_h_orig").over(by_pair),
                run_at(runs, F.min(F.when(F.col("_run") > 0, F.col("_run"))).over(by_pair)),
            ),
            "_seen_date": F.when(F.col("_run") == 0, F.col("_h_last")).otherwise(
                run_at(runs, F.col("_run"))
            ),
        }
    )
    by_island = Window.partitionBy(*PAIR, "_island")
    timeline = timeline.withColumns(
        {
            "_end": F.max("_run").over(by_island),
            "_newest": F.max(
                F.when((F.col("_run") == 0) | F.col("_new"), F.col("_seen_date"))
            ).over(by_island),
        }
    )
    # Versions only need the runs that first saw one.  The run after the island's last
    # run is null when the island reaches the last run.
    timeline = timeline.filter((F.col("_run") == 0) | F.col("_new")).select(
        *PAIR,
        "_run",
        "_orig",
        "_end",
        F.when(F.col("_end") < n_runs, run_at(runs, F.col("_end") + 1)).alias("_gap"),
        "_newest",
    )

    out = versions.join(timeline, PAIR + ["_run"], "inner")
    closing = F.least(F.col("_gap"), next_month_end(F.col("_newest")))
    closed_at = F.when(F.col("removal_date").isNull() & F.col("_gap").isNotNull(), F.col("_end") + 1)
    extra = [F.col("_run"), closed_at.alias("_closed_at")] if with_run_numbers else []
    return out.select(
        *VERSION_COLUMNS,
        "Rep_date",
        F.coalesce(F.col("removal_date"), F.when(F.col("_gap").isNotNull(), closing)).alias(
            "removal_date"
        ),
        F.col("_orig").alias("add_date"),
        *extra,
    )


def history_after(applied: DataFrame, n_runs: int) -> DataFrame:
    """The history after the first ``n_runs`` runs of an ``apply_runs`` result.

    A version belongs to it when first seen by then; a removal given at a
    later run is still open.  Islands that close by run ``n_runs`` lie wholly
    inside the prefix, so their removal dates are the same as in the full
    result, and every pair's add date is fixed by its first run.
    """
    return applied.filter(F.col("_run") <= n_runs).select(
        *VERSION_COLUMNS,
        "Rep_date",
        F.when(
            F.col("_closed_at").isNull() | (F.col("_closed_at") <= n_runs), F.col("removal_date")
        ).alias("removal_date"),
        "add_date",
    )


def fold_runs(history: DataFrame, snapshots: DataFrame, run_dates, checkpoint=None) -> DataFrame:
    """Apply runs one at a time with ``update_history``; exact for any run order.

    ``run_dates`` is a short Python list of run dates (one per month).  The
    optional ``checkpoint`` callable persists each intermediate history (a
    written table in the shared folder) so the plan does not grow per run.
    """
    h = history
    for r in run_dates:
        snap = snapshots.filter(F.col("Rep_date") == _date(r))
        h = update_history(h, snap, r)
        if checkpoint is not None:
            h = checkpoint(h)
    return h
