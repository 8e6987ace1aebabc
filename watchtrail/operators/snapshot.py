"""One wide snapshot per run: main lines with their addresses, aliases and comments.

Per run and list, main lines left-join addresses on the entity key, the
result full-outer-joins aliases (an alias of an entity without a main line
keeps its key, other columns null), and that left-joins comments.  Lines without
a key match each other and nothing else.  Lines are kept byte for byte and
repeated lines multiply rows.  Joining on run, list and entity builds the
snapshots of many runs in the same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtrail.operators.runs import run_at, run_number
from watchtrail.schemas import FEED_COLUMNS, LIST_CATEGORIES, SNAPSHOT_COLUMNS
from watchtrail.sources.tables import Feeds

RUN_KEY = ["run_date", "list_name", "Ent_num"]
JOIN_KEY = ["_block", "list_name", "_key", "_no_key"]
RUNS_IN_BLOCK = 62  # runs whose bits fit in one positive long


def list_category(list_name: Column) -> Column:
    """``Program_cat`` of a list: SDN for ``sdn``, NSDN for ``cons``."""
    expr = None
    for name, label in LIST_CATEGORIES.items():
        expr = (F.when if expr is None else expr.when)(list_name == F.lit(name), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def _keyed(lines: DataFrame, columns, first_of: Column | None) -> DataFrame:
    """Lines with a key that is never null, so that lines without an entity match each other.

    ``_at`` has a bit for each run of its ``_block`` that holds the line.  Without
    ``first_of`` every run is a block of its own.
    """
    key = [F.coalesce(F.col("Ent_num"), F.lit(0)).alias("_key"), F.col("Ent_num").isNull().alias("_no_key")]
    if first_of is None:
        return lines.select(F.col("run_date").alias("_block"), "list_name", *key, *columns, F.lit(1).cast("long").alias("_at"))
    lines = lines.withColumn("_run", run_number(F.col("run_date"), first_of).cast("int")).filter("_run > 0")
    place = [F.expr(f"(_run - 1) div {RUNS_IN_BLOCK}").alias("_block"), F.expr(f"shiftleft(1L, (_run - 1) % {RUNS_IN_BLOCK})").alias("_at")]
    return lines.select("list_name", *key, *columns, *place)


def build_snapshot(feeds: Feeds, run_date=None, first_of: Column | None = None) -> DataFrame:
    """Snapshot rows of one run (``run_date``) or of every landed run (``None``).

    With ``first_of``, a calendar of runs, equal rows of these runs are joined
    once instead of run by run, and carry the first run that has them.  Most
    lines stay the same from run to run, so far fewer rows are shuffled.  A row
    comes at least once, and again for each further block of runs that has it.

    The outer joins become three inner joins, because adaptive execution can
    split a hot key on both sides of an inner join only.  One aggregation over
    the keys of all four feeds tells in which runs each feed holds a key.  Where
    a feed lacks it, a placeholder line with empty columns stands in.  An alias
    whose entity has no main line gets a placeholder main line that isn't
    ``_listed``, which keeps real address lines away from it.

    Comments attach first and aliases last, so the largest intermediate is
    produced by the last join.
    """
    lines = {kind: _keyed(feeds.kept(kind, run_date), columns[1:], first_of) for kind, columns in FEED_COLUMNS.items()}
    keys = [df.select(*JOIN_KEY, *[(F.col("_at") if k == kind else F.lit(0).cast("long")).alias(k) for k in lines]) for kind, df in lines.items()]
    held = reduce(DataFrame.unionByName, keys).groupBy(*JOIN_KEY).agg(*[F.bit_or(kind).alias(kind) for kind in lines])
    if first_of is not None:
        lines = {kind: df.groupBy(*[c for c in df.columns if c != "_at"]).agg(F.bit_or("_at").alias("_at")) for kind, df in lines.items()}

    def completed(kind, *lacking, marked=False):
        """The lines of a feed, and placeholders for the runs of each ``lacking`` (runs, ``_listed``)."""
        places = F.inline(F.array(*[F.struct(F.expr(runs).alias("_at"), F.lit(listed).alias("_listed")) for runs, listed in lacking]))
        placeholders = held.select(*JOIN_KEY, places).filter("_at != 0")
        both = lines[kind].withColumn("_listed", F.lit(True)).unionByName(placeholders, allowMissingColumns=True)
        return both if marked else both.drop("_listed")

    def matched(left, right, key):
        """Lines of one key that some run has in common."""
        pairs = left.join(right.withColumnRenamed("_at", "_other"), key)
        return pairs.withColumn("_at", F.col("_at").bitwiseAND(F.col("_other"))).filter("_at != 0").drop("_other")

    only_alias = ("alias & ~main", False)
    main = completed("main", only_alias, marked=True)
    comments = completed("comments", ("(main | alias) & ~comments", True))
    address = completed("address", ("main & ~address", True), only_alias, marked=True)
    alias = completed("alias", ("main & ~alias", True))
    out = matched(matched(matched(main, comments, JOIN_KEY), address, [*JOIN_KEY, "_listed"]), alias, JOIN_KEY)
    first = F.expr(f"_block * {RUNS_IN_BLOCK} + bit_count((_at & -_at) - 1) + 1") if first_of is not None else None
    return out.withColumns(
        {
            "Ent_num": F.when(~F.col("_no_key"), F.col("_key")),
            "Program_cat": list_category(F.col("list_name")),
            "Rep_date": F.col("_block") if first is None else run_at(first_of, first.cast("int")),
        }
    ).select(*SNAPSHOT_COLUMNS)


def entity_row_counts(feeds: Feeds) -> DataFrame:
    """Snapshot rows each entity produces per run and list, without building them.

    With m main, a address, l alias and c comment lines, the joins give
    ``x = m * max(a, 1)`` rows before aliases, then ``x * l`` (or ``x``, or ``l``
    when one side is empty), times ``max(c, 1)``.
    """
    # One union of the four feeds' keys and one aggregation: a single shuffle
    # with map-side combining, however many lines one entity has.
    parts = []
    for kind, name in (("main", "m"), ("address", "a"), ("alias", "l"), ("comments", "c")):
        flags = [F.lit(1 if n == name else 0).alias(n) for n in ("m", "a", "l", "c")]
        parts.append(feeds.kept(kind).select(*RUN_KEY, *flags))
    lines = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    joined = lines.groupBy(*RUN_KEY).agg(*[F.sum(n).alias(n) for n in ("m", "a", "l", "c")])
    x = F.col("m") * F.greatest(F.col("a"), F.lit(1))
    y = (
        F.when((x > 0) & (F.col("l") > 0), x * F.col("l"))
        .when(x > 0, x)
        .otherwise(F.col("l"))
    )
    return joined.select(*RUN_KEY, (y * F.greatest(F.col("c"), F.lit(1))).alias("rows"))


def listed_countries(feeds: Feeds, keep_list_name: bool = False) -> DataFrame:
    """``(run_date, Ent_num, Country)`` for every snapshot row with both present.

    A snapshot row carries a country only through an address line joined to
    a main line; aliases and comments only repeat such rows.  So presence
    comes from kept address lines whose run, list and entity have a kept
    main line, without building the alias product.
    """
    main_keys = feeds.kept("main").select(*RUN_KEY).distinct()
    address = feeds.kept("address").filter(F.col("Country").isNotNull())
    rows = address.join(main_keys, RUN_KEY, "left_semi")
    cols = ["run_date", "Ent_num", "Country"] + (["list_name"] if keep_list_name else [])
    return rows.select(*cols)
