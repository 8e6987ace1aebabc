"""Which new row of an entity replaced which old one, when several change at once.

Removed and added rows of one group (an entity at one run) are matched one to one.
The pair with the most equal values goes first, ties to the smaller removed row and
then to the smaller added row, until one side is used up.

A correction that touches every row of an entity, such as a new remark, is matched
without looking at pairs.  Columns are taken in blocks that come from one feed.  If a
block has one value among the removed rows of a group and one among the added rows,
all pairs differ in it alike.  Then rows that agree in all other blocks have the most
equal values of all, and no row agrees so with two others.  One aggregation finds
them, however many rows the entity has.  What is left of each group, mostly the few
lines edited by themselves, is matched in Python, with the best free partner of each
row kept in a heap, so memory grows with the rows and not with their pairs.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from watchtrail.schemas import ADDRESS_COLUMNS, ALIAS_COLUMNS, COMMENTS_COLUMNS, MAIN_COLUMNS, VERSION_COLUMNS

GROUP = ["run_date", "Ent_num"]
BLOCKS = {
    "main": [*MAIN_COLUMNS[1:], "Program_cat"],
    "address": ADDRESS_COLUMNS[1:],
    "alias": ALIAS_COLUMNS[1:],
    "comments": COMMENTS_COLUMNS[1:],
}


def values_key(columns: list[str]) -> Column:
    """A hash of several values that tells null from any text."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull().cast("int"))])


def _match_plain(changes: DataFrame) -> DataFrame:
    """``old`` and ``new`` rows as structs: pairs that agree outside the blocks that changed throughout, and single rows."""
    keyed = changes.withColumns({f"_{name}": values_key(columns) for name, columns in BLOCKS.items()})
    sides = {side: F.col("change") == side for side in ("removed", "added")}
    ranges = [f(F.when(is_side, F.col(f"_{name}"))).alias(f"_{name}_{side}_{f.__name__}") for name in BLOCKS for side, is_side in sides.items() for f in (F.min, F.max)]
    single = {name: reduce(Column.__and__, [F.col(f"_{name}_{side}_min") == F.col(f"_{name}_{side}_max") for side in sides]) for name in BLOCKS}
    groups = keyed.groupBy(*GROUP).agg(*ranges).select(*GROUP, *[F.coalesce(same, F.lit(False)).alias(f"_{name}_single") for name, same in single.items()])
    # Groups without a removed or without an added row have nothing to match.
    both = changes.groupBy(*GROUP).agg(F.count_distinct("change").alias("n")).filter("n = 2").select(*GROUP)
    rest = F.concat_ws(",", *[F.when(~F.col(f"_{name}_single"), F.col(f"_{name}").cast("string")).otherwise("") for name in BLOCKS])
    row = F.struct(*VERSION_COLUMNS)
    paired = keyed.join(groups.join(both, GROUP), GROUP).groupBy(*GROUP, rest.alias("_rest")).agg(
        *[F.first(F.when(is_side, row), ignorenulls=True).alias(name) for name, is_side in zip(("old", "new"), sides.values())]
    )
    return paired.drop("_rest")


def greedy_pairs(old: list[tuple], new: list[tuple]) -> list[tuple[int, int]]:
    """Places of matched rows: most equal values first, then the smaller old, then the smaller new row."""

    def in_order(rows: list[tuple]) -> list[int]:
        return sorted(range(len(rows)), key=lambda i: [(value is not None, value) for value in rows[i]])

    olds, news = in_order(old), in_order(new)
    if not old or not new:
        return []
    numbers = [{value: i for i, value in enumerate(dict.fromkeys(column))} for column in zip(*old, *new)]
    codes = [np.array([[known[value] for known, value in zip(numbers, rows[i])] for i in order], np.int32) for rows, order in ((old, olds), (new, news))]
    free = np.ones(len(new), bool)

    def best(i: int) -> tuple[int, int, int]:
        equal = np.where(free, (codes[1] == codes[0][i]).sum(axis=1), -1)
        j = int(equal.argmax())
        return -int(equal[j]), i, j

    heap = [best(i) for i in range(len(old))]
    heapq.heapify(heap)
    pairs = []
    while heap and len(pairs) < len(new):
        _, i, j = heapq.heappop(heap)
        if free[j]:
            free[j] = False
            pairs.append((olds[i], news[j]))
        else:
            heapq.heappush(heap, best(i))
    return pairs


def _match_group(rows: pa.Table) -> pa.Table:
    """Match the rows of one group; each input row is an old or a new one."""
    old, new = (rows.filter(pc.is_valid(rows[side])) for side in ("old", "new"))
    pairs = greedy_pairs(*[[tuple(row.values()) for row in table[side].to_pylist()] for side, table in (("old", old), ("new", new))])
    places = [pa.array([pair[k] for pair in pairs], pa.int64()) for k in (0, 1)]
    return pa.table([old["run_date"].take(places[0]), old["Ent_num"].take(places[0]), old["old"].take(places[0]), new["new"].take(places[1])], schema=rows.schema)


def successions(changes: DataFrame) -> DataFrame:
    """One row per match: ids of both rows, and the names and values that ``changed``.

    ``changes`` has ``run_date``, ``change`` (``removed`` or ``added``) and the snapshot
    columns, each row at most once.  Rows without an entity are left out.
    """
    changes = changes.filter("Ent_num is not null")
    found = _match_plain(changes)
    schema = StructType([StructField(f.name, f.dataType, True) for f in found.schema])
    single = F.col("old").isNull() | F.col("new").isNull()
    matched = found.filter(~single).unionByName(found.filter(single).groupBy(*GROUP).applyInArrow(_match_group, schema))
    values = [F.struct(F.lit(c).alias("name"), F.col(f"old.{c}").cast("string").alias("old"), F.col(f"new.{c}").cast("string").alias("new")) for c in VERSION_COLUMNS]
    differ = F.filter(F.array(*values), lambda v: ~v["old"].eqNullSafe(v["new"]))
    return matched.withColumn("v", differ).select(
        *GROUP,
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in ("Add_num", "Alt_num")],
        F.col("v.name").alias("changed"),
        F.col("v.old").alias("old_values"),
        F.col("v.new").alias("new_values"),
    )
