"""Old rows matched with the new rows that replaced them, against a search through all pairs."""

import datetime as dt
import random
from collections import defaultdict

from tests.conftest import data_dir
from watchtrail.operators import succession
from watchtrail.operators.succession import greedy_pairs, successions
from watchtrail.plans.reviews import snapshot_diff, version_succession
from watchtrail.schemas import SNAPSHOT_SCHEMA, VERSION_COLUMNS


def in_order(row):
    return [(value is not None, value) for value in row]


def all_pairs(old, new):
    """Matches found by going through all pairs, as rows."""
    old, new = sorted(old, key=in_order), sorted(new, key=in_order)
    pairs = sorted((-sum(a == b for a, b in zip(x, y)), i, j) for i, x in enumerate(old) for j, y in enumerate(new))
    olds, news, out = set(), set(), []
    for _, i, j in pairs:
        if i not in olds and j not in news:
            olds.add(i)
            news.add(j)
            out.append((old[i], new[j]))
    return out


def test_heap_finds_the_same_pairs_as_a_full_search():
    random.seed(8)
    for _ in range(300):
        rows = list({tuple(random.choice([None, "", "a", "b"]) for _ in range(4)) for _ in range(random.randrange(25))})
        cut = random.randrange(len(rows) + 1)
        old, new = rows[:cut], rows[cut:]
        assert [(old[i], new[j]) for i, j in greedy_pairs(old, new)] == all_pairs(old, new)


def test_successions_of_the_landed_runs(spark):
    folder = data_dir("odd")
    groups = defaultdict(lambda: ([], []))
    for row in snapshot_diff(spark, folder).filter("Ent_num is not null").collect():
        groups[row.run_date, row.Ent_num][row.change == "added"].append(tuple(row[c] for c in VERSION_COLUMNS))
    want = []
    for (run, entity), sides in groups.items():
        for old, new in all_pairs(*sides):
            differ = [(c, a and str(a), b and str(b)) for c, a, b in zip(VERSION_COLUMNS, old, new) if a != b]
            ids = [row[VERSION_COLUMNS.index(c)] for row in (old, new) for c in ("Add_num", "Alt_num")]
            want.append(repr((run, entity, *ids, *(list(x) for x in zip(*differ)))))
    found = sorted(repr(tuple(row)) for row in version_succession(spark, folder).collect())
    assert found == sorted(want) and len(want) > 100


def test_a_new_remark_on_every_row_needs_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(succession, "greedy_pairs", None)  # only rows without a partner get there
    types = {field.name: field.dataType for field in SNAPSHOT_SCHEMA}
    run = dt.date(2024, 5, 31)

    def row(change, remark, alias):
        return (run, change, *(1 if c == "Ent_num" else remark if c == "Remarks" else alias if c == "Alt_num" else None for c in VERSION_COLUMNS))

    rows = [row(change, remark, alias) for alias in range(500) for change, remark in (("removed", "old"), ("added", "new"))]
    schema = "run_date date, change string, " + ", ".join(f"{c} {types[c].simpleString()}" for c in VERSION_COLUMNS)
    found = successions(spark.createDataFrame(rows, schema)).collect()
    assert {(r.old_Alt_num, r.new_Alt_num) for r in found} == {(i, i) for i in range(500)} and len(found) == 500
    assert {(*r.changed, *r.old_values, *r.new_values) for r in found} == {("Remarks", "old", "new")}
