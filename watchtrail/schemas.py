"""Column lists and Spark schemas of the feeds, snapshots, histories and panels."""

from pyspark.sql import types as T

# Positional columns of the four feed files, in file order.
MAIN_COLUMNS = [
    "Ent_num", "SDN_name", "SDN_type", "Program", "Title", "Call_sign",
    "Vess_type", "Tonnage", "GRT", "Vess_flag", "Vess_owner", "Remarks",
]
ADDRESS_COLUMNS = ["Ent_num", "Add_num", "Address", "Locality", "Country", "Add_remarks"]
ALIAS_COLUMNS = ["Ent_num", "Alt_num", "Alt_type", "Alt_name", "Alt_remarks"]
COMMENTS_COLUMNS = ["Ent_num", "Remarks_cont"]

FEED_COLUMNS = {
    "main": MAIN_COLUMNS,
    "address": ADDRESS_COLUMNS,
    "alias": ALIAS_COLUMNS,
    "comments": COMMENTS_COLUMNS,
}
# Landed table of each feed kind.
FEED_TABLES = {
    "main": "list_main",
    "address": "list_address",
    "alias": "list_alias",
    "comments": "list_comments",
}
# The column whose absence marks a trailer or unreadable line: the second one.
SECOND_COLUMN = {kind: cols[1] for kind, cols in FEED_COLUMNS.items()}

LONG_COLUMNS = {"Ent_num", "Add_num", "Alt_num"}

# A version is one distinct value of these 23 columns.
VERSION_COLUMNS = (
    MAIN_COLUMNS
    + ADDRESS_COLUMNS[1:]
    + ALIAS_COLUMNS[1:]
    + COMMENTS_COLUMNS[1:]
    + ["Program_cat"]
)
SNAPSHOT_COLUMNS = VERSION_COLUMNS + ["Rep_date"]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + ["removal_date", "add_date"]
PAIR = ["Ent_num", "Country"]

PANEL_METRICS = ["levels", "additions", "removals", "change"]

# List name in the feeds and the category label it carries in the snapshot.
LIST_CATEGORIES = {"sdn": "SDN", "cons": "NSDN"}
LIST_NAMES = ["sdn", "cons"]

# File names of a complete delivery, one per list and feed kind.
FEED_FILE_SUFFIX = {"main": "main", "address": "add", "alias": "alt", "comments": "comments"}
EXPECTED_FILES = [
    f"{lst}_{FEED_FILE_SUFFIX[kind]}.csv" for lst in LIST_NAMES for kind in FEED_COLUMNS
]


def _field(name: str) -> T.StructField:
    if name in LONG_COLUMNS:
        return T.StructField(name, T.LongType(), True)
    if name in ("Rep_date", "removal_date", "add_date"):
        return T.StructField(name, T.DateType(), True)
    return T.StructField(name, T.StringType(), True)


def struct_of(columns) -> T.StructType:
    return T.StructType([_field(c) for c in columns])


SNAPSHOT_SCHEMA = struct_of(SNAPSHOT_COLUMNS)
HISTORY_SCHEMA = struct_of(HISTORY_COLUMNS)


def panel_schema(group: str = "Country") -> T.StructType:
    return T.StructType(
        [
            T.StructField(group, T.StringType(), True),
            T.StructField("Date", T.DateType(), True),
            T.StructField("yrqtr", T.StringType(), True),
            T.StructField("yrmon", T.StringType(), True),
        ]
        + [T.StructField(m, T.LongType(), True) for m in PANEL_METRICS]
    )
