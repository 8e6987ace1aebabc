"""Facts in the free-text remarks of entities."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.sources.tables import Feeds

SPACE = " \t\r\n"
LABELS = [
    "DOB", "POB", "nationality", "Gender", "Passport", "Website", "Registration Number",
    "Vessel Registration Identification", "MMSI", "Aircraft Model", "Aircraft Manufacture Date", "Linked To:",
]


def facts_in(text: Column, labels: list[str] = LABELS) -> Column:
    """Labels and values of a remark such as ``DOB 1 Jan 1960; nationality Iran.``, as an array of structs.

    Pieces end at semicolons; a full stop that ends the text is no part of its last piece.
    Of labels that begin alike, the longest counts.
    """
    pieces = F.transform(F.split(text, ";"), lambda piece: F.btrim(piece, F.lit(SPACE)))
    last = F.regexp_replace(F.element_at(pieces, -1), r"\.\z", "")
    pieces = F.concat(F.slice(pieces, F.lit(1), F.size(pieces) - 1), F.array(last))
    either = "|".join(re.escape(label) for label in sorted(labels, key=len, reverse=True))
    told = F.filter(pieces, lambda piece: piece.rlike(rf"\A(?:{either}) "))
    label = rf"(?s)\A({either}) .*"
    facts = F.transform(told, lambda piece: F.struct(F.regexp_extract(piece, label, 1).alias("label"), piece.alias("piece")))
    values = F.transform(facts, lambda f: F.struct(f["label"].alias("label"), F.btrim(F.substring(f["piece"], F.length(f["label"]) + 2, F.length(f["piece"])), F.lit(SPACE)).alias("value")))
    return F.filter(values, lambda f: f["value"] != "")


def remark_facts(spark: SparkSession, folder: str, labels: list[str] = LABELS) -> DataFrame:
    """What remarks and comments say about each entity, with the first, last and number of runs that show it."""
    feeds = Feeds(spark, folder)
    remarks = feeds.kept("main").select("Ent_num", "run_date", F.col("Remarks").alias("text"))
    comments = feeds.raw("comments").select("Ent_num", "run_date", F.col("Remarks_cont").alias("text"))
    texts = remarks.unionByName(comments).filter("Ent_num is not null and text is not null")
    facts = texts.select("Ent_num", "run_date", F.inline(facts_in(F.col("text"), labels)))
    return facts.groupBy("Ent_num", "label", "value").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"), F.count_distinct("run_date").alias("runs")
    )


REMARK_FACTS_SQL = f"""
WITH t AS (
  SELECT Ent_num, run_date, string_split(Remarks, ';') AS pieces FROM list_main WHERE SDN_name IS NOT NULL
  UNION ALL SELECT Ent_num, run_date, string_split(Remarks_cont, ';') FROM list_comments),
p AS (SELECT Ent_num, run_date, len(pieces) AS n, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS i
      FROM t WHERE Ent_num IS NOT NULL),
s AS (SELECT Ent_num, run_date, i = n AS final, trim(piece, E' \\t\\r\\n') AS piece FROM p),
c AS (SELECT Ent_num, run_date, CASE WHEN final AND ends_with(piece, '.') THEN piece[:-2] ELSE piece END AS piece FROM s),
f AS (SELECT Ent_num, run_date, label, trim(substr(piece, len(label) + 2), E' \\t\\r\\n') AS value
      FROM c JOIN (SELECT unnest({LABELS}) AS label) ON starts_with(piece, label || ' '))
SELECT Ent_num, label, value, min(run_date) AS first_run, max(run_date) AS last_run, count(DISTINCT run_date) AS runs
FROM f WHERE value <> '' GROUP BY ALL
"""
