"""Entities that share an address or an alias, directly or through others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtrail.operators.components import components
from watchtrail.session import work_folder
from watchtrail.sources.tables import Feeds, read_table

PLACEHOLDER = "-"


def tells(text: Column) -> Column:
    """Whether a text says something: neither null, empty nor the source's placeholder."""
    return text.isNotNull() & (text != "") & ~text.startswith(PLACEHOLDER)


def shared_traits(entities: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each entity to the smallest one with the same address or alias.

    ``entities`` has ``Ent_num``, ``Address``, ``Locality``, ``Country`` and ``Alt_name``.  An
    office that serves very many entities gives one link for each, not one for each two.
    """
    address = F.struct(F.lit("address").alias("kind"), F.col("Address").alias("text"), "Locality", "Country")
    alias = F.struct(F.lit("alias").alias("kind"), F.col("Alt_name").alias("text"), F.lit(None).cast("string").alias("Locality"), F.lit(None).cast("string").alias("Country"))
    traits = F.array_compact(F.array(F.when(tells(F.col("Address")), address), F.when(tells(F.col("Alt_name")), alias)))
    holders = entities.select("Ent_num", F.inline(traits)).distinct()
    trait = ["kind", "text", "Locality", "Country"]
    first = holders.groupBy(*trait).agg(F.min("Ent_num").alias("first"), F.count("*").alias("holders")).filter("holders > 1")
    same = reduce(Column.__and__, [holders[c].eqNullSafe(first[c]) for c in trait])
    return holders.join(first, same).select(F.col("Ent_num").alias("a"), F.col("first").alias("b")).filter("a <> b").distinct()


def networks(entities: DataFrame) -> DataFrame:
    """Each entity's network: its smallest entity, and how many it has."""
    folder = work_folder(entities.sparkSession, "entities")
    entities.filter("Ent_num is not null").distinct().write.parquet(folder)
    entities = entities.sparkSession.read.parquet(folder)
    found = components(shared_traits(entities)).withColumnRenamed("id", "Ent_num")
    members = entities.select("Ent_num").distinct().join(found, "Ent_num", "left").withColumn("network", F.coalesce("component", "Ent_num"))
    sizes = members.groupBy("network").agg(F.count("*").alias("entities"))
    return members.join(sizes, "network").select("Ent_num", "network", "entities")


def entity_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Networks of entities that share an address or an alias, over all runs and addenda."""
    feeds = Feeds(spark, folder)
    traits = ["Address", "Locality", "Country", "Alt_name"]
    parts = [
        feeds.kept("main").select("Ent_num"),
        feeds.kept("address").select("Ent_num", *traits[:3]),
        feeds.kept("alias").select("Ent_num", "Alt_name"),
        read_table(spark, folder, "list_addenda").select("Ent_num", *traits),
    ]
    return networks(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts[1:], parts[0]))


ENTITY_NETWORKS_SQL = """
WITH RECURSIVE e AS (
  SELECT Ent_num, NULL AS Address, NULL AS Locality, NULL AS Country, NULL AS Alt_name FROM list_main WHERE SDN_name IS NOT NULL
  UNION SELECT Ent_num, Address, Locality, Country, NULL FROM list_address WHERE Add_num IS NOT NULL
  UNION SELECT Ent_num, NULL, NULL, NULL, Alt_name FROM list_alias WHERE Alt_num IS NOT NULL
  UNION SELECT Ent_num, Address, Locality, Country, Alt_name FROM list_addenda),
t AS (SELECT DISTINCT Ent_num, 'address' AS kind, Address AS x, Locality AS y, Country AS z FROM e
      WHERE Ent_num IS NOT NULL AND Address <> '' AND NOT starts_with(Address, '-')
      UNION SELECT DISTINCT Ent_num, 'alias', Alt_name, NULL, NULL FROM e
      WHERE Ent_num IS NOT NULL AND Alt_name <> '' AND NOT starts_with(Alt_name, '-')),
s AS (SELECT Ent_num, min(Ent_num) OVER (PARTITION BY kind, x, y, z) AS hub FROM t),
l AS (SELECT DISTINCT Ent_num AS a, hub AS b FROM s UNION SELECT DISTINCT hub, Ent_num FROM s),
r(Ent_num, reached) AS (
  SELECT DISTINCT Ent_num, Ent_num FROM e WHERE Ent_num IS NOT NULL
  UNION SELECT r.Ent_num, l.b FROM r JOIN l ON l.a = r.reached)
SELECT Ent_num, min(reached) AS network, count(*) AS entities FROM r GROUP BY Ent_num
"""
