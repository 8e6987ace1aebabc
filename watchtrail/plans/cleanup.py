"""Which folders of a store nothing uses any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchtrail.sources.store_cleanup import unused_folders
from watchtrail.sources.tables import read_table


def store_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """History generations and panel exports without a commit or pointer, with their size.  Nothing is deleted."""
    return unused_folders(*(read_table(spark, folder, f"store_{name}") for name in ("files", "commits", "pointers")))


STORE_CLEANUP_SQL = r"""
WITH used AS (SELECT regexp_replace(unnest(folders), '/$', '') AS folder FROM store_commits
              UNION SELECT regexp_replace(folder, '/$', '') FROM store_pointers)
SELECT kind, regexp_replace(folder, '/$', '') AS folder, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(max(written_at) AS TIMESTAMP) AS last_written
FROM store_files
WHERE kind IN ('history', 'panel') AND regexp_replace(folder, '/$', '') NOT IN (SELECT folder FROM used WHERE folder IS NOT NULL)
GROUP BY ALL
"""
