"""Watchlist snapshots, version history and country panels on Spark.

A watchlist is published as periodic full snapshots of four feeds (main,
address, alias, comments) for two lists.  This package joins a run's feeds
into one wide snapshot, merges snapshots into a history of record versions
with add and removal dates, and turns that history into dense monthly
panels of levels, additions, removals and net change.
"""

__all__ = ["schemas"]
