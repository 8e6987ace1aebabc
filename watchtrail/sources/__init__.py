"""Readers and writers: landed feed tables, source-dialect CSV, history generations."""
