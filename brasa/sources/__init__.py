"""Scans and sinks: landed tables, timeline responses, stage tables, snapshots, sheet and warehouse."""
