"""Typed sources and sinks: activity tables, API responses, snapshots, report documents."""
