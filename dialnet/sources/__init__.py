"""Readers and writers: raw tables, the seed export, text sinks, keyed tables."""

from dialnet.sources.tables import read_table, snapshot_scan, Tables
from dialnet.sources.seeds import parse_seed_lines, seed_line_rejects, latest_seed_per_phone
from dialnet.sources.sinks import write_lines, read_lines

__all__ = [
    "read_table", "snapshot_scan", "Tables", "parse_seed_lines", "seed_line_rejects",
    "latest_seed_per_phone", "write_lines", "read_lines",
]
