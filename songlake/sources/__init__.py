"""Sources: Parquet input tables and recursive JSON Lines scans with fixed schemas."""

from songlake.sources.json_scan import (
    corrupt_records,
    json_file_inventory,
    scan_file_sample,
    scan_log_json,
    scan_song_json,
)
from songlake.sources.tables import read_landing_files, read_listen_events, read_song_catalog

__all__ = [
    "corrupt_records",
    "json_file_inventory",
    "read_landing_files",
    "read_listen_events",
    "read_song_catalog",
    "scan_file_sample",
    "scan_log_json",
    "scan_song_json",
]
