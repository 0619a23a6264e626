"""Readers and writers: Parquet tables, text files, key/value text output and
stored tables that later runs merge into."""

from textcalc.sources.files import list_files, read_corpus, read_lines, read_numbered_lines
from textcalc.sources.sinks import (
    read_pairs,
    read_lines_in_file_order,
    write_pairs,
    write_sorted_pairs,
)
from textcalc.sources.stored import BatchLog
from textcalc.sources.tables import read_table
from textcalc.sources.workspace import new_job_folder

__all__ = [
    "BatchLog",
    "list_files",
    "new_job_folder",
    "read_corpus",
    "read_lines",
    "read_lines_in_file_order",
    "read_numbered_lines",
    "read_pairs",
    "read_table",
    "write_pairs",
    "write_sorted_pairs",
]
