"""Readers and writers: text lines, tables of lines, SequenceFiles, generators."""

from linemill.sources.generate import generate_pairs, pair_text_lines
from linemill.sources.lines import read_lines, read_table, tag_source_file
from linemill.sources.sequence import read_sequence_file, write_sequence_file
from linemill.sources.sinks import write_by_column, write_kv_text, write_multi_format, write_single_text_file

__all__ = [
    "generate_pairs",
    "pair_text_lines",
    "read_lines",
    "read_sequence_file",
    "read_table",
    "tag_source_file",
    "write_by_column",
    "write_kv_text",
    "write_multi_format",
    "write_sequence_file",
    "write_single_text_file",
]
