"""Sources and sinks: Parquet tables and delimited text files."""

from farelens.sources.files import (
    read_csv_inferred,
    read_csv_split,
    read_csv_strings,
    read_csv_typed,
    read_table,
    read_tsv_encoded,
    read_tsv_typed,
    write_csv_new,
    write_csv_overwrite,
    write_csv_parallel,
    write_csv_single,
    write_table,
)
from farelens.sources.tables import load_itineraries, load_posts, load_profiles, table_path

__all__ = [
    "read_csv_inferred", "read_csv_split", "read_csv_strings", "read_csv_typed", "read_table",
    "read_tsv_encoded", "read_tsv_typed", "write_csv_new", "write_csv_overwrite", "write_csv_parallel",
    "write_csv_single", "write_table",
    "load_itineraries", "load_posts", "load_profiles", "table_path",
]
