"""File-to-file flows: delimited itinerary and post files in, reshaped or merged tables out.

These are the batch programs a data team schedules: read the delivered files, reshape or
join them, and write the result for the next step. Each returns the written output read back
as a lazy DataFrame, so the caller sees exactly what the next step will read.

``null_value`` is the text that stands for NULL in the files (empty by default, as most
exporters write it). With the default, empty text and NULL cannot be told apart in CSV.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, StringType, StructField, StructType

from farelens.operators import itineraries, joins
from farelens.schemas import MERGED, MERGED_FULL, NORM, POSTS, PROFILES, RAW, SchemaMismatch, conform_schema
from farelens.sources import files


def read_itinerary_csv(spark: SparkSession, path: str, *, null_value: str = "", multi_line: bool = False,
                       sampling_ratio: float = 1.0) -> DataFrame:
    """Headed comma-separated itinerary files in any column order, checked against the schema.

    Types are inferred first; a missing column or one that holds values of an incompatible type,
    such as words for a number, raises ``SchemaMismatch``. The rows are then read with the declared
    types, so text stays as it is in the file (``0012``, ``2026-03-05T10:00:00``).
    """
    found = files.read_csv_inferred(spark, path, multi_line=multi_line, null_value=null_value, sampling_ratio=sampling_ratio)
    declared = {f.name: f for f in RAW.fields}
    doubtful = [f.name for f in found.schema.fields
                if f.name in declared and isinstance(f.dataType, StringType) and declared[f.name].dataType != f.dataType]
    if doubtful:  # a column without any value is inferred as text, too
        filled = found.agg(*[F.count(c).alias(c) for c in doubtful]).first()
        found = found.withColumns({c: F.lit(None).cast(declared[c].dataType) for c in doubtful if not filled[c]})
    conform_schema(found, RAW)
    as_declared = StructType([declared.get(f.name, StructField(f.name, StringType())) for f in found.schema.fields])
    return conform_schema(files.read_csv_typed(spark, path, as_declared, multi_line=multi_line, null_value=null_value), RAW)


WRONG_TYPE = "incompatible column"


def _typed(name: str, kind: DataType) -> Column:
    """A text column as its declared type; a word in a number or flag column ends the job. Numbers out of range become NULL."""
    text = F.col(name)
    if isinstance(kind, StringType):
        return text
    readable = F.lower(text).isin("true", "false") if isinstance(kind, BooleanType) else text.try_cast(
        "bigint" if isinstance(kind, IntegerType) else kind).isNotNull()
    wrong = F.raise_error(F.concat(F.lit(f"{WRONG_TYPE} {name}: '"), text, F.lit(f"' is no {kind.simpleString()};"))).cast(kind)
    return F.when(text.isNull() | readable, text.try_cast(kind)).otherwise(wrong).alias(name)


def parse_itinerary_csv(spark: SparkSession, path: str, *, null_value: str = "", multi_line: bool = False) -> DataFrame:
    """Headed itinerary files in any column order, parsed once: types are checked while the rows are read.

    A missing column raises ``SchemaMismatch`` at once. A value of an incompatible type ends the job that
    reads it, so a table that is being written does not appear; see ``checked``.
    """
    rows = files.read_csv_strings(spark, path, multi_line=multi_line, null_value=null_value)
    return conform_schema(rows, StructType([StructField(n, StringType()) for n in RAW.fieldNames()])).select(*[_typed(f.name, f.dataType) for f in RAW.fields])


@contextmanager
def checked() -> Iterator[None]:
    """Turn the failure of a job over ``parse_itinerary_csv`` rows of a wrong type into ``SchemaMismatch``."""
    try:
        yield
    except Exception as failure:
        wrong = re.search(f"{WRONG_TYPE} .*?;", str(failure), re.DOTALL)
        if wrong:
            raise SchemaMismatch(wrong[0].rstrip(";")) from failure
        raise


def segment_itinerary_files(spark: SparkSession, raw_path: str, out_path: str, *,
                            null_value: str = "", multi_line: bool = False) -> DataFrame:
    """Read itinerary CSV, segment it, and write the segmented table as Parquet.

    Arrays cannot travel in CSV, so the segmented table is written as Parquet, one file per
    input split; no shuffle is involved. ``multi_line`` is for text fields that hold newlines.
    Fails if ``out_path`` exists. Files with a value of a wrong type raise ``SchemaMismatch``, and nothing is written.
    """
    seg = itineraries.segment_itineraries(parse_itinerary_csv(spark, raw_path, null_value=null_value, multi_line=multi_line))
    with checked():
        files.write_table(seg, out_path, overwrite=False)
    return files.read_table(spark, out_path)


def normalize_itinerary_files(spark: SparkSession, raw_path: str, out_path: str, *, null_value: str = "",
                              multi_line: bool = False, single_file: bool = True) -> DataFrame:
    """Read itinerary CSV, normalize it and write one headed CSV file.

    Fails if ``out_path`` exists. ``single_file`` is for a downstream reader of one file; without
    it every partition is a file. ``multi_line`` is for text fields that hold newlines.
    """
    norm = itineraries.normalize_itineraries(parse_itinerary_csv(spark, raw_path, null_value=null_value, multi_line=multi_line))
    with checked():
        if single_file:
            files.write_csv_new(norm, out_path, null_value=null_value)
        else:
            files.write_csv_parallel(norm, out_path, overwrite=False, null_value=null_value)
    if single_file and multi_line:
        return files.read_csv_split(spark, out_path, NORM, null_value=null_value)
    return read_normalized_csv(spark, out_path, null_value=null_value, multi_line=multi_line)


def read_normalized_csv(spark: SparkSession, path: str, *, null_value: str = "", multi_line: bool = False) -> DataFrame:
    """The normalized itinerary CSV read back with its header and declared types."""
    return files.read_csv_typed(spark, path, NORM, null_value=null_value, multi_line=multi_line)


def clean_normalized_files(spark: SparkSession, norm_path: str, *, null_value: str = "", multi_line: bool = False) -> DataFrame:
    """Complete rows of a normalized CSV, dates and numbers retyped."""
    return itineraries.clean_normalized_itineraries(
        read_normalized_csv(spark, norm_path, null_value=null_value, multi_line=multi_line))


def read_posts_tsv(spark: SparkSession, path: str, *, null_value: str = "") -> DataFrame:
    """Tab-separated posts with the declared schema; bad fields become NULL."""
    return files.read_tsv_typed(spark, path, POSTS, null_value=null_value)


def read_profiles_tsv(spark: SparkSession, path: str, *, null_value: str = "") -> DataFrame:
    """Tab-separated profile records with the declared schema; bad fields become NULL."""
    return files.read_tsv_typed(spark, path, PROFILES, null_value=null_value)


def merge_post_files(spark: SparkSession, posts_path: str, profiles_path: str, out_path: str, *,
                     null_value: str = "") -> DataFrame:
    """Join post and profile TSV files, drop clashing columns, write headed CSV (replacing).

    The merged table is written one file per partition, so the write stays parallel.
    """
    merged = joins.merge_drop_clashes(read_posts_tsv(spark, posts_path, null_value=null_value),
                                      read_profiles_tsv(spark, profiles_path, null_value=null_value))
    files.write_csv_parallel(merged, out_path, overwrite=True, null_value=null_value)
    return files.read_csv_typed(spark, out_path, MERGED, multi_line=True, null_value=null_value)


def merge_post_files_full(spark: SparkSession, posts_path: str, profiles_path: str, out_path: str, *,
                          null_value: str = "") -> DataFrame:
    """Join post and profile TSV files keeping clashing columns prefixed; one new CSV file.

    Fails if ``out_path`` exists. Captions and bios may hold newlines.
    """
    merged = joins.merge_prefix_clashes(read_posts_tsv(spark, posts_path, null_value=null_value),
                                        read_profiles_tsv(spark, profiles_path, null_value=null_value))
    files.write_csv_new(merged, out_path, null_value=null_value)
    return files.read_csv_split(spark, out_path, MERGED_FULL, null_value=null_value)


def load_posts_latin1(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated post files in ISO-8859-1, as text columns named by the header."""
    return files.read_tsv_encoded(spark, path, "ISO-8859-1", multi_line=True)
