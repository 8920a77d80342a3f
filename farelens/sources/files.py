"""Readers and writers for the delimited files the itinerary and engagement data travel in.

All readers are lazy: they declare a relation and let Catalyst prune columns and push filters.
Readers with a declared schema skip the inference pass that an inferred read needs, which at
scale is a whole extra scan of the input.

Quoting follows RFC 4180 (a quote inside a field is doubled), leading and trailing spaces are
kept on write, and text fields may hold newlines, so files written here read back unchanged.
``multi_line`` must be set when fields may hold newlines; Spark then reads each file in one
task, so parallelism comes from the number of files: the writers here make one per partition by
default, and several of a very long partition. For one large file there is ``read_csv_split``.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from itertools import accumulate
from operator import xor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_QUOTING = {"quote": '"', "escape": '"'}
FILE_ROWS = 200_000  # most rows of one file where a table is written as many
COPY_BYTES = 1 << 26  # of one file, copied by one task: whole pages, as machines that share a folder may write no less


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table (file or directory)."""
    return spark.read.parquet(path)


def read_csv_inferred(spark: SparkSession, path: str, *, multi_line: bool = False,
                      null_value: str = "", sampling_ratio: float = 1.0) -> DataFrame:
    """Comma-separated files with a header and inferred types, malformed fields as NULL.

    Inference reads the input once before the query runs; ``sampling_ratio`` below 1 limits
    that pass. Prefer ``read_csv_typed`` with a declared schema for large inputs.
    """
    return spark.read.csv(path, header=True, inferSchema=True, mode="PERMISSIVE",
                          multiLine=multi_line, nullValue=null_value,
                          samplingRatio=sampling_ratio, **_QUOTING)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, *, sep: str = ",",
                   multi_line: bool = False, null_value: str = "") -> DataFrame:
    """Delimited files with a header bound to a declared schema by position.

    A field that does not parse becomes NULL, a short row is padded with NULL and extra fields
    are ignored; no row is dropped.
    """
    return spark.read.csv(path, schema=schema, sep=sep, header=True, mode="PERMISSIVE",
                          multiLine=multi_line, nullValue=null_value, **_QUOTING)


def read_csv_split(spark: SparkSession, path: str, schema: StructType, *, sep: str = ",", null_value: str = "") -> DataFrame:
    """``read_csv_typed`` with ``multi_line``, but many tasks share a large file.

    For files as the writers here leave them: records end with a line feed, and fields with quotes
    in them are quoted. A line feed after an odd number of quotes then lies inside a field. The
    quotes of every split are counted at once, before the query runs, so that each task knows
    whether its split starts inside a field.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={"textinputformat.record.delimiter": "\n"})
    odd = lines.mapPartitions(lambda split: [sum(line.count('"') for _, line in split) % 2]).collect()
    inside = list(accumulate(odd, xor, initial=0))

    def begun_earlier(number: int, split: Iterator[tuple[int, str]]) -> Iterator[tuple[int, str]]:
        """The lines with which a split ends the record of an earlier one."""
        quoted = inside[number]
        while quoted and (line := next(split, None)):
            yield number, line[1]
            quoted ^= line[1].count('"') % 2

    ends: dict[int, list[str]] = {}
    for number, line in lines.mapPartitionsWithIndex(begun_earlier).collect():
        ends.setdefault(number, []).append(line)

    def records(number: int, split: Iterator[tuple[int, str]]) -> Iterator[str]:
        quoted, record, header = inside[number], None, False
        for place, line in split:
            if not quoted:
                record, header = [], place == 0
            if record is not None:
                record.append(line)
            quoted ^= line.count('"') % 2
            if record and not quoted and not header:
                yield "\n".join(record)
        if quoted and record and not header:
            while quoted and number + 1 < len(odd):
                number += 1
                record += ends.get(number, [])
                quoted = sum(line.count('"') for line in ends.get(number, [])) % 2 == 0
            yield "\n".join(record)

    return spark.read.csv(lines.mapPartitionsWithIndex(records), schema=schema, sep=sep, mode="PERMISSIVE",
                          multiLine=True, lineSep="\n", nullValue=null_value, **_QUOTING)


def read_tsv_typed(spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = True,
                   null_value: str = "") -> DataFrame:
    """Tab-separated files with a header and a declared schema (see ``read_csv_typed``)."""
    return read_csv_typed(spark, path, schema, sep="\t", multi_line=multi_line, null_value=null_value)


def read_csv_strings(spark: SparkSession, path: str, *, sep: str = ",", encoding: str = "UTF-8",
                     multi_line: bool = False, null_value: str = "") -> DataFrame:
    """Delimited files with names from the header and every column a string."""
    return spark.read.csv(path, sep=sep, header=True, encoding=encoding, multiLine=multi_line, nullValue=null_value, **_QUOTING)


def read_tsv_encoded(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", *,
                     multi_line: bool = False) -> DataFrame:
    """Tab-separated text in a given character set, as string columns named by the header."""
    return read_csv_strings(spark, path, sep="\t", encoding=encoding, multi_line=multi_line)


def _writer(df: DataFrame, mode: str, sep: str, null_value: str):
    return (df.write.mode(mode)
            .option("header", True).option("sep", sep)
            .option("nullValue", null_value)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .options(**_QUOTING))


def write_csv_single(df: DataFrame, path: str, *, overwrite: bool = False, sep: str = ",",
                     null_value: str = "") -> None:
    """One headed part file in a new directory; fails if ``path`` exists unless ``overwrite``.

    In a folder that all machines mount (``file:``), each task writes its own rows, and then
    stretches of ``COPY_BYTES`` are copied to their place in the file. Other stores take a file
    from one writer only, so there a single task writes all rows. The file appears once all rows
    are worked out.
    """
    spark, mode = df.sparkSession, "overwrite" if overwrite else "errorifexists"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getScheme() != "file" or store.exists(target) and not overwrite:
        _writer(df.repartition(1), mode, sep, null_value).csv(path)
        return
    target = store.makeQualified(target).toUri().getPath()
    work = f"{target}-{uuid.uuid4().hex[:12]}"
    try:
        _writer(df, "errorifexists", sep, null_value).option("header", False).csv(f"file://{work}/rows")
        home = target if overwrite else f"{work}/table"
        _writer(df.limit(0), mode, sep, null_value).csv(f"file://{home}")
        _append_files(spark, f"{work}/rows", home)
        if not overwrite:
            os.rename(home, target)
    finally:
        shutil.rmtree(work, ignore_errors=True)


def _append_files(spark: SparkSession, rows: str, home: str) -> None:
    """Copy the part files of the folder ``rows``, in order, behind the header in the only one of ``home``."""
    (whole,), parts = (sorted(f"{folder}/{name}" for name in os.listdir(folder) if name.startswith("part-")) for folder in (home, rows))
    places = list(accumulate(map(os.path.getsize, parts), initial=os.path.getsize(whole)))
    os.remove(f"{home}/.{os.path.basename(whole)}.crc")  # the checksum of the header alone

    def copy(start: int) -> None:
        with open(whole, "r+b") as out:
            for part, place, end in zip(parts, places, places[1:]):
                first, last = max(start, place), min(start + COPY_BYTES, end)
                if first < last:
                    with open(part, "rb") as source:
                        source.seek(first - place)
                        out.seek(first)
                        for at in range(first, last, 1 << 20):
                            out.write(source.read(min(1 << 20, last - at)))

    starts = range(0, places[-1], COPY_BYTES)
    spark.sparkContext.parallelize(starts, len(starts)).foreach(copy)


def write_csv_parallel(df: DataFrame, path: str, *, overwrite: bool = True, sep: str = ",",
                       null_value: str = "") -> None:
    """One headed part file per partition and ``FILE_ROWS`` rows; replaces earlier output unless ``overwrite`` is off."""
    _writer(df, "overwrite" if overwrite else "errorifexists", sep, null_value).option("maxRecordsPerFile", FILE_ROWS).csv(path)


def write_csv_new(df: DataFrame, path: str, **kw) -> None:
    """A directory with one headed part file; fails if the path exists."""
    write_csv_single(df, path, overwrite=False, **kw)


def write_csv_overwrite(df: DataFrame, path: str, **kw) -> None:
    """A directory with one headed part file, replacing earlier output."""
    write_csv_single(df, path, overwrite=True, **kw)


def write_table(df: DataFrame, path: str, *, overwrite: bool = True) -> None:
    """A Parquet table, one file per partition."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
