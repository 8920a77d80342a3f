"""Send sorted arrays of hashed keys between tasks, and keep them as memory-mapped files.

A task packs the keys of a whole batch of texts into one row per part: an even share of the
64-bit hash range. Rows are few and large, so a shuffle moves little more than the keys, and no
part grows with how often a key occurs, since each batch sends a key once.
"""

from __future__ import annotations

import os
import urllib.parse
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelens.llm.wordhash import text_buffer
from farelens.session import new_work_dir

U64 = np.uint64


def part_count(spark: SparkSession) -> int:
    """As many parts as a shuffle has partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def part_bounds(parts: int) -> np.ndarray:
    """First key of each part of the 64-bit range."""
    return np.array([(i << 64) // parts for i in range(parts)], U64)


def pack(columns: list[np.ndarray], bounds: np.ndarray) -> pa.RecordBatch:
    """One row per part with the rows of ``columns``, whose first is sorted and holds the 64-bit keys.

    ``bounds``: the first key of each part. Bytes of equal weight stand together, so that leading
    zeros compress away.
    """
    cuts = np.r_[np.searchsorted(columns[0], bounds), len(columns[0])]
    full = np.flatnonzero(np.diff(cuts))
    blobs = [[np.ascontiguousarray(c[cuts[p]:cuts[p + 1]].view(np.uint8).reshape(-1, c.itemsize).T).tobytes()
              for p in full] for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)],
                                      ["part", *(f"c{i}" for i in range(len(columns)))])


def packed_schema(columns: int) -> str:
    return ", ".join(["part int", *(f"c{i} binary" for i in range(columns))])


def unpack(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of one packed column."""
    size = np.dtype(kind).itemsize
    pieces = [np.ascontiguousarray(np.frombuffer(b.as_buffer(), np.uint8).reshape(size, -1).T).view(kind).ravel()
              for b in column]
    return np.concatenate(pieces) if pieces else np.zeros(0, kind)


def new_store(spark: SparkSession, label: str) -> str:
    """A new folder under the session's checkpoint folder, as a path that every worker can open.

    Workers map its files into memory, so the checkpoint folder has to be mounted on all machines.
    """
    url = new_work_dir(spark, label)
    parsed = urllib.parse.urlparse(url)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"files to be memory-mapped need a mounted checkpoint folder, not {url}")
    path = urllib.parse.unquote(parsed.path)
    os.makedirs(path, exist_ok=True)
    return path


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array under its name; a repeated or competing task leaves the same whole file."""
    unfinished = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(unfinished, "wb") as out:
        np.save(out, values)
    os.replace(unfinished, os.path.join(folder, f"{name}.npy"))


class SortedStore:
    """Sorted 64-bit keys in one file per part, with arrays of values beside them, mapped on first use.

    ``sizes``: the number of keys of each part, if ranks among all keys are asked for.
    """

    def __init__(self, folder: str, bounds: np.ndarray, keys: str = "keys", values: tuple[str, ...] = (),
                 sizes: np.ndarray | None = None):
        self.folder, self.bounds, self.keys, self.values = folder, bounds, keys, values
        self.ahead = np.zeros(len(bounds), np.int64) if sizes is None else np.r_[0, np.cumsum(sizes)[:-1]]
        self.maps: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def array(self, name: str, part: int) -> np.ndarray:
        """One part of the keys or values; empty where none was written."""
        at = f"{name}-{part}"
        if at not in self.maps:
            path = os.path.join(self.folder, f"{at}.npy")
            self.maps[at] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, U64)
        return self.maps[at]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """For sorted keys: which are stored, their ranks, and their values (0 where a key is not stored)."""
        found, rank = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        out = [np.zeros(len(keys), np.int64) for _ in self.values]
        cuts = np.r_[np.searchsorted(keys, self.bounds), len(keys)]
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            stored = self.array(self.keys, part)
            if not len(stored):
                continue
            here = slice(cuts[part], cuts[part + 1])
            at = np.minimum(np.searchsorted(stored, keys[here]), len(stored) - 1)
            hit = stored[at] == keys[here]
            found[here], rank[here] = hit, np.where(hit, self.ahead[part] + at, 0)
            for values, name in zip(out, self.values):
                values[here] = np.where(hit, self.array(name, part)[at], 0)
        return found, rank, *out


def by_part(packed: DataFrame, merge, schema: str) -> DataFrame:
    """Apply ``merge(part, table)`` to all rows of each part."""

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        return merge(key[0].as_py(), table)

    return packed.groupBy("part").applyInArrow(merged, schema)


def text_batches(batches: Iterator[pa.RecordBatch], column: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text (or one row), without empty ones."""
    for batch in batches:
        offsets = text_buffer(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end
