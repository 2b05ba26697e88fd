"""Writing report files (``.xlsx``) from executors, one file per report.

The rows of a report reach one task in report order and go into the file as they come, so
a task holds one batch of rows whatever the report's length. Files go through ``pyarrow.fs``,
which reaches shared disks and cluster file systems alike, and appear once they are complete.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.sources import xlsx


def safe_name(value: Column, limit: int = 80) -> Column:
    """A file-name-safe form of an owner or dataset name ('unnamed' when empty)."""
    cleaned = F.btrim(F.regexp_replace(value, r"[^A-Za-z0-9._&-]+", "_"), F.lit("._")).substr(1, limit)
    return F.when(cleaned != "", cleaned).otherwise(F.lit("unnamed"))


def dataset_folder(dataset_id: Column) -> Column:
    """A folder name per dataset: readable, and unique through a short hash of the id."""
    return F.concat(safe_name(dataset_id), F.lit("-"), F.md5(dataset_id).substr(1, 8))


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears at ``path``, in a folder made for it, when the block ends well.

    Repeated attempts replace the file, so a task that runs twice leaves one.
    """
    if path.startswith("file:"):
        filesystem, place = pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    else:
        filesystem, place = pafs.FileSystem.from_uri(path)
    folder, name = place.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    part = f"{folder}/.{uuid4().hex}.{name}"
    try:
        with filesystem.open_output_stream(part) as out:
            yield out
    except BaseException:
        filesystem.delete_file(part)
        raise
    filesystem.move(part, place)


def write_reports(rows: DataFrame, sheet: str, labels: dict[str, str], order: Sequence[str]) -> DataFrame:
    """Write the rows of each ``path`` to a file there; lazily returns ``path`` and the ``written`` rows of each.

    ``labels`` gives the columns to write and their headings, in which ``{owner}`` stands for the report's ``owner``.
    """
    columns = ["path", "owner", *labels]

    def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in columns))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, report in groupby(each_row(batches), key=lambda row: row[0]):
            first = next(report)
            heading = [label.format(owner=first[1]) for label in labels.values()]
            with whole_file(path) as out:
                written = xlsx.stream_workbook(out, sheet, heading, (row[2:] for row in chain([first], report)))
            yield pa.RecordBatch.from_pydict({"path": [path], "written": [written]})

    placed = rows.repartition("path").sortWithinPartitions("path", *order)
    return placed.select(*columns).mapInArrow(write, "path string, written long")
