"""Files that tasks write themselves, in any store, so that only finished attempts count.

A task writes each file under a temporary name of its own and returns a row for
it. Spark keeps the rows of one successful attempt per task; these rows are the
manifest. ``committed`` writes the manifest down and then moves its files to
their final names, which can be repeated without harm. Files of lost or
repeated attempts keep their temporary names and are never read.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import staged


@contextmanager
def new_file(folder: str):
    """An output stream and the temporary name it writes to."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = f"{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(f"{path}/{name}") as out:
        yield out, name


def open_file(folder: str, name: str):
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_stream(f"{path}/{name}", compression=None)


def move(folder: str, old: str, new: str) -> None:
    """Give a file its final name, unless an earlier try already has."""
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{old}").type == fs.FileType.File:
        store.move(f"{path}/{old}", f"{path}/{new}")
    elif store.get_file_info(f"{path}/{new}").type != fs.FileType.File:
        raise FileNotFoundError(f"{folder}/{old}")


def committed(files: DataFrame, folder: str) -> DataFrame:
    """Run the job behind ``files`` and give its files their names.

    ``files`` has a row per written file with its ``temporary`` and final
    ``name``. Returns the manifest, which outlives the job.
    """
    manifest = staged(files, "manifest")

    def run(batches):
        for batch in batches:
            for old, new in zip(*(c.to_pylist() for c in batch.columns)):
                move(folder, old, new)
            yield pa.RecordBatch.from_arrays([batch.column(1)], ["name"])

    moved = manifest.select("temporary", "name").mapInArrow(run, "name string")
    if moved.agg(F.count("name")).first()[0] != manifest.count():
        raise RuntimeError("not every file of the manifest was moved")
    return manifest.drop("temporary")
