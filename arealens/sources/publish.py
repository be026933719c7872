"""Small files that appear whole or not at all and never replace another."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` that holds ``text``; False if there is one already.

    The text is written beside it under another name first, so a writer that
    stops leaves no half file. Of several writers one succeeds: HDFS renames no
    file onto another, and a local disk, which would, links none onto another.
    On an object store, whose renames are copies, let one job write at a time.
    """
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(sc._jsc.hadoopConfiguration())
    store.mkdirs(target.getParent())
    draft = sc._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = store.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    try:
        if store.getUri().getScheme() == "file":
            os.link(draft.toUri().getPath(), target.toUri().getPath())
        elif store.exists(target):
            return False
        elif not store.rename(draft, target):
            if store.exists(target):
                return False
            raise OSError(f"cannot create {path}")
    except FileExistsError:
        return False
    finally:
        store.delete(draft, False)
    return True
