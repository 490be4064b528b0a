"""Tables and arrays that a job keeps in the shared folder between its steps."""

from __future__ import annotations

import mmap
import os
import shutil
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from factorspark.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path)
    return fs.FileSystem.from_uri(uri)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array as a raw file; a repeated task replaces the file whole."""
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    store.move(draft, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    """Memory-map an array; from a remote store it is first copied to an unnamed local file.

    The system shares the mapped pages between all workers of a machine and
    drops them under memory pressure.  A missing file is an empty array.
    """
    store, path = _open(folder)
    info = store.get_file_info(f"{path}/{name}")
    if info.type == fs.FileType.NotFound or not info.size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        with open(info.path, "rb") as file:
            return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype)
    with tempfile.TemporaryFile(dir=os.environ.get("TMPDIR")) as copy, store.open_input_stream(info.path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.frombuffer(mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ), dtype)
