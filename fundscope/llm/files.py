"""Intermediate tables and model files in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from fundscope.session import stored

__all__ = ["map_arrays", "rows_filtered", "shuffles_freed", "stored", "write_arrays"]


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within, Spark deletes a query's shuffle files as soon as the query ends, for jobs that store every step."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def rows_filtered(spark: SparkSession) -> AbstractContextManager[None]:
    """Within, a join shuffles few rows without a partner: Spark drops most by a Bloom filter of the other side's keys.

    The other side must be a table read with a comparison, and estimated at 1 GB or less.
    """
    sizes = "spark.sql.optimizer.runtime.bloomFilter."
    return _settings(spark, {f"{sizes}enabled": "true", f"{sizes}applicationSideScanSizeThreshold": "0", f"{sizes}creationSideThreshold": "1g"})


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """One file for each array below ``path``; a file appears whole or not at all, so a task may run twice."""
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    for name, array in arrays.items():
        part = f"{folder}/.{name}-{np.random.default_rng().integers(1 << 62):x}"
        with store.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(array).data if array.size else b"")
        store.move(part, f"{folder}/{name}.{array.dtype.str[1:]}")


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays below ``path``, none if it is missing: memory-mapped from a mounted folder, read once from any other store."""
    store, folder = fs.FileSystem.from_uri(path)
    found = {}
    for file in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        name, _, kind = file.base_name.rpartition(".")
        if not name:
            continue
        if not file.size:
            found[name] = np.empty(0, kind)
        elif isinstance(store, fs.LocalFileSystem):
            found[name] = np.memmap(file.path, kind, "r")
        else:
            with store.open_input_file(file.path) as source:
                found[name] = np.frombuffer(source.read_buffer(), kind)
    return found
