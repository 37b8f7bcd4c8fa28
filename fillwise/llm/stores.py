"""Arrays and hash tables in shared storage that tasks write once and look up in place.

Where the shared folder is mounted on the workers, arrays are memory-mapped, so
a lookup reads only the pages it touches. From other stores an array is read
whole when it is first needed.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs


def save_array(path: str, values: np.ndarray) -> None:
    """Write ``values`` as the file ``path``, which appears when it is complete.

    A task that is run again writes the same values, so either file may stay.
    """
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0])
    temporary = f"{place}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(temporary, place)


@lru_cache(maxsize=64)
def load_array(path: str, dtype: str) -> np.ndarray:
    """The values of the file ``path``, memory-mapped where the store allows it.

    A worker keeps the last files open; their contents never change.
    """
    store, place = fs.FileSystem.from_uri(path)
    if not store.get_file_info(place).size:
        return np.zeros(0, dtype)
    mapped = isinstance(store, fs.LocalFileSystem)
    with pa.memory_map(place) if mapped else store.open_input_file(place) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def save_table(folder: str, part: int, keys: np.ndarray, **columns: np.ndarray) -> None:
    """Write a part of a hash table: 64-bit hashes and a number of four bytes for each in every column.

    Numbers are exact up to 2**24 and right to seven digits above.
    """
    order = np.argsort(keys)
    save_array(f"{folder}/{part}.keys", keys[order])
    for name, values in columns.items():
        save_array(f"{folder}/{part}.{name}", values[order].astype(np.float32))


def look_up(folder: str, parts: np.ndarray, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
    """The numbers of each key, each sought in its part of the table; 0 where the key is not there.

    ``keys`` are best in order, so that a part is read from front to back.
    """
    found = [np.zeros(len(keys)) for _ in columns]
    order = np.argsort(parts, kind="stable")
    numbers, begins = np.unique(parts[order], return_index=True)
    for part, rows in zip(numbers, np.split(order, begins[1:])):
        known = load_array(f"{folder}/{part}.keys", "uint64")
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
        hit = known[at] == keys[rows]
        for values, name in zip(found, columns):
            values[rows[hit]] = load_array(f"{folder}/{part}.{name}", "float32")[at[hit]]
    return found
