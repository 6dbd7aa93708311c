"""Numpy arrays in files that every worker can map into memory."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _open(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root) if "://" in root or root.startswith("file:") else (fs.LocalFileSystem(), root)


def write_array(root: str, name: str, values: np.ndarray) -> None:
    """Store an array under ``root``. A repeated attempt replaces the file as a whole, so readers never see half of one."""
    store, folder = _open(root)
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    store.move(part, f"{folder}/{name}")


def map_array(root: str, name: str, kind: str) -> np.ndarray:
    """Map a stored array read-only; one that was never stored is empty.

    Files of a mounted folder are mapped in place. Those of a remote store are
    first copied into an unnamed temporary file, which goes when the array does.
    """
    store, folder = _open(root)
    if not store.get_file_info(f"{folder}/{name}").size:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{folder}/{name}", dtype=kind, mode="r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{folder}/{name}") as source:
        while part := source.read(1 << 22):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, dtype=kind, mode="r")
