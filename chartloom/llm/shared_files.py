"""NumPy arrays in files on shared storage, written and memory-mapped by tasks."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import pyarrow.fs as pafs


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


def _uri(folder: str) -> str:
    """`file:/x`, as Hadoop writes it, as `file:///x`."""
    return "file:///" + folder[5:].lstrip("/") if folder.startswith("file:") else folder


def save_arrays(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write the arrays as one file that appears whole; a repeated task replaces it."""
    fs, path = _open(_uri(folder))
    fs.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(part, compression=None) as out:
        for array in arrays:
            np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
            out.write(b"\0" * (-out.tell() % 64))
    fs.move(part, f"{path}/{name}")


def map_arrays(folder: str, name: str) -> list[np.ndarray]:
    """Memory-map a file's arrays.  From storage that can't be mapped, the file is
    copied first, to a temporary file that goes with the process."""
    fs, path = _open(_uri(folder))
    if isinstance(fs, pafs.LocalFileSystem):
        file = open(f"{path}/{name}", "rb")
    else:
        file = tempfile.TemporaryFile()
        with fs.open_input_stream(f"{path}/{name}", compression=None) as source:
            while data := source.read(8 << 20):
                file.write(data)
    with file:
        size, arrays = file.seek(0, 2), []
        file.seek(0)
        while file.tell() < size:
            np.lib.format.read_magic(file)
            shape, _, kind = np.lib.format.read_array_header_1_0(file)
            at = file.tell()
            if int(np.prod(shape)):
                arrays.append(np.memmap(file, kind, "r", at, shape))
            else:
                arrays.append(np.zeros(shape, kind))
            at += int(np.prod(shape)) * kind.itemsize
            file.seek(at + -at % 64)
    return arrays
