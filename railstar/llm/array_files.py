"""Files of named NumPy arrays that tasks write to shared storage and readers memory-map.

A file contains the 8-byte magic ``RSARRAY1``, the header length as a little-endian 64-bit integer,
a JSON header, and the arrays. The header lists each array's name, dtype and length in file order.
The header and every array are padded to a multiple of 8 bytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from railstar.sources.raw_files import resolve_filesystem

MAGIC = b"RSARRAY1"


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write ``arrays`` atomically, so task retries and duplicate attempts are safe."""
    filesystem, target_path = resolve_filesystem(path)
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    header = json.dumps(
        [(name, a.dtype.str, len(a)) for name, a in arrays.items()]
    ).encode()
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(MAGIC + len(header).to_bytes(8, "little"))
        for part in (np.frombuffer(header, np.uint8), *arrays.values()):
            file.write(np.ascontiguousarray(part))
            file.write(bytes(-part.nbytes % 8))
    filesystem.move(temp_path, target_path)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays in a locally mounted file, or read a remote file into memory."""
    filesystem, source_path = resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(source_path)
        if is_local
        else filesystem.open_input_file(source_path)
    ) as file:
        content = file.read_buffer()
    if content[:8].to_pybytes() != MAGIC:
        raise ValueError(f"{path} is not an array file")
    offset = 16 + int.from_bytes(content[8:16].to_pybytes(), "little")
    arrays = {}
    for name, dtype, length in json.loads(content[16:offset].to_pybytes()):
        offset += -offset % 8
        arrays[name] = np.frombuffer(content, dtype, length, offset)
        offset += arrays[name].nbytes
    return arrays
