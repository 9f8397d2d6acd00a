"""Direct file I/O from tasks, for byte-range reads and custom file names, which Spark's readers and writers lack.

Tasks use Arrow file systems, which support shared mounts, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Limit the Arrow batch size when each row holds a whole file; Python would otherwise receive thousands at a time.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI (with a scheme, not percent-encoded) to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def read_range(uri: str, offset: int, n_bytes: int) -> bytes:
    """Read up to `n_bytes` bytes from a file, starting at `offset`."""
    fs, path = locate(uri)
    with fs.open_input_file(path) as input_file:
        return input_file.read_at(n_bytes, offset)


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `uri` on success, so task failures and retries are safe."""
    fs, path = locate(uri)
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}"
    fs.create_dir(dirname(path))
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)
