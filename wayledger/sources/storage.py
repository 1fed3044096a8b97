"""Executor-side access to files listed by Spark. Imports nothing else from this package."""

import re
import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` to a filesystem (mounted, S3, GCS, Azure or HDFS) and a path within it."""
    uri = re.sub(r"^s3[an]:", "s3:", quote(path, safe=":/@"))
    return FileSystem.from_uri(f"file://{uri}" if uri.startswith("/") else uri)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Only the byte ranges that are read are fetched."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)
