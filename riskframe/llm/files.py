"""Binary files on the shared storage of a cluster, opened from tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import NativeFile, fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only once it is complete, so that a
    task that is stopped and run again leaves one whole file."""
    store, at = open_store(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    part = f"{at}.{uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, at)
