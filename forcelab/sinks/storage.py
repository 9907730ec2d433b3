"""Named files on shared storage, written from tasks.

Folders may be plain paths or URIs (``file:/``, ``hdfs://``, ``s3://`` ...).
A file is written under a temporary name beside its target and then renamed
into place, so it is either absent or complete, and a retried or speculative
task only replaces it with the same bytes.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``location`` and the path within it."""
    local = re.fullmatch(r"file:/+(.*)", location)
    if local:
        return fs.LocalFileSystem(), "/" + local[1]
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:/", location):
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), os.path.abspath(location)


@contextmanager
def publishing(target: str) -> Iterator:
    """An output stream whose content appears at ``target`` once the block ends without an error."""
    system, path = locate(target)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    temporary = f"{path}.{uuid.uuid4().hex}.tmp"
    try:
        with system.open_output_stream(temporary, compression=None) as stream:
            yield stream
    except BaseException:
        system.delete_file(temporary)
        raise
    system.move(temporary, path)


def publish(target: str, data: bytes) -> None:
    """Write ``data`` to ``target`` in one step."""
    with publishing(target) as stream:
        stream.write(data)
