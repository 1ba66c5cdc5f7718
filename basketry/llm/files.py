"""Files that tasks write next to Spark's own, on any file system that pyarrow opens."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute local path, and the path in it; neither is escaped."""
    path = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(path if path.startswith("/") else quote(path, safe=":/?&=@,"))


@contextmanager
def replacing(uri: str) -> Iterator:
    """Write a file that appears under its name only when it is complete.

    A task that is retried or runs twice therefore leaves one whole file.
    """
    system, path = opened(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with system.open_output_stream(part) as out:
        yield out
    system.move(part, path)
