"""Listing, reading and writing delivered files from inside tasks, through Arrow's file systems."""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator

from pyarrow import fs

_URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)?", re.DOTALL)
_BUFFER_BYTES = 256 * 1024


def qualify_path(folder: str) -> str:
    """A folder's location with its scheme; without one it is a local path."""
    return (folder if ":/" in folder else f"file:{os.path.abspath(folder)}").rstrip("/")


class Storage:
    """Access to qualified locations, with one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def exists(self, location: str) -> bool:
        files, path = self._resolve(location)
        return files.get_file_info(path).type != fs.FileType.NotFound

    def entries(self, folder: str) -> Iterator[dict]:
        """What lies directly in a folder, except for names that begin with ``.`` or ``_``."""
        files, path = self._resolve(folder)
        for item in files.get_file_info(fs.FileSelector(path)):
            if not item.base_name.startswith((".", "_")):
                yield {
                    "path": f"{folder}/{item.base_name}",
                    "modificationTime": item.mtime,
                    "length": item.size,
                    "is_folder": item.type == fs.FileType.Directory,
                }

    def open(self, location: str) -> io.BufferedReader:
        files, path = self._resolve(location)
        return io.BufferedReader(files.open_input_file(path), _BUFFER_BYTES)

    def write(self, folder: str, name: str, content: bytes) -> None:
        """Make a file appear whole, by renaming a hidden draft."""
        files, path = self._resolve(folder)
        draft = f"{path}/.draft-{uuid.uuid4().hex}"
        with files.open_output_stream(draft) as stream:
            stream.write(content)
        files.move(draft, f"{path}/{name}")

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
        root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        files, base = self._roots[root]
        return files, base.rstrip("/") + path
