"""Files in the folders that all executors share, as Python workers see them."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def located(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder that Spark names."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
