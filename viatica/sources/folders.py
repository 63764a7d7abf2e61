"""Directory operations and versioned output on any file system that Spark can write to.

Output is never overwritten. It is written to a hidden temporary directory and, once complete, renamed
to the next version number. Readers use the highest version, so they see either the old or the new output.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Only deletes entries that it created."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._files.makeQualified(path).toString()
        self._own_entries: set[str] = set()

    def path(self, name: str) -> str:
        """Return the fully qualified path for a name relative to this directory."""
        return f"{self.location}/{name}"

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._matches("*")]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def newest_edition(self, name: str) -> str | None:
        """Return the name of the latest version directory under ``name``, or ``None`` if there is none."""
        return self.last_match(f"{name}/{'[0-9]' * 9}*")

    def new_entry(self, prefix: str, suffix: str = "") -> str:
        """Generate a unique entry name and track it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        self._own_entries.add(name)
        return name

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file. It must not exist yet."""
        with closing(self._files.create(self._entry(name), False)) as file:
            file.write(content)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._entry(name))) as file:
            return bytes(file.readAllBytes())

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def move(self, name: str, destination: str) -> None:
        """Move a direct child of an entry created by this run to ``destination``, a full path that must not exist."""
        self._own(name.rpartition("/")[0])
        if not self._files.rename(self._entry(name), self._hadoop_path(destination)):
            raise OSError(f"could not move {self.path(name)} to {destination}")

    def add_edition(
        self, name: str, write: Callable[[str], object], label: str | None = None
    ) -> str:
        """Call ``write`` on a temporary path, commit it as the next version of ``name`` and return its relative path."""
        temp_dir = self.new_entry(f"{name}/_draft")
        try:
            write(self.path(temp_dir))
        except Exception:
            self.remove(temp_dir)
            raise
        next_number = int((self.newest_edition(name) or "0").partition(".")[0]) + 1
        target = f"{name}/{format_version_name(next_number, label)}"
        # If a concurrent writer has just committed this version, the rename nests the temporary directory inside it.
        if not self._files.rename(
            self._entry(temp_dir), self._entry(target)
        ) or self.last_match(f"{target}/_draft-*"):
            raise OSError(
                f"could not make {self.path(temp_dir)} the edition {self.path(target)}"
            )
        self._own_entries.remove(temp_dir)
        self._own_entries.add(target)
        return target

    def remove(self, name: str) -> None:
        path = self._own(name)
        self._files.cancelDeleteOnExit(path)
        self._files.delete(path, True)
        self._own_entries.remove(name)

    def remove_at_exit(self, name: str) -> None:
        self._files.deleteOnExit(self._own(name))

    def _own(self, name: str):
        if name not in self._own_entries:
            raise ValueError(f"{self.path(name)} was not made by this run")
        return self._entry(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or ()
        )


def format_version_name(number: int, label: str | None = None) -> str:
    """Return a zero-padded, sortable version name such as ``000000002`` or ``000000002.postings-7``."""
    return f"{number:09d}.{label}" if label else f"{number:09d}"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that a path can be used as a literal prefix in a pattern."""
    return re.sub(r"([][*?{}\\])", r"\\\1", str(location))
