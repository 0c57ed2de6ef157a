"""File operations on any storage accessible to Spark, using the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from posixpath import dirname, join

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Files:
    """Client for the file system of ``root``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, which is consistent across nodes."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def hidden_below(self, folder: str) -> Iterator[str]:
        """Recursively yield the paths of hidden folders and non-empty files that Spark ignores."""
        parent_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        while self._fs.globStatus(self._path(join(parent_glob, "*"))):
            entries = self._fs.globStatus(
                self._path(join(parent_glob, "{.*,_*,*._COPYING_}"))
            )
            for entry in (entries[index] for index in range(len(entries))):
                is_partition = re.match("_.*=", entry.getPath().getName())
                if not is_partition and (entry.isDirectory() or entry.getLen()):
                    yield entry.getPath().toUri().getPath()
            parent_glob = join(parent_glob, "*")

    def total_bytes(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_folder(self, path: str) -> "OwnFolder":
        """Create a folder and return the only handle that can delete it. Fail if it exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        self._fs.mkdirs(self._path(path))
        return OwnFolder(path, self._fs, self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file. Fail if it exists."""
        self._fs.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_path = self._path(join(dirname(path), f"_draft-{uuid.uuid4().hex}"))
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def concatenate(self, sources: Iterable[str], target: str) -> None:
        """Concatenate files into a new file, streaming the bytes in constant memory."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path(target), False)) as output_stream:
            for source in sources:
                with closing(self._fs.open(self._path(source))) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)


class OwnFolder:
    """Handle to a folder created by this process. The library never deletes anything else."""

    def __init__(self, path: str, file_system, hadoop_path) -> None:
        self.path = path
        self._fs = file_system
        self._location = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
