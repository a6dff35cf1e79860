"""Basic file operations on Spark's configured file system, via the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession

from tenderlake.session import new_scratch_path


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self, name: str | None = None) -> bool:
        """Check whether the child ``name`` exists, or the folder itself if no name is given."""
        return self._files.exists(self._child(name) if name else self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def files(self) -> dict[str, int]:
        """List non-hidden files recursively, mapping each URI to its size in bytes."""
        file_sizes = {}
        listing = self._files.listFiles(self._root, True)
        while listing.hasNext():
            status = listing.next()
            if not status.getPath().getName().startswith(("_", ".")):
                file_sizes[status.getPath().toString()] = status.getLen()
        return file_sizes

    def names(self) -> list[str]:
        """Return sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry to a folder on the same file system, failing if the destination exists."""
        destination = target._child(new_name)
        if self._files.exists(destination):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._files.rename(self._child(name), destination):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}/{new_name}")

    def _child(self, name: str):
        return self._to_path(self._root, name)


class ScratchFolder(Folder):
    """A randomly named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_path(spark, label))

    def discard(self) -> None:
        self._files.delete(self._root, True)
