"""File operations missing from the PySpark API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def stamp(self, path: str) -> tuple[int, int]:
        """Return a file's size and modification time."""
        status = self._hadoop.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            self._hadoop.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a handle to a uniquely named folder under ``parent``, without creating it."""
        return ManagedFolder(self, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")


class ManagedFolder:
    """A uniquely named folder owned by this run. These are the only folders that the library can delete."""

    def __init__(self, fs: FileSystem, path: str) -> None:
        self.path = path
        self.name = path.rsplit("/", 1)[1]
        self._hadoop = fs._hadoop
        self._hadoop_path = fs._path(path)

    def remove(self) -> None:
        self._hadoop.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder now and delete it when the Spark application exits."""
        self._hadoop.mkdirs(self._hadoop_path)
        self._hadoop.deleteOnExit(self._hadoop_path)
