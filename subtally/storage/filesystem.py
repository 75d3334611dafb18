"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is an existing file rather than a folder."""
        return self._files.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._files.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def partitions(self, folder: str, column: str) -> dict[str, str]:
        """Map each partition value to the subfolder written by `partitionBy(column)`."""
        prefix = f"{column}="
        names = (name for name in self.names_in(folder) if name.startswith(prefix))
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file of any size."""
        reader = self._java("java.io.InputStreamReader")(
            self._files.open(self._path(path)), "UTF-8"
        )
        try:
            return self._java("java.io.BufferedReader")(reader).readLine()
        finally:
            reader.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise `FileExistsError` if it already exists."""
        temp_path = self._draft(path, text)
        if self.exists(path) or not self._files.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    def replace_text(self, path: str, text: str) -> None:
        """Like `create_text`, but overwrite the file if it exists."""
        self.move_over(self._draft(path, text), path)

    def move_over(self, source: str, target: str) -> None:
        """Rename `source` to `target`, overwriting it. Atomic where the file system supports it."""
        rename = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._java("org.apache.hadoop.fs.FileUtil").rename(
            self._files, self._path(source), self._path(target), options
        )

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted when the application exits."""
        folder = self._new_folder(parent)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str = "subtally") -> Iterator[str]:
        """Create a uniquely named folder in `parent` that is deleted when the context exits."""
        folder = self._new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def _new_folder(self, parent: str, prefix: str = "subtally") -> str:
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(folder))
        return folder

    def _draft(self, path: str, text: str) -> str:
        """Write a temp file next to `path`. The leading underscore hides it from Spark's readers."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)
