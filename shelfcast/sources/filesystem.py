"""Small-file I/O on any storage configured for Spark, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


class FileSystem:
    """Hadoop file system for `location`. No method deletes, and only `swap_text` overwrites."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._api = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path = self._api.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def full_address(self, path: str) -> str:
        """Return the fully qualified URI, which is independent of working directory and cluster."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. Raise `FileExistsError` if the path already exists."""
        temp_path = self._draft(path, text)
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def swap_text(self, path: str, text: str) -> None:
        """Overwrite a file atomically, so readers never see a partial write."""
        context = self._api.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        options = self._gateway.new_array(self._api.Options.Rename, 1)
        options[0] = self._api.Options.Rename.OVERWRITE
        context.rename(self._draft(path, text), self._path(path), options)

    def _draft(self, path: str, text: str):
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when any file under `paths` is added, removed or modified.

    Only each file's path, length and modification time are hashed. No file is opened.
    """
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    file_count, combined_hash = files_df.agg(count("*"), bit_xor(file_hash)).first()
    return f"{file_count} files, {combined_hash}"
