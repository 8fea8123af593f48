"""Storage folder management for tables.

Every write goes to a new folder, and only folders created in the current run are ever deleted, so
no job can destroy data from an earlier run or another team, regardless of its arguments. Obsolete
folders from earlier runs are reported instead, to be expired by the storage lifecycle process.
"""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Manages folders under ``root`` on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # The Hadoop FileSystem API uses the same storage backends and credentials as Spark.
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._as_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = (
            self._store.makeQualified(self._as_path(root)).toString().rstrip("/")
        )
        self.retired: list[str] = []
        self._own: set[str] = set()

    def home(self, name: str) -> str:
        """Return the base path for a namespace or a ``namespace.table``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def new_folder(self, name: str, temporary: bool = False) -> str:
        """Create a new, empty folder. Temporary folders are deleted when the application exits."""
        folder = f"{self.home(name)}/{unique_label()}"
        self._own.add(folder)
        self._store.mkdirs(self._as_path(folder))
        if temporary:
            self._store.deleteOnExit(self._as_path(folder))
        return folder

    def subfolders(self, folder: str) -> list[str]:
        """List direct subfolders. They inherit ownership so they can be released individually."""
        entries = self._store.listStatus(self._as_path(folder))
        paths = [
            f"{folder}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        ]
        if folder in self._own:
            self._own.update(paths)
        return paths

    def has_files(self, folder: str | None = None) -> bool:
        """Check recursively for any file that Spark would read, stopping at the first match."""
        entries = self._store.listStatusIterator(self._as_path(folder or self.root))
        while entries.hasNext():
            entry = entries.next()
            is_hidden = entry.getPath().getName().startswith(("_", "."))
            if not is_hidden and (
                entry.isFile() or self.has_files(entry.getPath().toString())
            ):
                return True
        return False

    def give_up(self, folder: str) -> None:
        """Release an unused folder: delete it if this instance owns it, else mark it as retired."""
        if folder not in self._own:
            self.retired.append(folder)
            return
        self._store.cancelDeleteOnExit(self._as_path(folder))
        self._store.delete(self._as_path(folder), True)
        self._own.discard(folder)


def unique_label() -> str:
    """Generate a random identifier that is valid in folder and table names."""
    return uuid.uuid4().hex[-15:]
