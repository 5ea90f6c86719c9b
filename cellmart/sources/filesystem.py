"""Basic file operations for any file system that Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._make_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI. A path without a scheme uses the session's default."""
        return self._files.makeQualified(self._make_path(self.path)).toUri().toString()

    def path_of(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._locate(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._make_path(self.path_of(name))
