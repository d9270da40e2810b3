"""Driver-side file operations through the Hadoop FileSystem of the session.

Using the session's Hadoop configuration means table folders live on whatever filesystem the
cluster uses (HDFS, object stores, local disk) with the same credentials Spark itself uses.
Only metadata operations run here; data always moves in Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFiles:
    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly inside ``path``; empty when it does not exist."""
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def rename(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target``; False when the target already exists."""
        if self.exists(target):
            return False
        return bool(self._fs(source).rename(self._path(source), self._path(target)))

    def create_exclusive(self, path: str, text: str) -> bool:
        """Create a small file holding ``text``; False when the file already exists."""
        fs = self._fs(path)
        try:
            stream = fs.create(self._path(path), False)
        except Exception as exc:
            if "FileAlreadyExists" in str(exc) or self.exists(path):
                return False
            raise
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return True

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
