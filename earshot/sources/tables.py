"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from earshot.filesystem import FileSystem
from earshot.sources import schemas

FORMATS = ("parquet", "orc", "json")

BATCH_LIMIT_SETTING = "spark.earshot.batchLimitBytes"
DEFAULT_BATCH_LIMIT = 16 * 1024**3


class Tables:
    """The input tables in `folder`, each a file or directory like `posts.parquet` or `posts.json`.

    Every read refreshes the file listing, so a running job picks up changes on its next read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._files = FileSystem(spark, str(folder))

    def has(self, name: str) -> bool:
        """Return whether the table exists in any supported format."""
        return any(
            self._files.exists(self._path(name, file_format)) for file_format in FORMATS
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents with its declared schema."""
        file_format = self._format_of(name)
        reader = self.spark.read.schema(schemas.BY_TABLE[name]).format(file_format)
        return reader.load(self._path(name, file_format))

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and new files as a streaming DataFrame."""
        file_format = self._format_of(name)
        # The file source accepts a single file only when its path is a glob pattern.
        pattern = f"{self._folder}/{{{name}.{file_format}}}"
        return stream_files(self.spark, pattern, schemas.BY_TABLE[name], file_format)

    def version(self, name: str) -> frozenset:
        """Return a fingerprint that changes whenever the table's files change."""
        path = self.path_of(name)
        return FileSystem(self.spark, path).fingerprint(path)

    def path_of(self, name: str) -> str:
        """Return the path to a table's file or directory."""
        return self._path(name, self._format_of(name))

    def lexicon(self) -> DataFrame:
        """Read the `stop_words` table, falling back to the built-in lists if it is missing."""
        return (
            self.read("stop_words")
            if self.has("stop_words")
            else load_builtin_stop_words(self.spark)
        )

    def _format_of(self, name: str) -> str:
        for file_format in FORMATS:
            if self._files.exists(self._path(name, file_format)):
                return file_format
        raise FileNotFoundError(
            f"{self._folder} holds no table '{name}' in any of {FORMATS}"
        )

    def _path(self, name: str, file_format: str) -> str:
        return f"{self._folder}/{name}.{file_format}"


class RefreshingCache[Value]:
    """Cache the result of calling `build` on the named tables, refreshing it when files change."""

    def __init__(self, build: Callable[..., Value], tables: Tables, *table_names: str):
        self._build = build
        self._tables = tables
        self._names = table_names
        self._versions = self._value = None

    def get(self) -> Value:
        """Return the cached value, rebuilding it first if any source table has changed."""
        versions = list(map(self._tables.version, self._names))
        if versions != self._versions:
            self._value = self._build(*map(self._tables.read, self._names))
            self._versions = versions
        return self._value


def get_batch_limit(spark: SparkSession) -> int:
    """Return the soft limit on input bytes per micro-batch."""
    return int(spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)))


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: str = schemas.POSTS,
    file_format: str = "parquet",
    limited: bool = True,
) -> DataFrame:
    """Recursively stream the files under `folder`, oldest first.

    If `limited` is true, a backlog is split into micro-batches capped by `get_batch_limit`.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if limited:
        reader = reader.option("maxBytesPerTrigger", get_batch_limit(spark))
    return reader.option("recursiveFileLookup", "true").load(folder)


def load_builtin_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark's default English and Spanish stop words as (lang, word) rows."""
    entries = [
        {"lang": lang, "word": word}
        for lang, language in (("en", "english"), ("es", "spanish"))
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries))
