"""Streaming source for CSV files arriving in a landing zone.

The stream contains only file paths. Each batch is parsed by the batch reader, so streams
follow the same rules as batch loads, and a large file is split across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from tillhouse.files import HadoopFolder
from tillhouse.operators.joins import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_csv

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class Inbox:
    """A folder that receives complete CSV files, with one subfolder per source.

    Each delivery needs a new file name; a modified file is not reprocessed.

    Attributes:
        interval: The trigger interval, such as '1 minute'. If unset, a stream processes the
            available files and stops, to be restarted by the next scheduled run.
        files_per_batch: The maximum files per source in a batch; the rest go to later batches.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        """Return a file stream reader limited to `files_per_batch` files per trigger."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.schema(schema).options(**options)

    def files(self, spark: SparkSession, sources: Sequence[str]) -> DataFrame:
        """Return a stream of each new file's `source` and `path`, without opening the files."""
        reader = self.reader(spark, _FILE_SCHEMA).format("binaryFile")
        root = HadoopFolder(spark, self.folder)
        for source in sources:
            root.create_folder(source)
        return union_all(
            reader.load(root.locate(source)).select(lit(source).alias("source"), "path")
            for source in sources
        )


def read_batch_files(files: DataFrame, sources: Sequence[str]) -> dict[str, DataFrame]:
    """Read one batch of `Inbox.files` into a DataFrame per source."""
    spark = files.sparkSession
    new_files = files.collect()

    def read_source(source: str) -> DataFrame:
        return read_csv(
            spark,
            [_escape_glob(path) for name, path in new_files if name == source],
            source,
        )

    return dict(
        zip(
            sources,
            run_concurrently(
                spark, (partial(read_source, source) for source in sources)
            ),
        )
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)
