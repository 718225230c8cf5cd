"""Reading sales export CSV files into raw text rows.

The result has the shape the loaders take: `source_file`, `row_in_file` (1-based record
position in its file) and the 50 source fields as text, unchanged. Fields are bound by the
names in each file's header, so files may order their columns differently, leave some out
(their fields are null) or carry others (ignored).

With `multiLine` a file is never split, so one task reads it front to back. Its first record with a
known column name is the header; it is kept while the file lasts and places the fields of every record
behind it, so the text is read once and no row is moved. Exports are therefore best delivered as files
of at most some hundred megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.schema import CSV_ROW_SCHEMA, SOURCE_COLUMNS

# Columns that a file may have; a wider one is refused.
MAX_COLUMNS = 100
CELLS = T.StructType([T.StructField(f"cell_{i}", T.StringType()) for i in range(MAX_COLUMNS + 1)])

CSV_OPTIONS = {"header": "false", "multiLine": "true", "escape": '"'}


def file_name(encoded: Column) -> Column:
    """The file name as written on disk: Spark reports it percent-encoded ('a%20(1).csv').

    A '+' is literal in a path, so it is protected before decoding.
    """
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def bind_by_header(df: DataFrame) -> DataFrame:
    """Name the cells of freshly read, unsplit CSV files by their headers; add source_file and row_in_file.

    Works on a batch or a stream. A file without a known column name, or with more than MAX_COLUMNS
    columns, is an error.
    """
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, places, row = None, None, 0
        missing = "No known column in the header of {}"
        for batch in batches:
            while batch.num_rows:
                here = batch.column("path")[0]
                size = pc.index(pc.not_equal(batch.column("path"), here), True).as_py()
                part, batch = (batch, batch.slice(batch.num_rows)) if size < 0 else (batch.slice(0, size), batch.slice(size))
                if here.as_py() != path:
                    if path and not places:
                        raise ValueError(missing.format(path))
                    path, places, row = here.as_py(), None, 1
                cells = part.columns[2:]
                for k in range(part.num_rows if not places else 0):
                    names = [(c[k].as_py() or "").strip() for c in cells]
                    if not set(names).isdisjoint(SOURCE_COLUMNS):
                        if names[MAX_COLUMNS]:
                            raise ValueError(f"Too many columns: {path}")
                        places = {name: names.index(name) for name in SOURCE_COLUMNS if name in names}
                        part = part.slice(k + 1)
                        break
                if places and part.num_rows:
                    cells, absent = part.columns[2:], pa.nulls(part.num_rows, pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("source_file"), pa.array(np.arange(row, row + part.num_rows)),
                         *(cells[places[c]] if c in places else absent for c in SOURCE_COLUMNS)], CSV_ROW_SCHEMA.names)
                    row += part.num_rows
        if path and not places:
            raise ValueError(missing.format(path))

    return df.select(F.col("_metadata.file_path").alias("path"), file_name(F.col("_metadata.file_name")).alias("source_file"),
                     *df.columns).mapInArrow(bound, CSV_ROW_SCHEMA)


def read_csv_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text rows of the listed export files (header skipped, fields not trimmed)."""
    return bind_by_header(spark.read.schema(CELLS).options(**CSV_OPTIONS).csv(paths))


def read_csv_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Raw text rows of every `*.csv` file directly in a folder; a missing folder gives no rows."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], CSV_ROW_SCHEMA)
    return bind_by_header(spark.read.schema(CELLS).options(**CSV_OPTIONS)
                          .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "false").csv(directory))


def read_csv_stream(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text rows of the `*.csv` files of a folder as a stream; each file must arrive whole."""
    reader = spark.readStream.schema(CELLS).options(**CSV_OPTIONS).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bind_by_header(reader.csv(directory))
