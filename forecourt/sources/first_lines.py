"""Read only the first line of each file, in parallel on the executors."""

import posixpath
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Compression codecs for which Spark uses its own framing, which PyArrow would misread.
SPARK_ONLY_EXTENSIONS = (".deflate", ".gzip", ".lz4", ".lzo", ".snappy", ".zstd")

READ_CHUNK_BYTES = 1 << 13


def read_first_lines(
    spark: SparkSession, uris_by_folder: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the ``folder``, ``file_id`` (URI) and first ``line`` of each file.

    The line is empty for an empty file, and null if PyArrow cannot open or decode the file.
    """

    def read_first_line(uri: str) -> str | None:
        if posixpath.splitext(uri)[1].lower() in SPARK_ONLY_EXTENSIONS:
            return None
        try:
            file_system, path = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            with file_system.open_input_stream(path) as stream:
                chunks = [stream.read(READ_CHUNK_BYTES)]
                while chunks[-1] and b"\n" not in chunks[-1]:
                    chunks.append(stream.read(READ_CHUNK_BYTES))
            return (
                b"".join(chunks)
                .partition(b"\n")[0]
                .removesuffix(b"\r")
                .decode("utf-8-sig")
            )
        except (OSError, ValueError, NotImplementedError):
            return None

    def read_batch(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_first_line, uris.to_pylist()), pa.string())

    file_rows = [
        {"folder": folder, "file_id": uri}
        for folder in uris_by_folder
        for uri in uris_by_folder[folder]
    ]
    schema = pa.schema({"folder": pa.string(), "file_id": pa.string()})
    files_df = spark.createDataFrame(pa.Table.from_pylist(file_rows, schema))
    return files_df.withColumn("line", arrow_udf(read_batch, "string")("file_id"))
