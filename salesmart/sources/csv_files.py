"""Read source CSV files and unpack archives that store them as one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.files import Location
from salesmart.sources.schemas import Source

# CSV parsing options. A malformed line keeps its parseable fields and never fails the read.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

# Make the CSV writer output a single column verbatim. Only a line break would trigger quoting, and lines contain none.
_VERBATIM_OPTIONS = {
    "sep": "\r",
    "comment": "\r",
    "quote": "",
    "escapeQuotes": False,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str | list[str], source: Source) -> DataFrame:
    """Read CSV files with a source's fixed schema, one row per record.

    Each file's header and blank lines are skipped. Fields map to columns by position: missing, empty and unparseable
    fields become null, and extra fields are dropped. Whitespace and case are preserved.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path, source.schema, header=True, recursiveFileLookup=True
    )


def read_delivery(input_dir: Location, source: Source) -> DataFrame:
    """Read the files and subdirectories prefixed with the source name, such as `stores_0001.csv`.

    Raises `FileNotFoundError` if nothing matches, so that a wrong path cannot empty downstream tables.
    An empty subdirectory or a header-only file yields no rows.
    """
    paths = [
        (input_dir / name).uri
        for name in input_dir.data_names()
        if name.startswith(source.name)
    ]
    if not paths:
        raise FileNotFoundError(f"nothing named {source.name}* in {input_dir.uri}")
    return read_csv(input_dir.spark, paths, source)


def stream_csv(
    input_dir: Location, source: Source, unpacked: bool = False
) -> DataFrame:
    """Stream CSV files from a directory, parsing them like `read_csv` and adding a `file_name` column.

    Set `unpacked` if files arrive as the partition directories written by `unpack_archive`.
    """
    reader = input_dir.spark.readStream.options(**CSV_OPTIONS, header=True)
    if unpacked:
        return reader.csv(input_dir.uri, f"{source.schema}, file_name string")
    return reader.csv(input_dir.uri, source.schema).select("*", "_metadata.file_name")


def unpack_archive(lines_df: DataFrame, source: Source, output_dir: Location) -> None:
    """Restore a source's files from an archive of (file_name, line_no, source_name, line_text) rows.

    Each file becomes a `file_name=<name>` partition of part files, each with its own header. Tasks write
    the lines they read, which avoids a shuffle and a single-task bottleneck on large files.
    """
    records_df = lines_df.filter(
        (F.col("source_name") == source.name) & (F.col("line_no") > 1)
    )
    output_df = records_df.select(
        "file_name", F.col("line_text").alias(",".join(source.columns))
    )
    output_df.write.partitionBy("file_name").options(**_VERBATIM_OPTIONS).csv(
        output_dir.uri, header=True
    )
