"""Distributed scan of zipped CSV report archives.

Market reports are published as many small ZIP files, some holding further ZIPs.
``read_archives`` lists them with Spark's ``binaryFile`` source and unpacks each
archive inside the executor task that reads it (``mapInArrow``), so nothing is
unpacked to local disk and the driver never sees file contents. Output rows are
text lines with their archive, member path and line number, the same layout as
a raw report-lines table; a damaged archive yields one line with a null member.
"""

import io
import itertools
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "archive string, member string, member_no int, line_no int, line string"
_ARROW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("member_no", pa.int32()),
    ("line_no", pa.int32()), ("line", pa.string()),
])
# What the zip reader raises on damaged, truncated or unreadable members.
_DAMAGE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, ValueError, RuntimeError, OSError)


def _member_lines(archive: str, data, prefix: str, numbers):
    """Lines of every member in the archive's own order; one marker row for each part that cannot be read."""
    try:
        with zipfile.ZipFile(data) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                name = prefix + info.filename
                try:
                    with zf.open(info) as body:
                        if name.lower().endswith(".zip"):
                            yield from _member_lines(archive, io.BytesIO(body.read()), name + "/", numbers)
                            continue
                        number = next(numbers)
                        for i, line in enumerate(io.TextIOWrapper(body, "utf-8", errors="replace"), start=1):
                            yield archive, name, number, i, line.rstrip("\n")
                except _DAMAGE as err:
                    yield archive, None, None, None, f"damaged member {name}: {err}"
    except _DAMAGE as err:
        yield archive, None, None, None, f"damaged archive {prefix.rstrip('/') or archive}: {err}"


def _unpack(batch_rows: int):
    def run(batches):
        for batch in batches:
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                lines = _member_lines(archive, io.BytesIO(content.as_py()), "", itertools.count(1))
                while rows := list(itertools.islice(lines, batch_rows)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type) for values, field in zip(zip(*rows), _ARROW_SCHEMA)],
                        schema=_ARROW_SCHEMA)
    return run


def read_archives(spark: SparkSession, path: str, glob: str = "*.zip", skip_xml: bool = False,
                  batch_rows: int = 8192) -> DataFrame:
    """Lines of every text member of every ZIP below ``path``, ZIPs nested to any depth included.

    ``member_no`` numbers an archive's members in their order. A damaged part gives one row with
    a null member; the other members are kept.

    ``skip_xml`` drops ``*_xml.zip`` archives at listing time; by default they are
    kept so that routing (see ``operators.quality.route_reports``) can report them.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true")
             .load(path))
    return unpack_archives(files, skip_xml, batch_rows)


def unpack_archives(files: DataFrame, skip_xml: bool = False, batch_rows: int = 8192) -> DataFrame:
    """Lines of the archives in a ``binaryFile`` DataFrame (``path, content``), batch or streaming."""
    files = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive"), "content")
    if skip_xml:
        files = files.filter(~F.col("archive").endswith("_xml.zip"))
    return files.mapInArrow(_unpack(batch_rows), LINE_SCHEMA)
