"""Single-file profiling, callable from Spark tasks or as a scalar UDF in SQL."""

from collections.abc import Callable
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from foliocut.pdf.document import Document
from foliocut.pdf.syntax import PdfError, UnsupportedPdfError
from foliocut.records import NOT_FOUND, READ_FAILED, UNREADABLE, UNSUPPORTED
from foliocut.session import ship_package
from foliocut.sources import blobs

PROFILE_FIELDS = ("size_bytes bigint", "total_pages int", "error string")


def pdf_profile_function(spark: SparkSession) -> Callable[[Column | str], Column]:
    """Create a UDF that maps a file's bytes or location to a struct of `PROFILE_FIELDS`.

    Use it when the bytes are still needed downstream, or pass it to `spark.udf.register`. The
    file name is not checked. The UDF is marked nondeterministic only to prevent Spark from
    parsing each file twice when a filter is applied to its result.
    """
    ship_package(spark)
    return_type = StructType.fromDDL(", ".join(PROFILE_FIELDS))
    arrow_type = to_arrow_type(return_type)

    def pdf_profile(sources: pa.Array) -> pa.Array:
        return pa.array(
            [examine_file(source.as_py()) for source in sources], arrow_type
        )

    return arrow_udf(pdf_profile, return_type).asNondeterministic()


def make_modification_time_udf(spark: SparkSession) -> Callable[[Column | str], Column]:
    """Create a UDF that maps a file location to its modification time, or null if unavailable."""
    ship_package(spark)

    def file_micros(locations: pa.Array) -> pa.Array:
        return pa.array(map(blobs.modification_time, locations.to_pylist()), pa.int64())

    return lambda location: timestamp_micros(arrow_udf(file_micros, "bigint")(location))


def format_error(error: PdfError) -> str:
    """Format a PDF error as a message for the `error` column."""
    return f"{UNSUPPORTED if isinstance(error, UnsupportedPdfError) else UNREADABLE}{error}"


def examine_file(
    source: bytes | str | None,
    *arguments,
    visit: Callable[..., dict] | None = None,
    reader: Callable[[bytes], Document] = Document,
) -> dict:
    """Profile one file from its bytes or location. Bad input sets `error` instead of raising."""
    if source is None:
        return {"error": NOT_FOUND}
    result = {}
    try:
        with (
            blobs.open_bytes(source) if isinstance(source, str) else nullcontext(source)
        ) as data:
            result["size_bytes"] = len(data)
            document = reader(data)
            result["total_pages"] = document.page_count
            if visit:
                result |= visit(document, *arguments)
    except (FileNotFoundError, NotADirectoryError):
        result["error"] = NOT_FOUND
    except OSError as error:
        result["error"] = f"{READ_FAILED}{error}"
    except PdfError as error:
        result["error"] = format_error(error)
    except Exception as error:
        # Malformed input can contain a value of any type anywhere, so any exception is possible.
        result["error"] = (
            f"{UNREADABLE}the structure is malformed ({type(error).__name__})"
        )
    return result
