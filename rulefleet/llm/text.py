"""Shared column helpers for operators that read whole document texts."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefleet.session import fresh_dir, ship_package

WORD_BREAK = r"[\x20\x09-\x0D]+"
TERM_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The same words as TERM_BREAK gives, for UTF-8 bytes: letters to lower case, breaks to spaces.
_TERM_BYTES = bytes(b if 0x30 <= b <= 0x39 or b >= 0x61 and b != 0x7F and b < 0x7B or b >= 0x80
                    else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def terms(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), TERM_BREAK), "")


def term_bytes(text: str) -> list[bytes]:
    """``terms`` of one text as UTF-8 bytes, for code that runs in Python."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def per_text(make: Callable[[], Callable[[str], object]], arrow_type: pa.DataType,
             returns: str) -> Callable[[Column], Column]:
    """A column function that applies a Python function to each text, batch by batch.

    ``make`` builds the function once per task, so that tables are loaded on
    the executors and not sent with every row.  Null texts count as empty.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = make()
        for texts in batches:
            yield pa.array([scan(t.as_py() or "") for t in texts], type=arrow_type)

    ship_package(SparkSession.active())
    return F.arrow_udf(run, returns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs its own tasks only.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)
