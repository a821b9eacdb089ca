"""Headed CSV files whose texts survive unchanged, whatever they hold.

Fields may be quoted and then hold commas, line breaks and doubled quotes; white space at
their edges is kept. A field without anything is null, one with two quotes is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The format, for reading and writing alike.
FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What the parser gives for a field without anything; any text that files don't hold tells it from an empty text.
_NOTHING = "\0"


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The records of a CSV file, or of a folder of files with one header, with all columns as text.

    Columns are named by the header. A file with line breaks inside fields is read by one task;
    without them, ``line_breaks=False`` spreads large files over many.
    """
    return spark.read.options(**FORMAT, multiLine=line_breaks, enforceSchema=False, nullValue=_NOTHING).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV; nulls become empty fields. An existing target is an error."""
    df.write.mode("errorifexists").options(**FORMAT, nullValue="", emptyValue='""').csv(path)
