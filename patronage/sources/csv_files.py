"""Read and write CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, nullif, raise_error, when
from pyspark.sql.types import StructType

from patronage.functions.parsing import parse_value
from patronage.operators.columns import require_columns

# RFC 4180 quoting; leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default name for a first column with an empty header.
_UNNAMED_INDEX = "_c0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header.

    Schema columns are matched by header name and extra columns are ignored. Empty fields, NaN and infinities
    become null. A missing column raises immediately; an unparseable value fails the job that reads it, with
    the column and value in the error message. Without a schema, types are inferred in an extra pass.

    Set ``multi_line`` only if quoted values contain line breaks: such files cannot be split across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, multiLine=multi_line
    )
    if schema is None:
        return reader.csv(path, inferSchema=True).drop(_UNNAMED_INDEX)
    raw_df = reader.csv(path)
    require_columns(raw_df, schema.names, path)
    columns = []
    for field in schema:
        raw_value = nullif(col(field.name), lit(""))
        value, is_invalid = parse_value(raw_value, field.dataType, lenient=True)
        error_prefix = f"{path}: column {field.name} needs {field.dataType.simpleString()} values but holds "
        parse_error = raise_error(concat(lit(error_prefix), raw_value))
        columns.append(when(is_invalid, parse_error).otherwise(value).alias(field.name))
    return raw_df.select(*columns)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV file with a header per partition, in a format that round-trips through ``read_csv``."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path, mode=mode)
