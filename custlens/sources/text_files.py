"""Tables that arrive as headed text files: yearly extracts, compressed exports, arrays written as text.

Every column is read as text and converted leniently, so a bad number costs its value, not
the row. Types come from the caller; files may name, order and pad their columns differently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Names that extracts use for the same column.
RENAMED = {"Customer ID": "CustomerID"}


def typed(text: Column, kind: T.DataType) -> Column:
    """A text as a value of the given type; null where it isn't one. Whole numbers may end in ``.0``."""
    text = F.trim(text) if not isinstance(kind, T.StringType) else text
    if isinstance(kind, T.IntegralType):
        return F.coalesce(text.try_cast(kind), F.when(text.rlike(r"^[+-]?[0-9]+\.0*$"), F.regexp_replace(text, r"\..*", "")).try_cast(kind))
    return text.try_cast(kind)


def read_text_table(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, renamed: Mapping[str, str] = RENAMED,
                    tasks: int | None = None) -> DataFrame:
    """The columns of ``schema`` from headed CSV files that share one header; columns that the files lack are null.

    A compressed file can't be split, so one task reads it. ``tasks`` spreads the rows
    right after that read, before any other work; only the wanted columns move.
    """
    raw = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"').csv(path)
    names = {renamed.get(name.strip(), name.strip()): name for name in raw.columns}
    there = raw.select(*[F.col(f"`{names[f.name]}`").alias(f.name) for f in schema.fields if f.name in names])
    if tasks:
        there = there.repartition(tasks)
    return there.select(*[(typed(F.col(f.name), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
                          for f in schema.fields])


def append_extracts(spark: SparkSession, paths: Sequence[str], schema: T.StructType, renamed: Mapping[str, str] = RENAMED) -> DataFrame:
    """One table from extracts with headers of their own, such as one a year. Rows that several extracts hold stay repeated."""
    return reduce(DataFrame.unionAll, [read_text_table(spark, path, schema, renamed) for path in paths])


def find_text_table(spark: SparkSession, root: str, names: Sequence[str], schema: T.StructType, **options) -> DataFrame:
    """The table whose files have one of the given names, anywhere below ``root``."""
    files = spark.read.options(recursiveFileLookup=True, pathGlobFilter="{" + ",".join(names) + "}").format("binaryFile").load(root)
    found = [r["path"] for r in files.select("path").orderBy("path").collect()]
    if not found:
        raise FileNotFoundError(f"none of {', '.join(names)} below {root}")
    return read_text_table(spark, found, schema, **options)


def number_array(text: Column, length: int = 18, missing: int = 19) -> Column:
    """The first ``length`` numbers of a list written as text, such as ``[np.float64(1.5), 2]``.

    Null texts, and those that aren't a list of numbers, count as ``missing`` zeros.
    """
    plain = F.regexp_replace(text, r"np\.float64\(([-0-9.e+]+)\)", "$1")
    values = F.from_json(plain, "array<double>", {"allowNonNumericNumbers": "false"})
    sound = F.when(plain.rlike(r"^\s*\[") & F.forall(values, lambda v: v.isNotNull()), values)
    return F.slice(F.coalesce(sound, F.array_repeat(F.lit(0.0), missing)), 1, length)
