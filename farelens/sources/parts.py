"""Tables kept as named parts, each replaced as a whole.

A part is what one delivery brings: a monthly file, a batch of a stream. It is stored
as a versioned table of its own under the table's folder, so bringing it again replaces what
it brought before, a write stopped midway is never seen, and all other parts
stay untouched.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.sources import sinks, versions


def write_part(df: DataFrame, path: str, name: str) -> None:
    """Store ``df`` as the part ``name`` of the table at ``path``, replacing an earlier one."""
    sinks.write_table(df, f"{path.rstrip('/')}/{quote(name, safe='')}")


def read_part(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One part as last written."""
    return sinks.read_current(spark, f"{path.rstrip('/')}/{quote(name, safe='')}")


def part_names(spark: SparkSession, path: str) -> list[str]:
    """The names of all fully written parts, in order."""
    names = versions.children(spark, path)
    return sorted(unquote(n) for n in names if sinks.table_committed(spark, f"{path.rstrip('/')}/{n}"))


def read_parts(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All parts together; empty when there is none."""
    stored = [versions.current(spark, f"{path.rstrip('/')}/{quote(n, safe='')}") for n in part_names(spark, path)]
    return spark.read.schema(schema).parquet(*stored) if stored else spark.createDataFrame([], schema)
