"""Read the landed Parquet tables with their schemas checked.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  The schema
found in the files is compared with the fixed schema in ``tickwise.schemas``
before any work starts, so a re-typed upstream column fails at planning time
rather than producing wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the columns or types it must have."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every expected column has its type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, checked against its schema, in column order."""
    expected = TABLES[name]
    df = spark.read.parquet(table_path(base_dir, name))
    check_schema(df, expected, name)
    return df.select(*[f.name for f in expected.fields])
