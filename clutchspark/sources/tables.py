"""Reading the season tables.

Every table is read with its declared schema. Before reading, the file's own
footer schema is checked: a declared column that is missing, or stored with a
different type, stops the load with a clear error rather than producing NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clutchspark.sources.schemas import REQUIRED_KEYS, SEASON_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> None:
    """Compare the stored schema (footer only, no data scan) with ``schema``."""
    stored = {f.name.lower(): f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    problems = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found != field.dataType:
            problems.append(f"column {field.name} is {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
               schema: StructType | None = None, validate: bool = True) -> DataFrame:
    """Scan one named table with its declared schema.

    Only the columns a plan later selects are read: the Parquet scan prunes
    columns and receives pushed-down filters from the optimizer.
    """
    schema = schema or SEASON_SCHEMAS[name]
    if validate:
        check_schema(spark, path, schema, fmt)
    return spark.read.format(fmt).schema(schema).load(path)


def load_season(spark: SparkSession, base_dir: str, names: list[str] | None = None,
                validate: bool = True) -> dict[str, DataFrame]:
    """The season tables stored as ``<base_dir>/<name>.parquet``."""
    return {name: load_table(spark, name, table_path(base_dir, name), validate=validate)
            for name in (names or list(SEASON_SCHEMAS))}


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, rows repeating an earlier row, rows missing keys.

    repeated_rows is rows minus distinct rows over all columns (NULLs equal);
    missing_required counts rows with NULL in tournament, stage or map where
    the table has that column. Each table is one aggregation job: equal rows are
    dealt to the same task first, so a task holds the distinct rows of one
    shuffle partition and not those of a whole file split.
    """
    parts = []
    for name, df in tables.items():
        keys = [c for c in REQUIRED_KEYS if c in df.columns]
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in keys]) if keys else F.lit(False)
        counted = (df.repartition(*df.columns).groupBy(*df.columns)
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.max(missing.cast("int")).alias("missing")))
        parts.append(counted.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
            F.coalesce(F.sum(F.col("copies") * F.col("missing")), F.lit(0)).cast("long").alias("missing_required")))
    return reduce(DataFrame.unionByName, parts)


def _load_report_sql() -> str:
    parts = []
    for name, schema in SEASON_SCHEMAS.items():
        keys = [k for k in REQUIRED_KEYS if k in schema.fieldNames()]
        missing = " OR ".join(f"{k} IS NULL" for k in keys) or "false"
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows, "
            f"count(*) FILTER (WHERE {missing}) AS missing_required FROM {name}")
    return "\nUNION ALL\n".join(parts)


LOAD_MATCH_TABLES_SQL = _load_report_sql()
