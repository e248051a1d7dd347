"""Table access.

Every job reads its input through one of three doors:

* ``read_table(spark, folder, name)``: one Parquet dataset per table under a
  folder, as the terminal's loads deliver them;
* ``scan(spark, table)``: a table by its (qualified) catalog name, which is how
  the classifier and graph jobs start when the tables live in a metastore;
* ``query(spark, text, **params)``: parameterised SQL that returns a DataFrame
  to build on.

Reads are lazy, so projections and filters written later still reach the
Parquet scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared layout of the measurement table: one row per delivered work-cycle record.
MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("qtf_id", T.LongType(), True),
        T.StructField("qtf_qcno", T.StringType(), True),
        T.StructField("qtf_x1", T.DoubleType(), True),
        T.StructField("qtf_x2", T.DoubleType(), True),
        T.StructField("qtf_x3", T.DoubleType(), True),
        T.StructField("qtf_x4", T.DoubleType(), True),
        T.StructField("qtf_time", T.TimestampType(), True),
        T.StructField("qtf_loaded_at", T.TimestampType(), True),
        T.StructField("qtf_note", T.StringType(), True),
    ]
)

MACHINE_LINK_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.LongType(), True),
        T.StructField("src", T.StringType(), True),
        T.StructField("dst", T.StringType(), True),
        T.StructField("rel", T.StringType(), True),
        T.StructField("noted_at", T.TimestampType(), True),
    ]
)

SCORE_CASE_SCHEMA = T.StructType(
    [
        T.StructField("case_id", T.LongType(), True),
        T.StructField("qtf_x1", T.DoubleType(), True),
        T.StructField("qtf_x2", T.DoubleType(), True),
        T.StructField("qtf_x3", T.DoubleType(), True),
        T.StructField("qtf_x4", T.DoubleType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)


class SchemaMismatchError(ValueError):
    """Raised when delivered files do not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (one ``name.parquet`` dataset)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with the schema stored in its files."""
    return spark.read.parquet(table_path(folder, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing when the files differ.

    Only the file footers are consulted for the check; the data itself is read
    lazily with the declared schema, so a mismatch never turns into silently
    null columns.
    """
    found = spark.read.parquet(path).schema
    found_fields = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif found_fields[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = sorted(set(found_fields) - {f.name for f in schema.fields})
    if extra:
        problems.append(f"undeclared columns {', '.join(extra)}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def register_tables(
    spark: SparkSession, folder: str, names: list[str], global_views: bool = False
) -> list[str]:
    """Expose Parquet tables under ``folder`` as views named after the tables.

    With ``global_views`` the views are qualified as ``global_temp.<name>``, so
    jobs can address them by a database-qualified name as they would a
    metastore table. Returns the names to pass to :func:`scan`.
    """
    out = []
    for name in names:
        df = read_table(spark, folder, name)
        if global_views:
            df.createOrReplaceGlobalTempView(name)
            out.append(f"global_temp.{name}")
        else:
            df.createOrReplaceTempView(name)
            out.append(name)
    return out


def scan(spark: SparkSession, table: str) -> DataFrame:
    """All columns of a catalog table, addressed by its (qualified) name."""
    return spark.table(table)


def query(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run parameterised SQL; named markers (``:machine``) bind ``params``.

    Table names can be parameters too, with ``IDENTIFIER(:table)``.
    """
    return spark.sql(text, args=params or None)
