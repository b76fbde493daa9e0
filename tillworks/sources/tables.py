"""Read the shop's source tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NullType, StructType

from tillworks.sources.database import Database
from tillworks.sources.schemas import DATABASE_COLUMN_NAMES, SCHEMAS

# Either a directory of ``<table>.parquet`` files or folders, or a database containing the tables.
Source = str | Database

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or cannot be cast losslessly to its type."""


def read_table(
    spark: SparkSession, source: Source, name: str, path: str | None = None
) -> DataFrame:
    """Read a table from ``source``, or from the Parquet ``path`` if one is given."""
    schema = SCHEMAS[name]
    if path is None and isinstance(source, Database):
        return conform_to_schema(
            source.read(spark, name, split_by=schema[0].name), schema, name
        )
    return scan_table(spark, path or get_table_path(source, name), schema)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_documents(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read documents that are expensive to parse, repartitioning if needed to use all cores."""
    df = read_table(spark, source, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def get_table_path(folder: str, name: str) -> str:
    """Return a table's Parquet path within a source directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files and conform them to the declared schema.

    The file schema is validated first, because passing the declared schema to the reader would
    silently fill missing columns with nulls.
    """
    return conform_to_schema(spark.read.parquet(path), schema, path)


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select and cast the declared columns, dropping the rest. Only widening casts are allowed."""
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for expected in schema:
        actual = source_fields.get(expected.name) or source_fields.get(
            DATABASE_COLUMN_NAMES.get(expected.name)
        )
        if actual is None:
            raise SchemaMismatchError(f"{source_name} has no column {expected.name}")
        if not _is_lossless_cast(actual.dataType, expected.dataType):
            raise SchemaMismatchError(
                f"{source_name} holds {expected.name} as {actual.dataType.simpleString()}, "
                f"which does not fit {expected.dataType.simpleString()}"
            )
        if (actual.name, actual.dataType) == (expected.name, expected.dataType):
            columns.append(expected.name)
        else:
            columns.append(
                F.col(actual.name).cast(expected.dataType).alias(expected.name)
            )
    return df.select(*columns)


def _is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    if from_type.simpleString() == to_type.simpleString() or isinstance(
        from_type, NullType
    ):
        return True
    from_digits = _get_numeric_digits(from_type)
    to_digits = _get_numeric_digits(to_type)
    return (
        bool(from_digits and to_digits)
        and from_digits[0] <= to_digits[0]
        and from_digits[1] <= to_digits[1]
    )


def _get_numeric_digits(data_type: DataType) -> tuple[int, int] | None:
    """Return the (integer, fractional) digit counts of an exact numeric type, otherwise None."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    precision = _INTEGER_DIGITS.get(data_type.simpleString())
    return (precision, 0) if precision else None
