"""JDBC access to tables in a relational database."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillworks.sources.folders import materialize

# Dialects that quote identifiers with backticks instead of double quotes.
_BACKTICK_URL_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:")
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its options (such as ``user``) and maximum concurrent connections."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database embedded in the driver JVM, for test runs.

        It opens no port and is not visible to other processes, so it requires a local master.
        """
        sc = spark.sparkContext
        if not sc._jsc.sc().isLocal():
            raise ValueError(
                "name a database: executors cannot reach one in this process's memory"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        sc._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream_method
        )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_by`` if it exists."""
        reader = self._reader(spark).option("dbtable", table)
        unpartitioned_df = reader.load()
        partition_col = next(
            (name for name in unpartitioned_df.columns if name.lower() == split_by),
            None,
        )
        if partition_col is None:
            return unpartitioned_df
        quoted_col = self.quoted(partition_col)
        bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        return reader.options(
            partitionColumn=partition_col,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        ).load()

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Write a DataFrame to a new table, or append to one with ``mode='append'``."""
        writer = df.write.format("jdbc").mode(mode).options(**self.options)
        writer.options(
            url=self.url, dbtable=table, numPartitions=self.connections
        ).save()

    def stage(self, df: DataFrame, prefix: str, key_col: str) -> str:
        """Write to a new staging table with a unique index on ``key_col`` and return its name.

        Losing an executor just after its task commits causes a retry that duplicates rows, so
        the row count is validated and the table is rewritten on a mismatch.
        """
        spark, df = df.sparkSession, materialize(df)
        for _ in range(_MAX_WRITE_ATTEMPTS):
            suffix = uuid.uuid4().hex[:12]
            table = f"{prefix}_{suffix}"
            self.write(df, table)
            if self.read(spark, table, split_by=key_col).count() == df.count():
                index_ddl = f"CREATE UNIQUE INDEX key_{suffix} ON {table} ({self.quoted(key_col)})"
                self.execute(spark, index_ddl)
                return table
            self.execute(spark, f"DROP TABLE {table}")
        raise RuntimeError(
            "the database does not hold the rows that were written to it"
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return True if the table exists. Raises if the database is unreachable."""
        with self._connection(spark) as connection:
            return _get_jdbc_package(spark).JdbcUtils.tableExists(
                connection, self._jvm_options(spark, table)
            )

    def rename(self, spark: SparkSession, table: str, new_name: str) -> None:
        """Rename a table within its schema."""
        if not self.url.startswith(_BACKTICK_URL_PREFIXES):
            new_name = new_name.rpartition(".")[2]
        if self.url.startswith("jdbc:derby:"):
            self.execute(spark, f"RENAME TABLE {table} TO {new_name}")
        else:
            self.execute(spark, f"ALTER TABLE {table} RENAME TO {new_name}")

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return (
            f"`{column}`"
            if self.url.startswith(_BACKTICK_URL_PREFIXES)
            else f'"{column}"'
        )

    def _connection(self, spark: SparkSession) -> closing:
        """Open a connection with the same connection factory as Spark's JDBC reader."""
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        )
        return closing(
            dialect.createConnectionFactory(self._jvm_options(spark, "none")).apply(-1)
        )

    def _jvm_options(self, spark: SparkSession, table: str):
        options = {**self.options, "url": self.url, "dbtable": table}
        scala_options = spark.sparkContext._jvm.PythonUtils.toScalaMap(options)
        return _get_jdbc_package(spark).JdbcOptionsInWrite(scala_options)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            preferTimestampNTZ=True, fetchsize=10_000
        )
        return reader.options(url=self.url, **self.options)


def _get_jdbc_package(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.spark.sql.execution.datasources.jdbc
