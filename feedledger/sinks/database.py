"""JDBC access to relational databases. Executors transfer the data; the Spark driver only issues SQL statements."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators.cleaning import conform_to_schema
from feedledger.schemas import LABEL_WIDTH, Schema, to_ddl

_WRITE_ATTEMPTS = 3
_NULL_SENTINEL = "<null>"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL types and syntax."""

    timestamp: str = "TIMESTAMP"
    label: str = f"VARCHAR({LABEL_WIDTH})"
    identity: str = "GENERATED ALWAYS AS IDENTITY"
    number_as_text: str = "{}"
    concatenate: Callable[[Sequence[str]], str] = (
        lambda parts: f"CONCAT({', '.join(parts)})"
    )
    takes_null_text: bool = True


DIALECTS = {
    "mysql": Dialect(timestamp="DATETIME(6)", identity="AUTO_INCREMENT"),
    "postgresql": Dialect(),
    # Derby measures string length in UTF-16 code units, so enforcing the width is left to ``conform``.
    # It also rejects the CLOB-typed nulls that Spark sends for string columns.
    "derby": Dialect(
        label="VARCHAR(32672)",
        number_as_text="TRIM(CHAR({}))",
        concatenate=" || ".join,
        takes_null_text=False,
    ),
}


class Database:
    """A JDBC client. ``properties`` are passed through; ``readers`` and ``writers`` limit concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        readers: int = 8,
        writers: int = 8,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"no dialect for {dialect_name!r}; known are {', '.join(DIALECTS)}"
            )
        self.spark = spark
        self.dialect = DIALECTS[dialect_name]
        self._url = url
        self._properties = dict(properties or {})
        self._readers = readers
        self._writers = writers

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes statements in one transaction. Commit on success, roll back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement.executeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def create_table(self, table: str, columns: Mapping[str, str]) -> None:
        """Create the table if it does not exist."""
        if not self._is_listed("getTables", table, None):
            with self.transaction() as execute:
                execute(f"CREATE TABLE {table} ({to_ddl(columns)})")

    def create_index(self, table: str, columns: Sequence[str]) -> None:
        """Create an index unless the table already has an index of any kind."""
        if not self._is_listed("getIndexInfo", table, False, True):
            with self.transaction() as execute:
                execute(
                    f"CREATE INDEX {table}_lookup ON {table} ({', '.join(columns)})"
                )

    def count(self, table: str) -> int:
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Truncate the table and reload it from ``df``, preserving the table definition.

        Each task commits independently, so a task that fails just after committing is retried and
        inserts duplicates. The row count is therefore verified afterwards, and the load is retried on a mismatch.
        """
        sentinel_columns = (
            []
            if self.dialect.takes_null_text
            else [name for name, data_type in df.dtypes if data_type == "string"]
        )
        output_df = (
            df.fillna(_NULL_SENTINEL, sentinel_columns) if sentinel_columns else df
        )
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            with self.transaction() as execute:
                execute(f"TRUNCATE TABLE {table}")
            self._insert(table, output_df)
            if self.count(table) == expected_count:
                break
        else:
            raise RuntimeError(
                f"{table} does not hold the {expected_count} rows that were sent to it"
            )
        with self.transaction() as execute:
            for name in sentinel_columns:
                execute(
                    f"UPDATE {table} SET {name} = NULL WHERE {name} = '{_NULL_SENTINEL}'"
                )

    def read(self, table: str, schema: Schema, partition_column: str) -> DataFrame:
        """Read the table in parallel, split on ``partition_column``, which must be a non-null integer column."""
        predicates = [
            f"ABS(MOD({partition_column}, {self._readers})) = {index}"
            for index in range(self._readers)
        ]
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        df = reader.jdbc(
            self._url, table, predicates=predicates, properties=self._properties
        )
        return conform_to_schema(
            df.toDF(*(name.lower() for name in df.columns)), schema
        )

    def _is_listed(self, method_name: str, table: str, *args: object) -> bool:
        """Return whether the given JDBC ``DatabaseMetaData`` method returns any rows for the table."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            table_identifier = connection.getCatalog(), connection.getSchema(), name
            with closing(
                getattr(metadata, method_name)(*table_identifier, *args)
            ) as result:
                return result.next()

    def _insert(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(numPartitions=self._writers, batchsize=5000)
        writer.jdbc(self._url, table, "append", self._properties)

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self._url, properties)
