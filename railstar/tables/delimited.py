"""External catalog tables over comma-delimited text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from railstar import files
from railstar.functions.columns import quoted
from railstar.functions.dates import DATE_PATTERN
from railstar.sources.delimited import INTEGER_PATTERN
from railstar.tables.catalog import Database, to_sql_literal

# Patterns a field must match before casting. A cast alone accepts padding and nonstandard years.
_TYPE_PATTERNS = {IntegralType: INTEGER_PATTERN, DateType: DATE_PATTERN}


@dataclass(frozen=True)
class DelimitedTable:
    """Headerless, unquoted text files in the directory ``path``, queried as the table ``name``.

    ``columns`` is a DDL column list. Missing or malformed fields become null and extra fields are
    ignored; neither drops the row. Lines that are empty or contain only spaces are skipped.

    Spark's CSV parser is more permissive about numbers, dates and blank lines, so the files back
    the external table ``<name>_lines``, and ``name`` is a view that splits and casts the lines.
    """

    database: Database
    name: str
    columns: str
    path: str

    @property
    def sql_name(self) -> str:
        return self.database.table_name(self.name)

    @property
    def _lines_table(self) -> str:
        return self.database.table_name(f"{self.name}_lines")

    def declare(self) -> None:
        """Create the table and view if they don't exist, exposing any files already at ``path``."""
        spark = self.database.spark
        self.database.create()
        files.make_folder(spark, self.path)
        spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {self._lines_table} (line string) USING text "
            f"LOCATION {to_sql_literal(files.qualify_path(spark, self.path))}"
        )
        schema = StructType.fromDDL(self.columns)
        select_list = ", ".join(
            _typed(*indexed_field) for indexed_field in enumerate(schema)
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.sql_name} AS SELECT {select_list} FROM "
            f"(SELECT split(line, ',') AS fields FROM {self._lines_table} WHERE trim(line) <> '')"
        )

    def load(self, source: str, *, overwrite: bool = True) -> None:
        """Load the lines at ``source`` into the table unchanged, overwriting it by default."""
        lines_df = self.database.spark.read.text(source)
        lines_df.write.insertInto(self._lines_table, overwrite=overwrite)

    def select_all(self) -> DataFrame:
        """Return all rows by querying the catalog view."""
        return self.database.spark.sql(f"SELECT * FROM {self.sql_name}")


def _typed(index: int, field: StructField) -> str:
    expr = f"nullif(get(fields, {index}), '')"
    for data_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(field.dataType, data_type):
            expr = f"CASE WHEN {expr} RLIKE {to_sql_literal(pattern)} THEN {expr} END"
    return (
        f"try_cast({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
    )
