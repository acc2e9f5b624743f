"""Catalog databases for external tables. Dropping a database does not delete table data."""

from __future__ import annotations

from urllib.parse import unquote

from stratamart.functions.quoting import quote_identifier, quote_literal
from stratamart.storage.folders import Folder


class Database:
    """A catalog database whose tables are each stored under `<root>/<table>`."""

    def __init__(self, root: Folder, name: str):
        self.spark = root.spark
        self.root = root
        self.name = name
        # Spark deletes a database's location on drop, so use an empty folder separate from the table data.
        self._folder = root / "_databases" / name

    def qualified(self, table: str) -> str:
        """Return the table's qualified name, quoted for SQL."""
        return quote_identifier(self.name, table)

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(quote_identifier(self.name))

    def create(self) -> None:
        """Create the database if it doesn't exist."""
        if not self.exists():
            location = quote_literal(self._folder.path)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {location}"
            )

    def refuse_foreign(self, table: str) -> None:
        """Raise `ValueError` if the table exists but is not an external table at the expected location."""
        if self.spark.catalog.tableExists(self.qualified(table)) and not self._is_own(
            table
        ):
            raise ValueError(
                f"The catalog already has a table {self.qualified(table)} outside {self.root.path}"
            )

    def drop(self) -> None:
        """Drop the tables stored under `root`, then the database unless it was created elsewhere or is not empty."""
        if not self.exists():
            return
        for table in filter(self._is_own, self._tables()):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        # Unlike table locations, database locations are reported as percent-encoded URIs.
        location = unquote(
            self._describe(f"DATABASE {quote_identifier(self.name)}")["Location"]
        )
        if location == self._folder.path and not self._tables():
            self.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(self.name)} RESTRICT"
            )

    def _tables(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.name)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def _is_own(self, table: str) -> bool:
        metadata = self._describe(f"TABLE EXTENDED {self.qualified(table)}")
        return metadata["Type"] == "EXTERNAL" and metadata["Location"].startswith(
            f"{(self.root / table).path}/"
        )

    def _describe(self, target: str) -> dict[str, str]:
        return {
            row[0]: row[1] for row in self.spark.sql(f"DESCRIBE {target}").collect()
        }
