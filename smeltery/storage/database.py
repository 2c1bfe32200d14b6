"""A catalog database and the storage location of its tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.storage.catalog import validate_name, create_database, is_valid_name
from smeltery.storage.files import Location
from smeltery.storage.table import Table


class Database:
    """A handle to a job's database. Instantiating it creates nothing in the catalog or storage.

    `root` is any Hadoop URI and defaults to the session's warehouse. Several databases may share a
    root: each stores its files under `<root>/<name>.tables`.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.name = validate_name(name)
        self.root = Location(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        ).qualified()
        self.home = self.root / f"{self.name}.tables"
        self.progress_home = self.home / "_progress"

    def create(self) -> None:
        """Create the database in the catalog if it does not exist."""
        create_database(self.spark, self.name, (self.root / f"{self.name}.db").uri)

    def drop(self) -> None:
        """Drop the database if it exists, with all its tables, even those other tools created."""
        for table in self.tables():
            table.drop()
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")

    def table(self, name: str) -> Table:
        return Table(self, name)

    def tables(self) -> list[Table]:
        """List the tables with a directory in this database's storage, including dropped ones."""
        return [
            self.table(name) for name in self.home.children() if is_valid_name(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table. Unqualified names resolve to this database, not the session's current one."""
        return self.spark.table(name) if "." in name else self.table(name).read()
