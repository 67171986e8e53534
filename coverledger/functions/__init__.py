"""Column expressions. All use built-in Spark functions, so they run on the JVM.

Unparseable values yield null and never fail a job, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as built-in Spark functions do."""
    return col(value) if isinstance(value, str) else value
