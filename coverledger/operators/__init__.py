"""Generic DataFrame operators that take column names and work on any table with a matching schema.

All of them assume that a single key may hold a third of the rows. They handle skew in three ways:

- Rows are pre-aggregated to one per key and day before any window function, so the number of days
  bounds how many rows a task sorts per key.
- Where every row must be ordered, hot keys are split into blocks (``ordering``).
- Many-to-few joins are structured so that Spark can split a hot key (``joins``).
"""
