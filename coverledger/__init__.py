"""PySpark jobs for employee-benefits data: plan coverage, claim costs and employee rosters.

- ``functions``: column expressions, such as date parsing and EIN formats
- ``operators``: DataFrame transformations parameterized by column name
- ``sources``: reading inputs, and storing and publishing results
- ``plans``: batch jobs that apply the operators to the benefits tables
- ``streaming``: streaming jobs that update results incrementally as files arrive
"""

__version__ = "0.1.0"
