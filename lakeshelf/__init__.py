"""lakeshelf: a batch feature store on a data lake, written as Spark DataFrame jobs.

Point-in-time features per entity over trailing windows, a feature store with
a searchable catalog, labelled targets and training sets, and exports to
files, catalog tables and JDBC databases.
"""

__version__ = "0.1.0"
