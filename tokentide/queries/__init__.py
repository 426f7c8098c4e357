"""Named queries that expose every report and job as a function of `(spark, data_dir)`.

`data_dir` holds the input tables defined in `tokentide.sources.schemas`. Keyword arguments set dates and
other parameters. Queries that write tables take an `output` folder, defaulting to a temporary folder
that lasts until the application ends. Each query is also a subcommand of `python -m tokentide`.

Each module has a matching `_sql` module with DuckDB reference implementations of the queries that
can be expressed in SQL. The tests compare the two.
"""
