"""Named plans that run a job or report on the tables in a data directory, called as ``plan(spark, data_dir)``.

Plans that write output accept an ``output_dir``, which defaults to a new path in the shared checkpoint directory.
The ``*_SQL`` constant next to a plan is its DuckDB reference query; the tests check that their results match.
"""
