"""Jobs and reports exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` contains the six input tables; see :class:`footfall.queries.dataset.Dataset`. Queries
treat it as read-only and write job output to a new scratch directory, so running a query is a dry
run of the job. Default dates fall in the spring 2022 season that the jobs replay.

Queries that can be expressed exactly in SQL have a ``.sql`` file of the same name in their package.
"""
