"""Predefined queries over an order warehouse, each a function of ``(spark, data_dir)``.

``data_dir`` is the root folder of a ``sources.warehouse.Warehouse``. Queries that write data use a
new scratch folder and return the data read back from it. The ``sql`` folder holds independent
reference implementations of the queries, used by ``cross_checks``.
"""
