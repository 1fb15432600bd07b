"""fraudscope: card-transaction fraud analytics on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame (``fraudscope.operators``).
Readers and writers live in ``fraudscope.sources``, column expressions in
``fraudscope.functions``, end-to-end jobs and table-level queries in ``fraudscope.plans``,
and continuous versions of the jobs in ``fraudscope.streaming``.
"""

__version__ = "0.1.0"
