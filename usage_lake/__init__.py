"""Usage-log and API-audit analytics on Spark.

Readers and writers live in ``sources``, column rules in ``functions``, datasets,
reports and metrics in ``operators``, runnable jobs in ``plans`` and Structured
Streaming pipelines in ``streaming``.
"""

__version__ = "0.1.0"
