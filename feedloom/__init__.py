"""feedloom: a Spark-native pipeline for a stream of social posts.

Raw keyed JSON messages are validated, dated and landed as Bronze objects;
Bronze is cast, flattened and de-duplicated into Silver; Silver is rolled up
into hourly and daily Gold tables with ranking views, dashboard queries and
trend, graph, sketch and model jobs on top.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code serves batch jobs, streaming micro-batches and ad-hoc SQL.
"""

__version__ = "0.1.0"
