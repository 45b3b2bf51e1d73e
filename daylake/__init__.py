"""daylake: daily clickstream and marketing analytics on Apache Spark.

The package turns the raw tables of a shop's tracking database (page views,
product interactions, order lines, ad engagements), an identity-link JSON feed
and campaign CSV lists into a date-partitioned Parquet lake, daily traffic
reports, identity tables and audience counts.

Layout:

* ``daylake.functions`` -- column expressions (partner codes, URL parts, dates).
* ``daylake.sources`` -- readers: event tables, JDBC, feed files, campaign CSV, the lake.
* ``daylake.sinks`` -- partitioned Parquet and CSV writers, publishing.
* ``daylake.operators`` -- DataFrame-to-DataFrame transforms.
* ``daylake.plans`` -- end-to-end jobs and analytic reports over a table root.
* ``daylake.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
