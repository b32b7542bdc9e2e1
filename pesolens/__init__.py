"""pesolens: batch and streaming fraud analytics for peso-denominated bank transactions on Spark.

The library turns raw banking tables (transactions, customers, accounts and the
downloaded daily MXN/USD rate files) into enriched fraud alerts, breakdown
reports, data-quality findings and staged or published copies.  Every job is a
composition of Spark DataFrame operations, so the same code runs on a laptop in
local mode or on a large cluster.

Layout:

* ``functions``  Column -> Column helpers (parsing, bands, calendar parts, rounding).
* ``sources``    Readers and writers: Parquet tables, rate files, CSV, JDBC.
* ``operators``  DataFrame -> DataFrame building blocks (enrichment, reports, checks).
* ``plans``      Named jobs of ``(spark, data_dir)`` that read the tables and run one dataflow.
* ``streaming``  Structured Streaming versions of the alert and report jobs.
"""

__version__ = "0.1.4"
