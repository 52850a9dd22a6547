"""tillscope: customer analytics for retail sales data on Apache Spark.

The package turns raw retail staging tables (sales lines, customers, sale
times, items, stores, payment methods and report grants) into a checked star
schema and builds the analyses a retail dashboard reads from it: revenue
reports, RFM segmentation, market basket rules, cohort retention and customer
lifetime value, plus streaming maintenance of the headline figures.

Layout:

* ``sources``   readers and writers: raw tables, staging CSV, tables, views, CSV exports
* ``functions`` column helpers: date-time parsing, weeks, dense keys, quantiles, lgamma
* ``operators`` DataFrame-to-DataFrame analyses, one module per subject
* ``plans``     whole jobs: the star build, the warehouse build, the weekly refresh
* ``streaming`` micro-batch maintenance of the warehouse and dashboard figures
"""

__version__ = "0.1.0"
