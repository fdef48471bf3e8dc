"""ledgerlens: sales analytics on Spark.

Load messy sales uploads, work out which columns hold dates, amounts, products
and regions, and compute KPIs, calendar trends, Pareto rankings, RFM segments,
inventory policy, dead stock and many-series forecasts, all as DataFrame jobs.

Sub-packages:

* ``sources``    -- reading tables, CSV bytes, PDF tables and the raw-file archive
* ``functions``  -- column expressions shared by the operators (values, calendars, cell parsing)
* ``operators``  -- DataFrame-in / DataFrame-out analytics
* ``plans``      -- named jobs that bind the operators to the sales tables
* ``streaming``  -- incremental versions of the jobs over arriving rows or files
"""

__version__ = "0.1.0"
