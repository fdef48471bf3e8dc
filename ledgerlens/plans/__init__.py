"""Named jobs: the operators bound to the sales tables of a data folder.

Every job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame.  Jobs that must also write results
(reports, exports, archives) write under the shared checkpoint folder.
"""
