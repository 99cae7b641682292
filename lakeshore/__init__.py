"""lakeshore: PySpark jobs that take raw CSV, JSON and text through raw,
trusted and refined lake zones to business answers.

Sub-packages:

* ``sources`` -- readers and writers (CSV variants, text, multi-line JSON,
  catalogue tables, zone sinks).
* ``functions`` -- column expressions (text keys, dates, exact numbers).
* ``operators`` -- reusable DataFrame operators (cleaning, ranking, keys,
  nesting, quality audits, generators).
* ``plans`` -- the jobs: store sales, library, rentals, tours, apps, actors,
  acquisitions, names, documents and the film lake.
* ``streaming`` -- the incremental trusted-feed job.
"""
