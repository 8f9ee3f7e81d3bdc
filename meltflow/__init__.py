"""Spark analytics for electric-arc furnace production records.

The package profiles and cleans the raw wide heat log, derives process
features, validates keys across the seven-table production model, reports
production, yield, energy use and profitability per grade and month, audits
lab chemistry in batch or as a stream, and computes the tables behind the
distribution and correlation charts.  Every job is a Spark DataFrame plan;
only fitted scalars (means, caps, fitted lambdas) ever reach the driver.

Layout:

* ``sources``   -- table schemas, readers, catalog publishing and file export
* ``functions`` -- column expressions shared by all jobs (rounding, safe division, ...)
* ``operators`` -- DataFrame operators: profiling, cleaning, features, chart data
* ``plans``     -- the production reports, the cleaning pipeline and runnable jobs
* ``streaming`` -- the incremental lab-report audit
"""

__version__ = "0.1.0"
