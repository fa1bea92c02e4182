"""kpiloom: sales-funnel KPIs and plan-versus-actual reporting on Spark.

The package turns the activity records of a recruiting firm (interviews,
matchings, proposals, settings, deals, job distributions) into weekly,
monthly and fiscal-quarter KPI reports.  Every KPI is declared once and
evaluated as ordinary DataFrame operations, so totals, breakdowns and
organisation roll-ups share one definition.

Sub-packages:

* ``sources``   - typed table loading, exported sheet grids, JDBC, sinks
* ``functions`` - column-level helpers: calendars, criteria, coercion, display
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, lookup, blocks)
* ``plans``     - the report jobs themselves
* ``streaming`` - incremental counters fed by arriving export files
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
