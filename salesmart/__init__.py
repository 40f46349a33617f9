"""salesmart: a PySpark engine that turns a wholesale distributor's operational tables into a
sales data warehouse.

Layers:

* ``sources``   -- reading the landed lake, landing new batches (full, by id, by edit date), CSV
                   and JDBC extracts.
* ``operators`` -- reusable DataFrame operators: current state of versioned tables, keyed merges
                   (type-1 upsert, change classification, type-2 history), skew-aware joins.
* ``functions`` -- column functions: date keys, calendar attributes, exact money measures, JSON
                   custom fields, name normalisation.
* ``plans``     -- table builders and reports: the star schema (five dimensions, calendar, sales
                   fact), warehouse refresh and sinks, sales and customer analytics, data audits.
* ``streaming`` -- Structured Streaming jobs over landed tables.

Every operator is a plain ``DataFrame -> DataFrame`` function; I/O happens only at the edges
(``sources`` and the sinks in ``plans.warehouse``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
