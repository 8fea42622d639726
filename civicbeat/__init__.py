"""civicbeat: a Spark-native incident warehouse and KPI engine.

The package reads four landed feeds (incident report deliveries, weather
result pages, a labor-market release log and exported spreadsheet grids),
profiles and cleans them, builds a star schema with a shared calendar and
reproducible surrogate keys, and answers the warehouse's KPI questions over
it.  Every step is a DataFrame function built from Spark's own expressions.

Layout:

* ``sources``   - declared-schema readers for the landing and the warehouse,
                  plus staging and overwrite sinks.
* ``functions`` - column expressions: day keys, calendar parts, unit
                  conversions, text-to-number parsing, map projection.
* ``operators`` - generic DataFrame operators: latest version per key,
                  cleaning statistics, gap-free ranked ids, profiles, linear
                  trends, the star query.
* ``plans``     - the warehouse itself: extracts, cleaning, dimensions,
                  facts, the analysis model, KPIs and the batch build.
* ``streaming`` - incremental jobs over the landing read as a stream.
"""

__version__ = "0.1.0"
