"""ledgerloom: a Spark-native dimensional warehouse and data-quality engine.

It stages three raw source systems (a film-rental business, a food-trade
business and an HR system) as document collections, builds three star
schemas and a merged warehouse with conformed dimensions, rolls up monthly
sales and finance marts, and runs a catalogue of validation rules with an
audited ledger of runs.  Every job is a DataFrame / Spark SQL plan.

Packages:

* ``sources``    - declared source schemas, document collections, table sinks
* ``functions``  - column expressions: dates, calendars, names, flags, money
* ``operators``  - reusable DataFrame operators: surrogate keys, lookups,
                   latest-version selection, constraint checks
* ``plans``      - the jobs: exploration, stars, warehouse, marts, rules,
                   governance
* ``streaming``  - Structured Streaming ingest of rentals and payments
* ``jobs``       - one runnable function per job, taking (spark, source_dir);
                   ``python -m ledgerloom --list`` shows them
* ``parallel``   - submitting independent jobs from parallel threads
* ``session``    - recommended settings and the shared checkpoint folder
"""

__version__ = "0.1.0"
