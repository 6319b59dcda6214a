"""meetpulse: batch and streaming analytics over an event-RSVP message feed, on Spark.

The library turns raw JSON RSVP messages into typed records, loads them into an
hourly fact table, computes trailing-hour reports (RSVPs per country, active
groups per US state, top topic per country), runs windowed streaming views of
countries, cities, groups and events, folds those result streams into
cumulative keyed views, and answers keyed lookups against the views as they
stood at any point in time.

Layout:

* ``functions``  - column expressions (time conversion, JSON, windows).
* ``sources``    - reading and writing messages and tables.
* ``operators``  - DataFrame -> DataFrame transforms (decode, reports, views,
                   merges, lookups).
* ``streaming``  - Structured Streaming jobs with checkpoints and sinks.
* ``plans``      - runnable jobs of ``(spark, tables_dir)`` over landed tables.
"""

__version__ = "0.1.0"
