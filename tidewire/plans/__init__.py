"""Jobs of the feed.  Each takes a session and a data folder and returns a DataFrame.

- ``fetch_health``: API answers: flattening and publishing, statuses, retries, delays, page cuts.
- ``topic_health``: topic records: parsing, parse errors, offsets, order, lags, publishers, cadence.
- ``live_feed``: streaming jobs: topic to stage, hourly counts, dedup, watermark, alerts, quarantine.
- ``stage_load``: the CSV stage: listing, parsing, once-only loads, results, quarantine, upkeep.
- ``article_table``: the typed article table: publisher counts, clean-up sizing, dashboard feed.
- ``snapshot_report``: snapshots joined to the article table, and their coverage.
- ``titles``: title words, trends, near-copies, story clusters and the category model.
- ``estimates``: sketch-based estimates of distinct urls, heavy hitters and lag quantiles.
- ``refresh``: one scheduled run of the whole feed.
"""
