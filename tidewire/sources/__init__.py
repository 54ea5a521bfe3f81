"""Readers for the feed's inputs: tables, the topic, the CSV stage and snapshots."""
