"""Lost articles against a plain count over rows of every hop, and their return to the table."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_root
from tidewire.plans import feed_repair, fetch_health, stage_load, topic_health
from tidewire.sources.catalog import read_table
from tidewire.workspace import new_run_dir

TOKENS = {None: None, "": None, "NULL": None, "\\N": None}


def _clean(text):
    text = text and text.strip(" ")
    return TOKENS.get(text, text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_equals_counts_over_all_rows(spark, folder):
    data = f"{data_root()}/{folder}"
    header = ("title", "source", "publishedAt", "url")
    hops = [
        fetch_health.answer_articles_rows(spark, data).collect(),
        topic_health.articles(spark, data).where("topic = 'news.headlines'").collect(),
        [r for r in stage_load.stage_parse_rows(spark, data).collect() if tuple(r[c] for c in header) != header],
        read_table(spark, data, "loaded_articles").collect(),
    ]
    counts = [Counter(r["url"].strip(" ") for r in rows if r["url"]) for rows in hops]
    expected = {}
    for url in set().union(*counts) - {""}:
        found = [c[url] for c in counts]
        first = next(i for i, n in enumerate(found) if n)
        expected[url] = (*found, next((feed_repair.HOPS[i] for i in range(first, 4) if not found[i]), None))
    assert {r["url"]: tuple(r)[1:] for r in feed_repair.feed_loss_audit(spark, data).collect()} == expected
    assert {lost for *_, lost in expected.values()} >= {None, "staged"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_appends_what_only_the_topic_has(spark, folder):
    data = f"{data_root()}/{folder}"
    root = new_run_dir(spark, "test_backfill")
    table = [*stage_load.stage_load_news_tables(spark, data).collect(), *read_table(spark, data, "loaded_articles").collect()]
    known = {r["url"] for r in table}
    best = {}
    for r in topic_health.articles(spark, data).where("topic = 'news.headlines'").selectExpr("*", "nullif(trim(publishedAt), '') is null untimed").collect():
        url, published = _clean(r["url"]), _clean(r["publishedAt"])
        if url is None or url in known or (published is not None and r["published_at"] is None and published == r["publishedAt"]):
            continue
        place = (r["timestamp"], r["partition"], r["offset"])
        if url not in best or place > best[url][0]:
            best[url] = (place, _clean(r["title"]), _clean(r["source"]), r["published_at"])
    added = feed_repair.feed_gap_backfill(spark, data, root).collect()
    assert added and {r["url"]: (r["title"], r["source"], r["publishedAt"]) for r in added} == {u: b[1:] for u, b in best.items()}
    assert len(added) == len(best)
    assert feed_repair.feed_gap_backfill(spark, data, root).count() == 0
