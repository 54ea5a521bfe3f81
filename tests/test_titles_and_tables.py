"""Near-copies, story clusters, the category model, compaction, upsert and the full run."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tidewire.plans import article_table as at
from tidewire.plans import stage_load as sl
from tidewire.plans import topic_health as th
from tidewire.workspace import new_run_dir

WORD = re.compile(r"[^\W_]+")


def _words(title):
    return frozenset(WORD.findall(title.lower()))


def _true_pairs(titles):
    sets = {t: _words(t) for t in titles}
    sets = {t: s for t, s in sets.items() if s}
    out = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            out[(a, b)] = j
    return out


def _titles(spark, d):
    return [r["title"] for r in th.articles(spark, d).where(F.col("title").isNotNull()).select("title").distinct().collect()]


def test_compaction_keeps_the_row_bag(spark, odd):
    from tidewire.operators.compaction import compact_stage, current_stage_folder

    root = new_run_dir(spark, "test_compaction")
    assert current_stage_folder(spark, root) is None
    rows = sl.stage_parse_rows(spark, odd).select("title", "source", "publishedAt", "url")
    compact_stage(spark, rows.where("title <> 'title' or title is null"), root, 1)
    assert current_stage_folder(spark, root).startswith(root)
    back = Counter(map(tuple, sl.stage_compaction(spark, odd).collect()))
    rows = sl.stage_parse_rows(spark, odd).select("title", "source", "publishedAt", "url").collect()
    header = ("title", "source", "publishedAt", "url")
    want = Counter(tuple(r) for r in rows if tuple(r) != header)
    assert back == want


def test_upsert_keeps_latest_per_url(spark, sf001):
    merged = {r["url"]: tuple(r) for r in sl.article_upsert_merge(spark, sf001).collect()}
    incoming = [tuple(r) + (1,) for r in sl.stage_load_news_tables(spark, sf001).collect()]
    target = [tuple(r) + (0,) for r in spark.read.parquet(f"{sf001}/loaded_articles.parquet").collect()]
    best = {}

    def rank(row):
        title, source, published, url, inc = row
        return (published is not None, published, inc, title is not None, title, source is not None, source)

    for row in target + incoming:
        if row[3] is None:
            continue
        if row[3] not in best or rank(row) > rank(best[row[3]]):
            best[row[3]] = row
    assert merged == {u: r[:4] for u, r in best.items()}


def test_source_enrich_keeps_every_row(spark, odd):
    assert at.source_enrich(spark, odd).count() == spark.read.parquet(f"{odd}/loaded_articles.parquet").count()


def test_report_fails_without_url_key(spark):
    from tidewire.sources.snapshots import require_key

    # Made-up snapshot lines that never name a url.
    lines = spark.createDataFrame([('{"title": "a"}',), ('{"Title": "b", "source": "s"}',)], "line STRING")
    import pytest

    with pytest.raises(ValueError):
        require_key(lines, "url")
    require_key(spark.createDataFrame([('{"URL": null}',)], "line STRING"), "url")


def test_report_fails_on_key_collision(spark):
    import pytest

    from tidewire.sources.snapshots import parse_snapshot_lines

    # Made-up line whose keys collide once lower-cased.
    lines = spark.createDataFrame([("f", 1, '{"url": "a", "URL": "b"}')], "file STRING, line_no BIGINT, line STRING")
    with pytest.raises(Exception):
        parse_snapshot_lines(lines).collect()


def test_jsonl_files_read_with_line_numbers(spark):
    from tidewire.sources.snapshots import parse_snapshot_lines, read_jsonl
    from tidewire.workspace import new_run_dir

    folder = new_run_dir(spark, "test_jsonl")
    # Made-up snapshot files: key case differs between files, one line repeats.
    spark.createDataFrame(
        [('{"title": "a", "url": "u1"}\n{"title": "a", "url": "u1"}',), ('{"Title": "b", "URL": "u2", "publishedAt": "x"}',)],
        "value STRING",
    ).repartition(2).write.text(folder)
    rows = parse_snapshot_lines(read_jsonl(spark, folder)).collect()
    assert sorted((r["line_no"], r["title"], r["url"]) for r in rows) == [(1, "a", "u1"), (1, "b", "u2"), (2, "a", "u1")]


def test_components_of_a_long_chain(spark):
    from tidewire.operators.similarity import connected_components

    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("x1",), ("x2",)], "node STRING")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)] + [("x1", "x2")], "a STRING, b STRING")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(n))
    assert got["x1"] == got["x2"] == "x1"


def test_similar_sets_equal_all_pairs_and_few_others_meet(spark):
    import random

    from tidewire.operators.similarity import meeting_sets, numbered_sets, set_pairs

    # Made-up headlines of few different phrases, some with a long common ending.
    pick = random.Random(7)
    phrases = [[" ".join(f"{kind}{n}{part}" for part in "abc") for n in range(6)] for kind in ("who", "what", "where")]
    ending = " ".join(f"more{n}" for n in range(40))
    texts = {" ".join(pick.choice(some) for some in phrases) + f" word{pick.randrange(60)}" for _ in range(400)}
    texts |= {f"{text} {ending}" for text in sorted(texts)[:20]}
    rows = [(" ".join(sorted(text.split())), sorted(text.split()), len(text.split())) for text in texts]
    sets = numbered_sets(spark.createDataFrame(rows, "set_key STRING, words ARRAY<STRING>, n INT"))
    words = {r["id"]: frozenset(r["words"]) for r in sets.collect()}
    for threshold in (0.5, 0.8):
        true = {(a, b) for a, b in combinations(sorted(words), 2) if len(words[a] & words[b]) >= threshold * len(words[a] | words[b])}
        assert {(r["ia"], r["ib"]) for r in set_pairs(sets, threshold).collect()} == true
    assert len(true) <= meeting_sets(sets, 0.8).count() <= 2 * len(true)


def test_long_similar_sets_are_linked_without_a_row_for_each_pair(spark, monkeypatch):
    import random

    from tidewire.operators import similarity

    monkeypatch.setattr(similarity, "GROUP_SETS", 40)
    # Made-up headlines: two large families of long ones, in which most are similar, and many short ones.
    pick = random.Random(11)
    endings = [[f"{name}{n}" for n in range(40)] for name in ("more", "other")]
    sets = {frozenset(pick.sample(range(60), 6)) for _ in range(300)}
    texts = [tuple(sorted([f"word{w}" for w in some] + (endings[n % 2] if n < 200 else []))) for n, some in enumerate(sorted(sets, key=sorted))]
    texts += [tuple(sorted(pick.sample([f"short{n}" for n in range(9)], k))) for k in (6, 7, 8) for _ in range(20)]
    rows = [(" ".join(words), list(words), len(words)) for words in set(texts)]
    numbered = similarity.numbered_sets(spark.createDataFrame(rows, "set_key STRING, words ARRAY<STRING>, n INT"))
    words = {r["id"]: frozenset(r["words"]) for r in numbered.collect()}
    true = {(a, b) for a, b in combinations(sorted(words), 2) if len(words[a] & words[b]) >= 0.8 * len(words[a] | words[b])}
    found = [(r["ia"], r["ib"]) for r in similarity.set_pairs(numbered).collect()]
    assert len(found) == len(true) and set(found) == true

    def components(pairs):
        label = {i: i for i in words}
        for a, b in pairs:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if at == old else at for i, at in label.items()}
        return label

    links = {(r["ia"], r["ib"]) for r in similarity.linking_pairs(numbered).collect()}
    assert {(min(pair), max(pair)) for pair in links} <= true
    assert components(links) == components(true)
    assert len(links) < len(true) / 2
