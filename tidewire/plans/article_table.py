"""Jobs over the typed article table: publisher counts, clean-up sizing and the dashboard feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.sources.catalog import read_table

SAMPLE_SEED = 20250617


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_articles")


def daily_counts(articles: DataFrame) -> DataFrame:
    """Per publisher and publication day: rows and distinct non-null urls."""
    dated = articles.where(F.col("source").isNotNull() & F.col("publishedAt").isNotNull())
    return dated.groupBy("source", F.to_date("publishedAt").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.countDistinct("url").alias("urls")
    )


def source_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher and publication day: rows of the article table and distinct urls."""
    return daily_counts(_articles(spark, data_dir))


def top_sources_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per day, the ``k`` publishers with the most distinct articles (ties by name)."""
    counts = daily_counts(_articles(spark, data_dir))
    w = Window.partitionBy("day").orderBy(F.col("urls").desc(), F.col("source").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "source", "urls")
    )


def rolling_source_volume(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per publisher and active day, distinct urls published over the trailing ``days`` days."""
    a = _articles(spark, data_dir).where(
        F.col("source").isNotNull() & F.col("publishedAt").isNotNull() & F.col("url").isNotNull()
    )
    daily = a.select("source", F.to_date("publishedAt").alias("pub_day"), "url").distinct()
    active = daily.select("source", F.col("pub_day").alias("day")).distinct()
    spread = daily.select(
        "source", "url", F.explode(F.sequence(F.col("pub_day"), F.date_add("pub_day", days - 1))).alias("day")
    )
    return (
        spread.join(active, ["source", "day"], "left_semi")
        .groupBy("source", "day")
        .agg(F.countDistinct("url").alias("urls_7d"))
    )


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct urls by the hour of day of their earliest publication time."""
    first = (
        _articles(spark, data_dir)
        .where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("publishedAt").alias("first_pub"))
        .where(F.col("first_pub").isNotNull())
    )
    return first.groupBy(F.hour("first_pub").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("urls"))


def enrich_sources(articles: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each article's publisher description (exact name match; null when unlisted)."""
    desc = directory.select("source", "source_description")
    return articles.join(desc, ["source"], "left").select(*articles.columns, "source_description")


def source_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article row with its publisher's description from the source directory."""
    return enrich_sources(_articles(spark, data_dir), read_table(spark, data_dir, "news_sources"))


def source_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: rows, distinct urls, latest publication, listing and description.

    The article table is aggregated per publisher before the directory is joined, so only one
    row per publisher meets the join.
    """
    per_source = (
        _articles(spark, data_dir)
        .where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("url").alias("urls"), F.max("publishedAt").alias("latest"))
    )
    directory = read_table(spark, data_dir, "news_sources").select("source", "source_description", F.lit(True).alias("_listed"))
    return per_source.join(directory, ["source"], "left").select(
        "source", "rows", "urls", "latest", F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"), "source_description"
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, distinct urls and distinct publishers for every subset of day, country and category.

    Country and category are those of the article's publisher in the source directory.  Repeated
    articles are counted before the directory is joined.  Articles and publishers are then summed up from
    a row for each day and publisher, so only distinct urls are spread over the eight subsets.
    """
    directory = read_table(spark, data_dir, "news_sources").select("source", "country", "category")
    day = F.to_date("publishedAt").alias("day")
    per_url = _articles(spark, data_dir).groupBy(day, "source", "url").agg(F.count(F.lit(1)).alias("n"))
    per_source = per_url.groupBy("day", "source").agg(F.sum("n").alias("n")).join(directory, "source", "left")
    by = ["day", "country", "category"]
    subset = [F.grouping(c).alias(f"no_{c}") for c in by]
    rows = per_source.cube(*by).agg(*subset, F.sum("n").alias("articles"), F.countDistinct("source").alias("publishers"))
    urls = per_url.select("day", "source", "url").join(directory, "source", "left").cube(*by).agg(*subset, F.countDistinct("url").alias("urls"))
    r, u = rows.alias("r"), urls.alias("u")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"u.{c}")) for c in [*by, *[f"no_{c}" for c in by]]]
    flags = [(F.col(f"r.no_{c}") == 0).alias(f"by_{c}") for c in by]
    return r.join(u, same).select(*flags, *[f"r.{c}" for c in by], "articles", "urls", "publishers")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows equal in all four columns (null equal to null), with their size."""
    return (
        _articles(spark, data_dir)
        .groupBy("title", "source", "publishedAt", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urls carrying two or more distinct titles, with the number of titles and of rows."""
    return (
        _articles(spark, data_dir)
        .where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.countDistinct("title").alias("titles"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("titles") >= 2)
    )


def latest_per_url(articles: DataFrame) -> DataFrame:
    """One row per url: the latest published version (ties: greatest title, then source).

    A struct maximum picks the row in one partial aggregation, so a url with very many rows is
    combined map-side instead of being sorted in one task.  Nulls order lowest.
    """
    return (
        articles.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.max(F.struct("publishedAt", "title", "source")).alias("_best"), F.count(F.lit(1)).alias("copies"))
        .select("url", "_best.title", "_best.source", "_best.publishedAt", "copies")
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per url of the article table: its latest published version and its row count."""
    return latest_per_url(_articles(spark, data_dir))


def sample_rows(articles: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw hashes the seed with the row's file name and position in that file, so it does not
    depend on how the scan is split into tasks and repeated rows are drawn independently.
    """
    scale = 1_000_000
    draw = F.pmod(
        F.xxhash64(F.lit(seed), F.regexp_extract(F.col("_metadata.file_path"), r"[^/]*$", 0), F.col("_metadata.row_index")),
        F.lit(scale),
    )
    return articles.where(draw < F.lit(int(round(fraction * scale))))


def sample_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one in a hundred rows of every publisher, the same rows on every run."""
    a = _articles(spark, data_dir)
    return sample_rows(a.where(F.col("source").isNotNull())).select("title", "source", "publishedAt", "url")


# Reference SQL (DuckDB) for these jobs, over views named after the tables.

SOURCE_DAILY_COUNTS_SQL = """
SELECT source, CAST("publishedAt" AS DATE) AS day, count(*) AS articles, count(DISTINCT url) AS urls
FROM loaded_articles WHERE source IS NOT NULL AND "publishedAt" IS NOT NULL GROUP BY 1, 2"""
TOP_SOURCES_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, source, urls FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY urls DESC, source ASC) AS rank FROM ({SOURCE_DAILY_COUNTS_SQL}) c) r
WHERE rank <= 5"""
ROLLING_7D_SOURCE_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT source, CAST("publishedAt" AS DATE) AS day, url FROM loaded_articles
           WHERE source IS NOT NULL AND "publishedAt" IS NOT NULL AND url IS NOT NULL)
SELECT a.source, a.day, count(DISTINCT d.url) AS urls_7d
FROM (SELECT DISTINCT source, day FROM d) a JOIN d ON d.source = a.source AND d.day BETWEEN a.day - 6 AND a.day
GROUP BY a.source, a.day"""
HOURLY_PUBLISH_HISTOGRAM_SQL = """
SELECT CAST(hour(f) AS INTEGER) AS hour, count(*) AS urls FROM (
  SELECT url, min("publishedAt") AS f FROM loaded_articles WHERE url IS NOT NULL GROUP BY url) u
WHERE f IS NOT NULL GROUP BY 1"""
SOURCE_ENRICH_SQL = """
SELECT a.title, a.source, a."publishedAt", a.url, s.source_description
FROM loaded_articles a LEFT JOIN news_sources s ON a.source = s.source"""
SOURCE_KPIS_SQL = """
SELECT a.source, count(*) AS rows, count(DISTINCT a.url) AS urls, max(a."publishedAt") AS latest,
  bool_or(s.source IS NOT NULL) AS listed, any_value(s.source_description) AS source_description
FROM loaded_articles a LEFT JOIN news_sources s ON a.source = s.source WHERE a.source IS NOT NULL GROUP BY a.source"""
DASHBOARD_TOTALS_SQL = """
SELECT grouping(day) = 0 AS by_day, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
  day, country, category, count(*) AS articles, count(DISTINCT url) AS urls, count(DISTINCT source) AS publishers
FROM (SELECT CAST(a."publishedAt" AS DATE) AS day, s.country, s.category, a.url, a.source
      FROM loaded_articles a LEFT JOIN news_sources s ON a.source = s.source) r
GROUP BY CUBE (day, country, category)"""
EXACT_DUPLICATE_ROWS_SQL = """
SELECT title, source, "publishedAt", url, count(*) AS copies FROM loaded_articles GROUP BY ALL HAVING count(*) >= 2"""
URL_TITLE_CONFLICTS_SQL = """
SELECT url, count(DISTINCT title) AS titles, count(*) AS rows FROM loaded_articles WHERE url IS NOT NULL
GROUP BY url HAVING count(DISTINCT title) >= 2"""
ARTICLE_DEDUP_LATEST_SQL = """
SELECT url, title, source, "publishedAt", copies FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY "publishedAt" DESC NULLS LAST, title DESC NULLS LAST,
    source DESC NULLS LAST) AS rn, count(*) OVER (PARTITION BY url) AS copies
  FROM loaded_articles WHERE url IS NOT NULL) r WHERE rn = 1"""
