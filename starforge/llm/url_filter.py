"""Allow or block URLs: hand-written rules first, then a logistic regression on character n-grams.

The model sees hashed three- to five-character pieces of host and path and is fitted on a small labelled table.
Only DataFrame functions and Spark's own feature and model classes run.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_table

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 18
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Site rules as (host, path, verdict): a rule covers its host and all subdomains, below its path.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Invented site names of unwanted kinds (gambling, pills, adult, quick money, tracking) and of ordinary sites.
UNWANTED_SITES = """
casino-royal online-casino lucky-casino casino-bonus best-bets sport-betting bets24 betwin bets-live poker-cash
free-poker slots-free jackpot-slots roulette-win gambling-tips buy-pills pills-online diet-pills cheap-viagra viagra-shop
cheap-meds discount-pharmacy replica-watches payday-loans fast-loans free-loans adult-videos adult-live xxx-videos xxx-adult free-xxx
casino-slots play-casino casinos-online grand-casino
porn-tube free-porn sex-chat hot-sex nude-cams escort-adult free-money win-prize crypto-doubler cheap-followers warez-crack
spam-links link-spam link-farm content-farm seo-spam
track-ads ads-server click-track tracker-ads adserver popup-ads
""".split()
ORDINARY_SITES = """
city-news daily-post garden-notes university library museum weather-report home-kitchen travel-guide open-software bike-repair history-pages
school-district mountain-walks train-times hospital science-today music-review bookshop theatre parliament local-paper chess-club film-archive
language-wiki farming photo-journal water-company thenorth streams theatres other-thing thinker station nations harbour thread nation-hand
thomas-reed anderson thornton there-and-then another-hand rethink weather-station the-others motion-lab inland northern handmade eastern-line
woodland-trust sherwood athletics breathe leather-goods brothers southern-star lighthouse withers father-time rational notion-press relation
attention-span potion tradition translation nationhood foundation education the-hand sander linen renown tension ironwood stone-henge erosion
hathaway-inn habitat wheatfield that-place whatnot winery winter-sports window-repair winding-road sheath heath-walks
reading-room orchard alpine-club kindergarten bakery-lane pottery football-league rowing sailing-school cathedral village-hall observatory
""".split()
SITE_FORMS = ("https://{}.example.com/en/120", "http://www.{}.example.net/de/31.html", "https://blog.{}.example.org/fr/7/", "https://m.{}.example.net/es/845")


def site_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(found(1), LETTERS, LETTERS.lower()), found(2)


def matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that covers ``host`` and ``path``, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    covered = [F.when((F.concat(F.lit("."), F.col("host")).endswith("." + host)) & F.col("path").startswith(path),
                      F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) for host, path, verdict in ordered]
    return F.coalesce(*covered) if covered else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_features(urls: DataFrame) -> DataFrame:
    """``urls`` with the hashed character pieces of host and path; the ends of every host label are marked."""
    marked = F.concat(F.lit("^"), F.replace("host", F.lit("."), F.lit("$^")), F.lit("$"), F.col("path"))
    pieces = F.flatten(F.array(*[F.transform(
        F.when(F.length("marked") >= n, F.sequence(F.lit(1), F.length("marked") - n + 1)).otherwise(F.array().cast("array<int>")),
        lambda i, n=n: F.substring(F.col("marked"), i, F.lit(n))) for n in GRAM_SIZES]))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="pieces", outputCol="features").transform(
        urls.withColumn("marked", marked).withColumn("pieces", pieces)).drop("marked", "pieces")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: ``(url, label)``, 1 for unwanted sites."""
    sites = [spark.range(1).select(F.explode(F.lit(names)).alias("site"), F.lit(label).alias("label"))
             for names, label in ((UNWANTED_SITES, 1.0), (ORDINARY_SITES, 0.0))]
    forms = sites[0].union(sites[1]).withColumn("form", F.explode(F.lit(list(SITE_FORMS))))
    return forms.select(F.replace("form", F.lit("{}"), F.col("site")).alias("url"), "label").coalesce(1)


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression on ``labelled (url, label)``; the table is meant to be small."""
    host, path = site_parts()
    return LogisticRegression(regParam=0.001, maxIter=50).fit(url_features(labelled.withColumn("host", host).withColumn("path", path)))


def judge_urls(urls: DataFrame, model: LogisticRegressionModel, rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_probability)`` for every row of ``urls (page_id, url)``.

    The longest rule that covers a URL decides; the model decides for all others.  A null URL or one without ``://``
    has an empty host and path and is judged by the model like any other.  Repeated rows are judged alike.
    """
    host, path = site_parts()
    parts = urls.select("page_id", host.alias("host"), path.alias("path"))
    judged = model.transform(url_features(parts)).withColumn("found", matching_rule(rules))
    own = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"),
                         vector_to_array("probability")[1].alias("block_probability"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), fit_url_model(labelled_urls(spark)))
