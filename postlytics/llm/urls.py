"""Which web pages to keep, judged by their address alone.

Hand-written rules come first; where none fits, a logistic regression on hashed
character n-grams of host and path decides. It learns from a small table of
labelled addresses. Judging is one projection: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the n-grams, and the buckets they are hashed into.
LENGTHS, BUCKETS = (3, 4, 5), 4096
#: Labelled addresses to learn from at most; beyond it, those with the smallest hashes.
TRAINING_ROWS = 10_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all addresses on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of an address, A to Z in lower case, and its path without query and fragment.

    The host begins behind the first ``://``. Both are empty for NULL and for text without ``://``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def buckets(host: Column, path: Column) -> Column:
    """The distinct buckets of all n-grams of an address, where any number reads 0."""
    text = F.concat(F.lit(" "), host, F.regexp_replace(F.lower(path), r"[0-9]+", "0"), F.lit(" "))
    grams = F.concat(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in LENGTHS))
    return F.array_distinct(F.transform(grams, lambda g: F.pmod(F.hash(g), F.lit(BUCKETS))))


@dataclass(frozen=True)
class AddressModel:
    """A weight for every bucket, and the score of an address without any."""

    weights: list[float]
    start: float

    def blocked(self, host: Column, path: Column) -> Column:
        """The probability that an address is unwanted."""
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        score = F.aggregate(buckets(host, path), F.lit(self.start), lambda total, b: total + F.get(weights, b))
        return 1 / (1 + F.exp(-score))


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> AddressModel:
    """Learn from addresses labelled 1 (unwanted) or 0.

    Rows with a NULL address or label are left out. With fewer than two classes
    there is nothing to learn, and every address gets the share of unwanted ones
    (0 if there is no row).
    """
    rows = labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label")).dropna()
    rows = rows.orderBy(F.xxhash64("url"), "url", "label").limit(TRAINING_ROWS)
    known = buckets(*host_and_path(F.col("url")))
    numbers = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    # Through an array of one, so that the n-grams are not cut again for every bucket.
    each = F.transform(
        F.array(known), lambda held: F.transform(numbers, lambda b: F.array_contains(held, b).cast("double"))
    )[0]
    # A few rows: in one partition every step of the fit is a single task.
    rows = rows.select("label", array_to_vector(each).alias("features")).coalesce(1).persist()
    shares = [r.label for r in rows.select("label").distinct().collect()]
    if len(shares) < 2:
        return AddressModel([0.0] * BUCKETS, 30.0 if shares == [1.0] else -30.0)
    model = LogisticRegression(regParam=0.003, maxIter=25, standardization=False).fit(rows)
    rows.unpersist()
    return AddressModel([float(w) for w in model.coefficients.toArray()], float(model.intercept))


def judged(pages: DataFrame, rules: Sequence[Rule], model: AddressModel, id_col: str = "page_id",
           url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    The longest fitting rule decides. Without one ``rule`` is NULL, and the page
    is blocked if ``model`` gives its address a probability of one half or more.
    Rules become part of the expression, so they should be some hundreds at most.
    Repeated rows stay, other columns are left out.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the last one is asked first
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    learned = F.when(model.blocked(F.col("host"), F.col("path")) >= 0.5, "block").otherwise("allow")
    return rows.select(
        F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict")
    )


# Made-up addresses of sites that sell, lure or cheat, and of ordinary ones.
BLOCKED_URLS = """
www.cheap-pills-online.example.com/en/1 buy-cheap-viagra.example.net/shop/42 pills-discount.example.org/order
www.online-pharmacy-pills.example.com/fr/7 no-prescription-meds.example.net/en/18 casino-bonus.example.com/en/88
www.win-casino-jackpot.example.org/play lucky-slots-casino.example.net/de/3 m.poker-casino-win.example.com/es/12
free-spins-betting.example.org/en/5 sports-betting-win.example.com/fr/9 best-bets-tips.example.net/de/71
spam-links.example.org/en/101 link-farm-seo.example.net/page/7 content-farm.example.com/en/66
www.spam-blog-farm.example.org/es/31 seo-backlinks-cheap.example.net/buy payday-loans-fast.example.com/apply
quick-loans-no-credit.example.org/en/4 get-rich-quick.example.net/en/77 earn-money-fast.example.com/de/21
replica-watches-cheap.example.org/shop/8 fake-designer-bags.example.net/en/16 hot-singles-tonight.example.com/chat
xxx-adult-videos.example.org/free sexy-webcam-girls.example.net/live adult-dating-x.example.com/de/19
free-crypto-giveaway.example.com/en/55 double-your-bitcoin.example.org/en/2 miracle-weight-loss-pills.example.com/buy
cracked-software-download.example.net/keygen free-iphone-winner.example.org/claim you-win-prize.example.com/en/13
cheap-followers-likes.example.net/buy/500 ads-click-tracker.example.com/en/9 m.track-ads-banner.example.net/fr/30
popup-ads-server.example.org/es/4 blog.free-bets-bonus.example.com/en/61 adult-x-clips.example.net/es/8
cheap-meds-pharmacy.example.org/en/90 viagra-discount-online.example.com/buy m.free-casino-slots.example.net/fr/6
jackpot-bonus-win.example.com/play betting-casino-online.example.org/de/44 loans-fast-cash.example.net/apply
free-cash-money.example.com/en/37 bitcoin-casino-bonus.example.net/play buy-replica-bags.example.com/shop/3
free-adult-webcam.example.org/live sexy-singles-dating.example.net/chat xxx-girls-free.example.com/en/2
weight-loss-miracle.example.net/order cheap-seo-links.example.com/buy/10 spam-seo-farm.example.net/en/83
ads-popup-click.example.net/es/15 tracker-ads-click.example.com/fr/2 prize-winner-claim.example.net/en/6
free-download-keygen.example.com/cracked crypto-money-fast.example.org/en/29 poker-slots-bonus.example.com/es/70
""".split()
ALLOWED_URLS = """
www.city-library.example.org/en/1 blog.garden-notes.example.com/en/42 m.daily-news.example.net/fr/7
www.university-press.example.org/de/18 docs.open-tools.example.net/en/guide museum-of-history.example.com/es/88
blog.home-cooking.example.org/fr/12 www.weather-service.example.net/en/5.html news.town-council.example.com/de/101/
m.science-review.example.org/en/66 www.public-radio.example.net/es/9 forum.bicycle-club.example.com/en/31
www.mountain-hiking.example.org/de/4 blog.film-critic.example.net/fr/77 research-institute.example.com/en/21
www.school-district.example.org/en/16 m.travel-diary.example.net/es/8 wiki.music-theory.example.com/en/55
hospital-trust.example.org/en/2 www.local-history.example.net/fr/13 blog.thermal-physics.example.com/de/500
theatre-society.example.org/en/3 m.northern-times.example.com/fr/825 the-other-review.example.net/es/676
www.maths-teacher.example.org/en/148.html blog.orchestra.example.net/en/960 river-trust.example.com/de/10106
m.anthology.example.org/fr/9519/ www.translation-notes.example.com/es/770 national-archive.example.org/en/471
blog.stationery.example.net/en/369 www.earth-sciences.example.com/fr/414 thornton.example.com/en/77
www.anderson.example.net/de/5 m.hathaway.example.org/en/12 blog.thompson.example.com/es/301 therese.example.net/fr/44
catherine.example.com/en/9 m.matthias.example.net/de/87 www.station.example.org/fr/230 nations.example.net/en/6
blog.fashion.example.com/es/51 action.example.org/de/73 www.mention.example.com/fr/19 m.traditions.example.net/en/350
heather.example.org/en/28 www.gatherings.example.com/de/64 blog.weathering.example.net/es/7 thinking.example.com/en/15
m.nothing.example.org/fr/93 www.southern.example.net/en/402 blog.earthen.example.com/de/33 lighthouse.example.net/en/8
m.athletics.example.com/es/620 www.mathilde.example.org/fr/36 blog.threshold.example.net/en/71
zeitung.example.com/de/2041 www.gemeinde.example.org/de/17 m.bibliothek.example.net/de/380 blog.wanderung.example.com/de/6
journal.example.net/fr/52 www.mairie.example.com/fr/118 m.recettes.example.org/fr/9 blog.jardin.example.net/fr/777
noticias.example.org/es/23 www.ayuntamiento.example.com/es/64 m.cocina.example.net/es/1500 blog.viajes.example.org/es/3
""".split()


def labelled_urls() -> list[tuple[str, int]]:
    """The built-in examples as (url, blocked)."""
    return [(f"https://{url}", 1) for url in BLOCKED_URLS] + [(f"https://{url}", 0) for url in ALLOWED_URLS]
