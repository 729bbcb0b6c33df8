"""A starter table of labelled URLs, composed from short word lists.

The hosts are made up: telling words in new company should be blocked, ordinary
words and invented names allowed.  Users with labelled URLs of their own train
on those instead.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Words that tell of gambling, adult content, dubious sales, advertising and malicious software.
TELLING = """
casino poker roulette jackpot betting bets slots gambling lottery blackjack porn xxx adult escorts nude sex
viagra pills steroids replica payday fastcash freemoney prizes spam ads adserver adclick banners popups tracker
tracking clickbait malware phishing keygen warez cracked
""".split()
# Ordinary words; some hold the letters of telling ones.
ORDINARY = """
garden news museum library weather recipes history football theatre station university science music travel school
market village river mountain health hospital energy climate cinema gallery archive journal review council railway
bakery kitchen photo design studio software research physics biology forest ocean island harbour castle bridge
essex sussex alphabet betsy heads roads uploads downloads readers trackside adventure adulthood spaniel pillar
animal author autumn balance beach birthday breakfast camera candle chapter chemistry children church classic clothes
coffee college comedy company concert cooking country culture customs daily dinner doctor drawing dream early eastern
engine evening family fashion father fishing flower friend future general gold grand green group guide happy holiday
home horse house human industry insurance journey justice kids language leather letter light little local machine
magazine master medical memory metal modern morning mother nature network northern number office open orange paper
parents party people player police power public quality question radio record report river road royal safety
assets threads leads bettertogether casing cracker banner-maker nudge sextant expert lotus slotcar
""".split()
ONSETS = "b c d f g h j k l m n p r s t v w z th st tr sh ch br pl gr".split()
VOWELS = "a e i o u ea ou".split()
CODAS = ["", "", "n", "r", "s", "t", "l", "nd", "ng", "th", "ble", "tion"]


def invented_name(pick: random.Random) -> str:
    return "".join(pick.choice(ONSETS) + pick.choice(VOWELS) + pick.choice(CODAS) for _ in range(pick.randint(1, 3)))


def url_of(name: str, pick: random.Random) -> str:
    """A URL for a host name, with a subdomain, ending and path that say nothing about its label."""
    front = pick.choice(["", "", "www.", "m.", "blog.", "shop."])
    end = pick.choice(["com", "net", "org", "example.com", "example.net", "example.org"])
    path = pick.choice(["", "/", f"/{pick.choice(['en', 'de', 'fr', 'es'])}/{pick.randint(1, 999)}", f"/{invented_name(pick)}.html"])
    return f"https://{front}{name}.{end}{path}"


def labelled_urls(spark: SparkSession, per_label: int = 1_000, seed: int = 1) -> DataFrame:
    """``url`` and ``blocked``, with ``per_label`` rows of either label; the same for the same ``seed``."""
    pick = random.Random(seed)
    rows = []
    for blocked in (True, False) * per_label:
        parts = [pick.choice(ORDINARY) if pick.random() < 0.5 else invented_name(pick) for _ in range(pick.randint(1, 2))]
        if blocked:  # the same kinds of names, with one part told apart
            parts[pick.randrange(len(parts))] = pick.choice(TELLING)
        rows.append((url_of(pick.choice(["-", "-", ""]).join(parts), pick), blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean")
