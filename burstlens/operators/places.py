"""One place worded in different ways: ``12 Mill Rd`` and ``12 Mill Road by the bus shelter``."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions import to_day
from burstlens.operators.grouping import count_by
from burstlens.schema import UNKNOWN
from burstlens.session import run_folder, ship_code

STREET_WORDS = {
    "ave": "avenue", "av": "avenue", "cl": "close", "cres": "crescent", "ct": "court", "dr": "drive", "gdns": "gardens",
    "la": "lane", "ln": "lane", "pl": "place", "rd": "road", "sq": "square", "st": "street", "str": "street",
    "ter": "terrace", "terr": "terrace",
}
#: What follows describes the spot, not the address: notes after a dash, a bracket or a new line, or "by the ...".
DESCRIPTION = re.compile(
    r"\s[-–—]\s|[\n(\[;]|[\s,]+(?:by|near|opp|opposite|outside|behind|beside|next to|in front of|at the|on the|close to)\b"
)


def address(text: str) -> str:
    """The words of a place's address, alike for all its wordings.

    Case, accents, punctuation and descriptions don't count, and short forms of
    street words are written out; ``St`` right after a number or at the start is a
    saint.  Text that is only a description is kept whole.
    """
    plain = "".join(c for c in unicodedata.normalize("NFKD", text.strip().casefold()) if not unicodedata.combining(c))
    words = re.findall(r"\w+", DESCRIPTION.split(plain, maxsplit=1)[0]) or re.findall(r"\w+", plain) or [plain]
    before = ["0", *words]
    return " ".join(w if b[0].isdigit() else STREET_WORDS.get(w, w) for b, w in zip(before, words))


def match_places(df: DataFrame) -> DataFrame:
    """Every wording of every known place, with the figures of the whole place.

    Returns ``region``, ``burst_location`` (the wording), ``bursts`` (its rows),
    ``place`` (the place's most used wording), ``place_wordings``,
    ``place_bursts`` and ``place_burst_days`` (days with a burst, however worded
    and however often uploaded).  Places match within one region only, whose name
    should be spelled one way; numbers must be equal, so neighbours stay apart.
    """

    @F.pandas_udf("string")
    def address_of(texts: pd.Series) -> pd.Series:
        return texts.map(address)

    ship_code()
    known = df.where((F.col("region") != UNKNOWN) & (F.col("burst_location") != UNKNOWN))
    days = count_by(known.withColumn("day", to_day("burst_date")), "region", "burst_location", "day", name="n")
    path = run_folder(df.sparkSession, "worded-places")
    days.withColumn("address", address_of("burst_location")).write.parquet(path)
    days = df.sparkSession.read.parquet(path)

    place = ["region", "address"]
    wordings = days.groupBy(*place, "burst_location").agg(F.sum("n").alias("bursts"))
    plainest = F.struct((-F.col("bursts")).alias("less"), F.length("burst_location").alias("length"), "burst_location")
    places = wordings.groupBy(*place).agg(
        F.min(plainest)["burst_location"].alias("place"),
        F.count("*").alias("place_wordings"),
        F.sum("bursts").alias("place_bursts"),
    )
    burst_days = days.groupBy(*place, "day").agg(F.lit(1)).groupBy(*place).agg(F.count("day").alias("place_burst_days"))
    return wordings.join(places.join(burst_days, place), place).select(
        "region", "burst_location", "bursts", "place", "place_wordings", "place_bursts", "place_burst_days"
    )
