"""Places of authors, from the free text of their profile location.

Few posts carry a place, but many profiles name one. The names of all known
places are looked up in the locations by equality joins on runs of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import WORD_CHAR
from postlake.operators.pages import valid_users


def _words(text: Column | str) -> Column:
    """Runs of letters, digits and underscore. By way of upper case, so that
    'Straße' is 'STRASSE'."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}+"), F.lit(0)), lambda w: F.lower(F.upper(w)))


def current_locations(users: DataFrame, page_log: DataFrame) -> DataFrame:
    """Each account's ``location`` on its page fetched last."""
    fetched = page_log.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    rows = valid_users(users).select("id", "page_id", F.col("public_metrics.followers_count").alias("followers"), "username", "location")
    order = F.struct("fetched_at", "page_id", "followers", "username", "location")
    return rows.join(fetched, "page_id", "left").groupBy("id").agg(F.max(order).alias("last")).select("id", "last.location")


def place_names(places: DataFrame) -> DataFrame:
    """The words of every name of each place, as ``phrase`` and its ``length``."""
    names = places.select(F.col("id").alias("place_id"), F.explode(F.array("name", "full_name")).alias("name")).distinct()
    words = names.select("place_id", _words("name").alias("words")).where(F.size("words") > 0)
    return words.select("place_id", F.size("words").alias("length"), F.array_join("words", " ").alias("phrase")).distinct()


def _runs(words: Column, lengths: list[int]) -> Column:
    """All runs of neighbouring words that have one of the ``lengths``."""
    def runs(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.transform(starts, lambda i: F.struct(n.alias("length"), F.array_join(F.slice(words, i, n), " ").alias("phrase")))

    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.size(words))
    return F.array_distinct(F.flatten(F.transform(fitting, runs)))


def geocode_profiles(users: DataFrame, places: DataFrame, page_log: DataFrame) -> DataFrame:
    """Accounts whose location names known places, by the names with most words:
    'Springfield, Canada' beats 'Springfield'. ``place_id`` and ``country_code``
    are null where the matched places leave them open.

    Each distinct location is looked up once, and each distinct set of names
    found is resolved to places once, so neither a location that a third of all
    accounts share nor a name of many places multiplies rows."""
    profiles = current_locations(users, page_log).where("location IS NOT NULL")
    names = place_names(places)
    # Names have few different lengths: k of them take k * k / 2 words at least.
    lengths = sorted(row[0] for row in names.select("length").distinct().collect())
    locations = profiles.select("location").distinct().withColumn("words", _words("location"))
    runs = locations.select("location", F.explode(_runs(F.col("words"), lengths)).alias("run")).select("location", "run.*")
    found = runs.join(names.select("phrase").distinct(), "phrase")
    # Of a location's names, those with most words, in order.
    longest = found.groupBy("location").agg(F.max("length").alias("length"))
    named = found.join(longest, ["location", "length"]).groupBy("location").agg(F.array_sort(F.collect_set("phrase")).alias("phrases"))
    codes = places.groupBy(F.col("id").alias("place_id")).agg(F.min("country_code").alias("low"), F.max("country_code").alias("high"))
    sets = named.select("phrases").distinct().select("phrases", F.explode("phrases").alias("phrase"))
    matched = sets.join(names, "phrase").select("phrases", "place_id").distinct().join(codes, "place_id")
    resolved = matched.groupBy("phrases").agg(
        F.count("*").alias("places"), F.min("place_id").alias("place_id"), F.min("low").alias("low"), F.max("high").alias("high"))
    located = named.join(resolved, "phrases").select(
        "location", "places", F.when(F.col("places") == 1, F.col("place_id")).alias("place_id"),
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("country_code"))
    return profiles.join(located, "location").select("id", "location", "places", "place_id", "country_code")
