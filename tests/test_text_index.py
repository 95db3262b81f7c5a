"""The index of words may leave files out, but never a match."""

import pytest
from pyspark.sql import functions as F

from postlake.functions.search import Lang, Phrase, Word
from postlake.operators.text_index import TextIndex

TEXTS = [
    "Smoke over Canada", "SMOKE-free", "smoked", "große Straße", "GROSSE STRASSE", "İstanbul", "istanbul", "ISTANBUL", "ıstanbul",
    "ΟΔΟΣ'Α", "οδος", "東京タワーとair", "東京 airport", "茶", "テレワーク中", "covid-19", "covid 19", "covid_19", "300 K", "300 K",
    "🔥", "", None, "air  quality", "quality air", "हिन्दी", "smoke",
]
SEARCHES = [
    Word("smoke"), Word("STRASSE"), Word("straße"), Word("istanbul"), Word("İstanbul"), Word("οδοσ"), Word("京タ"), Word("東京 air"),
    Word("茶"), Word("ワーク"), Word("covid-19"), Phrase("covid 19"), Word("k"), Word("🔥"), Phrase("air quality"), Word("हिन्दी"),
    Word("smoke") & ~Word("canada"), ~Word("smoke"), Word("smoke") | Phrase("air quality"), Word("smoke") & Lang("en"),
    Word("none") | Lang("en"), Phrase("東京 airport"),
]


def stored(spark, path, texts, mode="append"):
    """One file for each text."""
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "id int, text string, lang string")
    rows.repartitionByRange(len(texts), "id").write.mode(mode).option("maxRecordsPerFile", 1).parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    posts = stored(spark, f"{folder}/posts", TEXTS)
    index = TextIndex(spark, f"{folder}/keys")
    index.update(posts)
    return posts, index


@pytest.mark.parametrize("search", SEARCHES, ids=str)
def test_same_matches_as_full_scan(indexed, search):
    posts, index = indexed
    found = {r.id for r in index.narrow(posts, search).where(search.to_column()).collect()}
    assert found == {r.id for r in posts.where(search.to_column()).collect()}


def files_read(rows):
    """Files that the scan opened, by Spark's own count."""
    plan = rows._jdf.queryExecution().executedPlan()
    rows._jdf.queryExecution().toRdd().count()
    leaves = plan.collectLeaves()
    return leaves.apply(0).metrics().apply("numFiles").value()


def test_skips_files(indexed):
    posts, index = indexed
    assert files_read(posts) == len(TEXTS)
    assert files_read(index.narrow(posts, Word("canada"))) == 1
    assert files_read(index.narrow(posts, Word("canada") | Word("茶"))) == 2
    assert files_read(index.narrow(posts, ~Word("canada"))) == len(TEXTS)


def test_new_and_rewritten_files(spark, tmp_path):
    path = str(tmp_path / "posts")
    index = TextIndex(spark, str(tmp_path / "index"))
    index.update(stored(spark, path, ["smoke", "rain"]))
    posts = stored(spark, path, ["smoke again", "snow"])
    # Files that are not indexed yet are read in any case.
    assert files_read(index.narrow(posts, Word("smoke"))) == 3
    index.update(posts)
    index = TextIndex(spark, index.path)
    assert files_read(index.narrow(posts, Word("smoke"))) == 2
    index.update(posts)
    assert spark.read.parquet(f"{index.path}/files").count() == 4
    posts = stored(spark, path, ["storm", "smoke"], mode="overwrite")
    assert index.narrow(posts, Word("smoke")).where(Word("smoke").to_column()).count() == 1


def test_no_posts(spark, tmp_path):
    spark.createDataFrame([], "text string").write.parquet(str(tmp_path / "posts"))
    posts, index = spark.read.parquet(str(tmp_path / "posts")), TextIndex(spark, str(tmp_path / "index"))
    index.update(posts)
    assert index.narrow(posts, Word("smoke")).where(F.lit(True)).count() == 0
