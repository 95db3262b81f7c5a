"""Topics learnt from posts with planted ones."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlake.operators import topics
from postlake.plans import discovery

SETTINGS = topics.Settings(topics=6, rare=2)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up posts: each has words of one of four topics, and words of all."""
    rng = random.Random(1)
    own, common = [[f"w{t}_{k}" for k in range(40)] for t in range(4)], [f"c{k}" for k in range(60)]
    rows = [(str(i), rng.choices(own[i % 4], k=5) + rng.choices(common, k=4)) for i in range(2000)]
    return spark.createDataFrame(rows, "id string, words array<string>").checkpoint()


def test_planted_topics_are_found(spark, planted):
    held = F.col("id").cast("int") % 5 == 0
    learnt = topics.learn_topics(planted.where(~held), SETTINGS)
    found = topics.label_posts(planted.where(held), learnt).collect()
    by_topic = Counter((r.topic, int(r.id) % 4) for r in found)
    best = sum(max(n for (t, _), n in by_topic.items() if t == topic) for topic in {t for t, _ in by_topic})
    assert len(found) == 400 and best > 0.95 * 400
    assert topics.gain_per_word(planted.where(held), learnt) > 0.4
    # The same posts give the same topics, wherever their rows lie.
    again = topics.learn_topics(planted.where(~held).repartition(7, "words"), SETTINGS)
    assert again.names() == learnt.names() and (again.chances == learnt.chances).all()


def test_odd_posts(spark, planted):
    learnt = topics.learn_topics(planted, SETTINGS)
    rows = spark.createDataFrame([("a", []), ("b", ["unknown"]), ("c", ["w0_1", "w0_2"])], "id string, words array<string>").coalesce(1)
    found = {r.id: r for r in topics.label_posts(rows, learnt).collect()}
    assert found["a"].label is None and found["b"].topic is None and found["c"].label.startswith("w0")
    none = topics.learn_topics(rows.limit(0), SETTINGS)
    assert {r.label for r in topics.label_posts(rows, none).collect()} == {None}
    assert topics.gain_per_word(rows, none) == 0.0


def test_words_of_texts(spark):
    text = "RT @someone: Fire_1 in Élan https://a.example/fire x@mail.example 地震です ok Fire_1"
    assert spark.range(1).select(topics.text_words(F.lit(text))).first()[0] == ["fire_1", "élan", "fire_1", "地震", "震で", "です"]


def test_every_post_has_one_row_and_fills_the_flat_table(spark, sf0001):
    labels = discovery.topic_labels(spark, sf0001)
    posts = spark.read.parquet(f"{sf0001}/raw_posts.parquet").select("id").distinct()
    assert labels.count() == posts.count() == labels.join(posts, "id").count()
    flat = posts.limit(20).select(F.col("id").alias("tweetid"), F.lit(None).cast("string").alias("topic"))
    filled = topics.fill_topics(flat, labels)
    assert filled.columns == ["tweetid", "topic"] and filled.where("topic IS NOT NULL").count() > 10
