"""Topics learnt from the texts of all posts, and a label for each post.

Posts are short, so each is taken to be about one topic, which gives its words
their chances (a mixture of multinomials). The model starts from word chances
drawn by a hash and is improved in passes over all posts: every task weighs its
posts' topics by the present chances and sums up the weights word by word, Spark
adds up the sums of all tasks, and these are the next chances. Weights are whole
numbers of small parts, so sums are exact: the same posts give the same topics,
however they are dealt to tasks.

Spaced scripts give words of three letters or more, and scripts without spaces
give pairs of neighbouring characters. The driver and every task hold a table of
words by topics, whose size is a parameter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import strip_links_mentions
from postlake.operators.posts import post_summary

_UNSPACED = "\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}"
#: Links of any kind and e-mail addresses are no words of a text.
_ADDRESSES = "https?://[^\\s]+|[^\\s]+@[^\\s]+"
#: Parts that the weight of a post is divided into.
PARTS = 1 << 20


@dataclass(frozen=True)
class Settings:
    """The ``vocabulary`` most frequent words count, but not those of fewer than
    ``rare`` posts or of more than the share ``common`` of all. Passes end when
    less than ``settled`` of all weight moves, or after ``passes``."""

    topics: int = 12
    vocabulary: int = 1 << 15
    rare: int = 5
    common: float = 0.1
    passes: int = 60
    settled: float = 0.002
    smoothing: float = 0.1


@dataclass(frozen=True)
class Topics:
    """Chances of ``words`` (rows) in each topic (columns), and of topics."""

    words: list[str]
    chances: np.ndarray
    shares: np.ndarray

    def names(self, length: int = 3) -> list[str]:
        """For each topic the words that stand out most: likely in it, and
        likelier than elsewhere."""
        weight = self.chances * np.log(self.chances / (self.chances @ self.shares)[:, None])
        return [" ".join(self.words[k] for k in np.argsort(-column, kind="stable")[:length]) for column in weight.T]


def text_words(text: Column) -> Column:
    """Lower-case words and character pairs of a text without addresses."""
    plain = F.lower(strip_links_mentions(F.regexp_replace(text, _ADDRESSES, " ")))
    spaced = F.regexp_extract_all(plain, F.lit(f"[\\p{{L}}\\p{{N}}_&&[^{_UNSPACED}]]{{3,}}"), F.lit(0))
    pairs = F.regexp_extract_all(plain, F.lit(f"(?=([{_UNSPACED}]{{2}}))"), F.lit(1))
    return F.concat(spaced, pairs)


def post_words(posts: DataFrame) -> DataFrame:
    """Each post's different words (``id``, ``words``), from its newest copy."""
    newest = post_summary(posts.select("id", "page_id", "pos", "created_at", "text"), {"text": F.col("text")})
    return newest.select("id", F.coalesce(F.array_distinct(text_words(F.col("text"))), F.array().cast("array<string>")).alias("words"))


def frequent_words(words: DataFrame, settings: Settings) -> list[str]:
    most = words.count() * settings.common
    counts = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    kept = counts.where(F.col("n").between(settings.rare, most)).orderBy(F.desc("n"), "word").limit(settings.vocabulary)
    return [row["word"] for row in kept.collect()]


def known_words(words: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Posts (``id``) with the places of their words in the vocabulary (``known``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = pa.array(vocabulary, pa.string())
        for batch in batches:
            lists = batch.column(1)
            places = pc.index_in(lists.flatten(), value_set=every)
            found = places.is_valid().to_numpy(zero_copy_only=False)
            before = np.concatenate([[0], np.cumsum(found)])
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            known = pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), places.drop_null().cast(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), known], names=["id", "known"])

    return words.select("id", "words").mapInArrow(run, "id string, known array<int>")


def topic_weights(known: pa.Array, topics: Topics) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of posts, the post of each, and how likely each post is about
    each topic."""
    sizes = pc.list_value_length(known).to_numpy()
    words, post = known.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    logs = np.tile(np.log(topics.shares), (len(sizes), 1))
    for k, column in enumerate(np.log(topics.chances).T):
        logs[:, k] += np.bincount(post, column[words], len(sizes))
    weights = np.exp(logs - logs.max(axis=1, keepdims=True, initial=-np.inf))
    return words, post, weights / weights.sum(axis=1, keepdims=True)


def summed_weights(known: DataFrame, topics: Topics) -> np.ndarray:
    """One pass: the weight of every word (rows) and, in the last row, of all
    posts in each topic, in parts."""
    count, names = len(topics.shares), [f"t{k}" for k in range(len(topics.shares))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(topics.words) + 1, count), np.int64)
        for batch in batches:
            words, post, weights = topic_weights(batch.column(0), topics)
            parts = np.rint(weights * PARTS)
            total[-1] += parts.sum(axis=0).astype(np.int64)
            for k in range(count):
                total[:-1, k] += np.bincount(words, parts[post, k], len(topics.words)).astype(np.int64)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, total[rows].T)], names=["row", *names])

    sums = known.select("known").mapInArrow(run, ", ".join(["row long", *[f"{n} long" for n in names]]))
    table = sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros((len(topics.words) + 1, count))
    total[table["row"]] = table[names]
    return total


def learn_topics(words: DataFrame, settings: Settings = Settings()) -> Topics:
    """Learn topics from posts (``id``, ``words``)."""
    vocabulary = frequent_words(words, settings)
    drawn = [[zlib.crc32(f"{k} {word}".encode()) / 2**32 for k in range(settings.topics)] for word in vocabulary]
    chances = np.array(drawn).reshape(len(vocabulary), settings.topics) + 0.5
    topics = Topics(vocabulary, chances / chances.sum(axis=0), np.full(settings.topics, 1 / settings.topics))
    if not vocabulary:
        return topics
    known, before = known_words(words, vocabulary).where(F.size("known") > 0).checkpoint(eager=True), 0.0
    for _ in range(settings.passes):
        total = summed_weights(known, topics) / PARTS
        smooth = total + settings.smoothing
        topics = Topics(vocabulary, smooth[:-1] / smooth[:-1].sum(axis=0), smooth[-1] / smooth[-1].sum())
        if np.abs(total - before).sum() < settings.settled * total.sum():
            break
        before = total
    return topics


def label_posts(words: DataFrame, topics: Topics) -> DataFrame:
    """Each post's likeliest ``topic``, that topic's ``label`` and ``share``, how sure
    it is; null for posts without known words."""
    names = topics.names() if topics.words else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = topic_weights(batch.column(1), topics)[2]
            best, unknown = weights.argmax(axis=1), pc.list_value_length(batch.column(1)).to_numpy() == 0
            columns = pa.array(best, pa.int32(), mask=unknown), pa.array(weights.max(axis=1, initial=0), mask=unknown)
            yield pa.RecordBatch.from_arrays([batch.column(0), columns[0], pa.array(names, pa.string()).take(columns[0]), columns[1]],
                                             names=["id", "topic", "label", "share"])

    return known_words(words, topics.words).mapInArrow(run, "id string, topic int, label string, share double")


def gain_per_word(words: DataFrame, topics: Topics) -> float:
    """How much better topics foretell the words of posts than word frequencies
    alone, in nats a word: half of a post's words tell its topic, and the others
    are foretold. Measure it on posts that the topics were not learnt from."""
    overall = topics.chances @ topics.shares

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = topic_weights(batch.column(0), topics)[2]
            sizes = pc.list_value_length(batch.column(1)).to_numpy()
            others, post = batch.column(1).flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            gains = np.log((topics.chances[others] * weights[post]).sum(axis=1) / overall[others])
            yield pa.RecordBatch.from_arrays([pa.array([gains.sum()]), pa.array([len(gains)])], names=["gain", "n"])

    even = F.filter("known", lambda w: w % 2 == 0)
    halves = known_words(words, topics.words).select(even.alias("a"), F.filter("known", lambda w: w % 2 != 0).alias("b"))
    gain, count = halves.where(F.size("a") > 0).mapInArrow(run, "gain double, n long").agg(F.sum("gain"), F.sum("n")).first()
    return gain / count if count else 0.0


def fill_topics(flat: DataFrame, labels: DataFrame) -> DataFrame:
    """The flat table with its ``topic`` column filled from post labels."""
    named = labels.select(F.col("id").alias("tweetid"), F.col("label").alias("_topic"))
    return flat.join(named, "tweetid", "left").withColumn("topic", F.col("_topic")).select(*flat.columns)
