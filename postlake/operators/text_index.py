"""An index of the words in stored posts, by file.

A standing search over a large archive finds its few matches in few files. The
index says which files hold which words, so that a search leaves out all files
that can't match, before any of their rows is read. It never decides a match:
the search's own predicate still runs on every row that is left.

Indexed are the words of a text, ignoring case, and the single characters and
pairs of neighbours in runs of Han, Hiragana and Katakana, whose terms may match
anywhere in a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.search import And, Expr, Or, Phrase, Word, folded, is_cjk
from postlake.functions.text import WORD_CHAR

_CJK_CHAR = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}]"

KEYS = "key string, file string"
FILES = "file string"

# A file's name with the time of its last change, as a rewritten file must be
# indexed anew. Spark tests this on its list of files, not on rows.
STORED_FILE = "concat(_metadata.file_path, '#', unix_micros(_metadata.file_modification_time))"


def word_keys(text: Column) -> Column:
    """The text's words in one case, without those that hold Japanese or Chinese
    characters. Words that a search takes for equal have the same key."""
    runs = F.filter(F.regexp_extract_all(folded(text), F.lit(f"{WORD_CHAR}+"), F.lit(0)), lambda w: ~w.rlike(_CJK_CHAR))
    return F.transform(runs, lambda w: F.lower(F.translate(F.upper(w), "İ", "I")))


def character_keys(text: Column) -> Column:
    """Characters and pairs of neighbours in runs of Japanese or Chinese text."""
    runs = F.regexp_extract_all(text, F.lit(f"{_CJK_CHAR}+"), F.lit(0))

    def pieces(run: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(run))
        return F.flatten(F.transform(starts, lambda i: F.array(F.substr(run, i, F.lit(1)), F.substr(run, i, F.lit(2)))))

    return F.flatten(F.transform(runs, pieces))


def _leaves(expression: Expr) -> list[Expr]:
    match expression:
        case And(left, right) | Or(left, right):
            return _leaves(left) + _leaves(right)
        case Word() | Phrase():
            return [expression]
    return []


class TextIndex:
    """The index of the column ``text`` of posts, stored below ``path``. An
    existing index is opened. One update runs at a time.

    Its lists of files go through the driver, as Spark's own do.
    """

    def __init__(self, spark: SparkSession, path: str, text: str = "text"):
        self.spark, self.path, self.text = spark, path, text
        for name, schema in (("keys", KEYS), ("files", FILES)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{name}")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(FILES).parquet(f"{self.path}/files")

    @staticmethod
    def _without(posts: DataFrame, files: DataFrame) -> DataFrame:
        names = [row[0] for row in files.collect()]
        return posts.where(~F.expr(STORED_FILE).isin(names)) if names else posts

    def update(self, posts: DataFrame) -> None:
        """Index those files of ``posts``, as read from storage, that are new or
        were rewritten. An update that fails halfway can be repeated."""
        new = self._without(posts, self._files())
        text = F.coalesce(self.text, F.lit(""))
        keys = new.select(F.explode(F.array_distinct(F.concat(word_keys(text), character_keys(text)))).alias("key"), F.expr(STORED_FILE).alias("file"))
        # Sorted by key, so that a lookup reads few row groups.
        keys.distinct().repartitionByRange("key").sortWithinPartitions("key", "file").write.mode("append").parquet(f"{self.path}/keys")
        new.select(F.expr(STORED_FILE).alias("file")).distinct().write.mode("append").parquet(f"{self.path}/files")

    def _needed(self, expression: Expr) -> dict[Expr, list[str]]:
        """The keys that a text must hold to match each word and phrase."""
        leaves = [leaf for leaf in dict.fromkeys(_leaves(expression)) if getattr(leaf, "text", None) == self.text]
        if not leaves:
            return {}

        def keys(leaf: Expr) -> Column:
            term = F.lit(leaf.term if isinstance(leaf, Word) else leaf.phrase)
            inside_words = isinstance(leaf, Word) and is_cjk(leaf.term)
            return character_keys(term) if inside_words else F.concat(word_keys(term), character_keys(term))

        return dict(zip(leaves, self.spark.range(1).select(F.array(*map(keys, leaves))).first()[0]))

    def narrow(self, posts: DataFrame, expression: Expr) -> DataFrame:
        """``posts``, as read from storage, without the indexed files in which no
        text can match. Files that are not indexed yet stay."""
        needed = self._needed(expression)

        def possible(part: Expr) -> Column:
            match part:
                case And(left, right):
                    return possible(left) & possible(right)
                case Or(left, right):
                    return possible(left) | possible(right)
            wanted = F.array(*map(F.lit, needed.get(part, []))).cast("array<string>")
            return F.size(F.array_except(wanted, "found")) == 0

        wanted = sorted({key for keys in needed.values() for key in keys})
        hits = self.spark.read.schema(KEYS).parquet(f"{self.path}/keys").where(F.col("key").isin(wanted))
        found = hits.groupBy("file").agg(F.collect_set("key").alias("found"))
        files = self._files().distinct().join(found, "file", "left").withColumn("found", F.coalesce("found", F.array().cast("array<string>")))
        return self._without(posts, files.where(~possible(expression)).select("file"))
