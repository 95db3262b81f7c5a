"""Quality rules for documents: counts that any text must meet, and a
likelihood ratio that tells trusted prose from the rest of the corpus.

Everything is a DataFrame expression, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Hash buckets of the n-gram model; its size is the same for any corpus.
BUCKETS = 1 << 14
#: Most labelled documents that the trusted model is fitted on.
MAX_TRUSTED = 20_000
#: Share of the corpus in the trusted model: n-grams that trusted documents
#: happen to lack count against a document only so much.
PRIOR = 0.05
#: Least mean log-likelihood ratio of an n-gram in a kept document.
MIN_RATIO = -0.2


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    return let(
        F.btrim(text, F.lit(WHITE_SPACE)),
        lambda trimmed: F.when(trimmed != "", F.split(trimmed, WHITE_SPACE_RUN)).otherwise(
            F.array().cast("array<string>")
        ),
    )


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, i: F.struct(window.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda rows: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            rows,
                            lambda row, k: F.struct(
                                row["i"].alias("i"),
                                (
                                    F.coalesce(F.get(rows, k - 1)["h"] == row["h"], F.lit(False))
                                    | F.coalesce(F.get(rows, k + 1)["h"] == row["h"], F.lit(False))
                                ).alias("again"),
                            ),
                        ),
                        lambda row: row["again"],
                    ),
                    lambda row: row["i"],
                )
            ),
        )
        # Each window adds the words that no earlier one covers.
        return let(
            starts,
            lambda at: F.aggregate(
                F.transform(at, lambda start, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - start, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, new: total + new,
            ),
        )

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(
            let(F.transform(words, lambda word: F.xxhash64(word)), windows),
            lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)),
        )
    )


def ngram_buckets(words: Column) -> Column:
    """Hash buckets of a text's n-grams: single words and pairs of neighbours,
    each word by its last three characters. Endings carry the script, case,
    inflection and trailing signs of a word, and repeat often enough to count."""
    ends = F.transform(words, lambda word: F.xxhash64(F.substring(word, -3, 3)))

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    return let(
        ends,
        lambda end: F.concat(
            F.transform(end, lambda e: bucket(e)),
            F.zip_with(
                F.slice(end, 2, F.greatest(F.size(end), F.lit(1))), end, lambda b, a: F.when(b.isNotNull(), bucket(a, b))
            ),
        ),
    )


def fit_ratios(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """One row with an array ``ratios``: by bucket, the logarithm of the
    n-gram's share in trusted documents over its share in all.

    ``trusted`` has the keys of trusted documents, of which at most
    ``max_trusted`` count, the same ones in every run. All documents are
    counted. Without trusted documents, every ratio is 0.
    """
    chosen = (
        trusted.select(F.col(key).alias("trusted_key")).where("trusted_key IS NOT NULL").distinct()
        .orderBy(F.xxhash64("trusted_key"), "trusted_key").limit(max_trusted)
    )
    counts = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), F.col("key") == F.col("trusted_key"), "left")
        .select(F.col("trusted_key").isNotNull().cast("long").alias("is_trusted"),
                F.explode_outer(ngram_buckets(words_of(F.coalesce("text", F.lit(""))))).alias("bucket"))
        .where("bucket IS NOT NULL")
        .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("is_trusted").alias("n_trusted"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_trusted", F.lit(0)).alias("n_trusted")
    )

    def ratio(row: Column) -> Column:
        trusted_share, share = row["n_trusted"] / F.col("total_trusted"), row["n"] / F.col("total")
        mixed = (1 - PRIOR) * trusted_share + PRIOR * share
        return F.when((row["n"] > 0) & (F.col("total_trusted") > 0), F.log(mixed / share)).otherwise(0.0)

    return filled.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "n_trusted"))).alias("rows"),
        F.nullif(F.sum("n"), F.lit(0)).alias("total"),
        F.nullif(F.sum("n_trusted"), F.lit(0)).alias("total_trusted"),
    ).select(F.transform("rows", ratio).alias("ratios"))


def apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", min_ratio: float = MIN_RATIO
) -> DataFrame:
    """Add the counts of the quality rules and a verdict to every document.

    New columns: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    ten words, or over a fifth of them in repeated windows), ``ratio`` (mean
    log-likelihood ratio of its n-grams between trusted documents and the
    corpus) and ``kept`` (passes the counts and has a ratio of ``min_ratio``
    or more). Columns of these names are replaced.

    A null or empty text has no words and is not kept. Repeated rows get the
    same verdict each.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"]
    ratios = fit_ratios(docs, trusted, key, text).scalar()
    content = F.coalesce(F.col(text), F.lit(""))

    def measured(words: Column) -> Column:
        mean = let(
            F.col("_ratios"),
            lambda model: let(
                F.filter(ngram_buckets(words), lambda bucket: bucket.isNotNull()),
                lambda found: F.aggregate(found, F.lit(0.0), lambda total, b: total + F.get(model, b)) / F.size(found),
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.when(F.size(words) > 0, mean).alias("ratio"),
        )

    without = [name for name in docs.columns if name not in new]
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.withColumn("_ratios", ratios)
        .select(
            *without,
            # A generated row is computed once, also where a filter on the verdict follows.
            F.explode(F.array(let(words_of(content), measured))).alias("_measured"),
            F.length(F.translate(content, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_lines(content).cast("long").alias("n_dup_lines"),
        )
        .select(*without, "_measured.*", "word_chars", "n_symbols", "n_dup_lines")
        .withColumn("base_failed", base)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
        .select(*without, *new)
    )
