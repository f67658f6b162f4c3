"""Store a Katz backoff model of word pairs as tables, and score new texts with them.

The model is the one of :mod:`encore.llm.katz`, which trains on a corpus and
scores that same corpus in one go.  Here its counts and weights are kept, so
texts that arrive later are scored without reading the corpus again:

- ``pairs``: how often each word follows each history.  Each file holds a range of them, so a frequent
  history is spread over several.
- ``words``: how often each word occurs.
- ``histories``: how often each history occurs, and the logarithm of its backoff weight.
- ``totals``: one row with the number of tokens and distinct words, and the discounts.

The empty string, which is no word, stands for the begin and the end of a text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.katz import SMALL, good_turing
from encore.session import settled
from encore.sources.snapshots import write_table

BLANKS = r"[\x20\x09-\x0D]+"


def _pairs_of(text: Column) -> Column:
    """Each token of a text with the one before it."""
    found = F.filter(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BLANKS), lambda w: w != "")
    edge = F.array(F.lit(""))
    return F.arrays_zip(F.concat(edge, found).alias("before"), F.concat(found, edge).alias("word"))


def _discounted(n: Column, factors: list[float]) -> Column:
    return F.when(n <= SMALL, n * F.element_at(F.array(*map(F.lit, factors)), n.cast("int") + 1)).otherwise(n)


def _discounts(counts: DataFrame) -> tuple[list[float], dict[int, int]]:
    """Good-Turing factors for counts from 0 to ``SMALL``, and how many rows have each small count."""
    of = {r.n: r["count"] for r in counts.where(F.col("n") <= SMALL + 1).groupBy("n").count().collect()}
    return good_turing([of.get(r, 0) for r in range(1, SMALL + 2)]).tolist(), of


def store_model(documents: DataFrame, path: str, text_col: str = "text") -> None:
    """Train on all ``documents`` and write the model's tables below ``path``, a folder without any of them yet.

    A null text is an empty one, and a repeated row counts each time.  An empty
    table gives a model in which every word is unknown.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    pairs = documents.select(F.inline(_pairs_of(text))).groupBy("before", "word").agg(F.count(F.lit(1)).alias("n"))
    pairs = write_table(pairs.repartitionByRange("before", "word").sortWithinPartitions("before", "word"), f"{path}/pairs")
    words = write_table(pairs.groupBy("word").agg(F.sum("n").alias("n")), f"{path}/words")

    pair_factors, _ = _discounts(pairs)
    word_factors, of = _discounts(words)
    unknown = 1 + sum((1 - word_factors[r]) * r * of.get(r, 0) for r in range(1, SMALL + 1))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("vocabulary"))

    # What discounts free goes to the words not seen after a history, in proportion to their own chances.
    tokens = size.first().tokens
    alone = _discounted(F.col("word_n"), word_factors) / (tokens + 1)
    sums = (pairs.join(words.withColumnRenamed("n", "word_n"), "word").groupBy("before")
            .agg(F.sum("n").alias("n"), (1 + F.sum(F.col("n") - _discounted(F.col("n"), pair_factors))).alias("freed"), F.sum(alone).alias("followed")))
    write_table(sums.select("before", "n", F.log10(F.col("freed") / (1 - F.col("followed"))).alias("weight")), f"{path}/histories")
    write_table(size.select("tokens", "vocabulary", F.lit(unknown).alias("unknown"), F.array(*map(F.lit, pair_factors)).alias("pair_factors"),
                            F.array(*map(F.lit, word_factors)).alias("word_factors")), f"{path}/totals")


def score_texts(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each row's whole text with the model stored at ``path``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``
    as :func:`encore.llm.katz.katz_scores` does.  Equal texts are scored once
    and have equal scores; every row is returned, also with a repeated or null
    id.  A null text is an empty one, of one token.
    """
    spark: SparkSession = documents.sparkSession
    totals = spark.read.parquet(f"{path}/totals").first()
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_col}`").alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("key"), text.alias("text"))
    asked = settled(rows.dropDuplicates(["key"]).select("key", F.inline(_pairs_of(F.col("text"))))
                    .groupBy("key", "before", "word").agg(F.count(F.lit(1)).alias("times")))

    def known(table: str, *keys: str) -> DataFrame:
        # Few texts ask for few rows of a large table: it is then filtered where it is read, not shuffled.
        return spark.read.parquet(f"{path}/{table}").join(asked.select(*keys).distinct(), list(keys), "left_semi")

    found = (asked.join(known("pairs", "before", "word").withColumnRenamed("n", "pair_n"), ["before", "word"], "left")
             .join(known("words", "word").withColumnRenamed("n", "word_n"), "word", "left")
             .join(known("histories", "before").withColumnRenamed("n", "before_n"), "before", "left"))
    word_n, times = F.coalesce("word_n", F.lit(0)), F.col("times")
    seen = _discounted(F.col("pair_n"), totals.pair_factors)
    alone = F.coalesce(_discounted(F.col("word_n"), totals.word_factors), F.lit(totals.unknown)) / (totals.tokens + 1)
    score = F.coalesce(F.log10(seen), F.coalesce("weight", F.lit(0.0)) + F.log10(alone)) - F.log10(F.coalesce("before_n", F.lit(0)) + 1)
    base = F.log10((word_n + 0.1) / (totals.tokens + 0.1 * (totals.vocabulary + 1)))
    scores = found.groupBy("key").agg(F.sum("times").alias("n_tokens"), F.sum(F.when(word_n > 0, times).otherwise(0)).alias("n_known"),
                                      F.sum(times * base).alias("base_score"), F.sum(times * score).alias("score"))
    return rows.select("doc_id", "key").join(scores, "key").drop("key")
