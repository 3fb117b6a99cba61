"""Match many phrases or word sets against many texts using equi-joins instead of cross joins."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions.text import word_ngrams
from cardtide.operators.membership import prefilter_by_values
from cardtide.operators.skew import join_skewed, with_group_totals
from cardtide.scratch import materialize

# Up to this many queries, checking each against a text is cheaper than joining on another word.
FREQUENT_WORD_THRESHOLD = 100

GRAM_LENGTH = 3


def match_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join each text to the rows of ``phrases`` whose ``phrase`` occurs in its ``words``.

    A phrase is words joined by single spaces, and matches consecutive words, once per text. N-grams
    are generated only for the phrase lengths present, so the cost scales with the text size, not
    with the number of phrases. The result has the columns of both sides, except ``words``.
    """
    phrase_lengths = phrases.agg(
        F.collect_set(F.array_size(F.split("phrase", " ")))
    ).scalar()
    ngrams = (
        texts.withColumn("lengths", phrase_lengths)
        .withColumn("length", F.explode("lengths"))
        .where("length <= array_size(words)")
        .withColumn("phrase", F.explode(word_ngrams("words", "length")))
        .drop("words", "lengths", "length")
    )
    return join_skewed(ngrams, phrases, ["phrase"])


def build_ngram_index(words: DataFrame) -> DataFrame:
    """Index each distinct ``word`` by every ``gram`` of up to three characters and its ``start``."""
    return (
        words.select("word")
        .distinct()
        .selectExpr("word", "explode(sequence(1, length(word))) AS start")
        .selectExpr("*", f"explode(sequence(1, {GRAM_LENGTH})) AS length")
        .where("start + length - 1 <= length(word)")
        .selectExpr("substring(word, start, length) AS gram", "word", "start")
    )


def match_substrings(ngram_index: DataFrame, substrings: DataFrame) -> DataFrame:
    """Join each ``piece`` to every ``word`` from :func:`build_ngram_index` that contains it.

    Looking up a substring's leading trigram in the index gives its candidate start positions. At
    each position, one candidate per distinct substring length is extracted and joined on equality.
    A common trigram therefore never produces a cross product of its substrings and its words.
    """
    distinct_substrings = substrings.select("piece").distinct()
    prefixes = distinct_substrings.selectExpr(
        f"left(piece, {GRAM_LENGTH}) AS gram", "length(piece) AS length"
    )
    positions = join_skewed(
        prefilter_by_values(ngram_index, "gram", prefixes),
        prefixes.distinct(),
        ["gram"],
    )
    candidates = positions.selectExpr("substring(word, start, length) AS piece", "word")
    return join_skewed(candidates, distinct_substrings, ["piece"]).distinct()


def match_word_sets(
    texts: DataFrame,
    queries: DataFrame,
    max_queries_per_key: int = FREQUENT_WORD_THRESHOLD,
) -> DataFrame:
    """Join each text to every distinct ``query`` (an array of words) contained in its ``words``.

    A query's rarest word is its blocking key: only texts with that word are checked. If more than
    ``max_queries_per_key`` queries share a key, it is extended to the two rarest words, and so on.
    A frequent word therefore never produces a cross product of its queries and its texts, and no
    match is lost. The result has the columns of ``texts``, except ``words``, plus ``query``.
    """
    pending_queries = _with_rarest_first(queries, texts)
    keyed_texts = texts.withColumn("anchor", F.array().cast("array<string>"))
    extended_keys_sql = (
        "transform(array_except(words, anchor), word -> array_append(anchor, word))"
    )
    candidates = []
    for key_length in itertools.count(1):
        keyed_texts = keyed_texts.withColumn(
            "anchor", F.explode_outer(F.expr(extended_keys_sql))
        )
        keyed_queries = pending_queries.withColumn(
            "anchor", F.slice("rarest_first", 1, key_length)
        )
        keyed_queries = with_group_totals(
            keyed_queries, ["anchor"], F.count("*").alias("sharers")
        )
        keyed_queries = materialize(keyed_queries, "anchors")

        needs_longer_key = (F.col("sharers") > max_queries_per_key) & (
            F.array_size("rarest_first") > key_length
        )
        ready_queries = keyed_queries.where(~needs_longer_key).select("anchor", "query")
        candidates.append(join_skewed(keyed_texts, ready_queries, ["anchor"]))

        pending_queries = keyed_queries.where(needs_longer_key).drop("sharers")
        if pending_queries.isEmpty():
            break
        keyed_texts = join_skewed(
            keyed_texts, pending_queries.select("anchor").distinct(), ["anchor"]
        )

    contains_all_words = "array_size(array_except(query, words)) = 0"
    return (
        reduce(DataFrame.unionByName, candidates)
        .where(contains_all_words)
        .drop("anchor", "words")
    )


def _with_rarest_first(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct queries whose words all occur in the corpus, with words sorted by rarity."""
    word_counts = (
        texts.select(F.explode_outer("words").alias("word")).groupBy("word").count()
    )
    distinct_queries = queries.select("query").distinct()
    query_words = distinct_queries.withColumn(
        "word", F.explode(F.array_distinct("query"))
    )
    return (
        join_skewed(query_words, word_counts, ["word"])
        .groupBy("query")
        .agg(
            F.expr("sort_array(collect_list(struct(count, word))).word AS rarest_first")
        )
        .where("array_size(rarest_first) = array_size(array_distinct(query))")
    )
