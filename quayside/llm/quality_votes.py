"""Quality filtering by weak supervision instead of all-must-pass rules.

Each rule votes good or bad on a document, or abstains.  Expectation-maximisation
over the counts of vote patterns estimates how often each rule votes which way
on good and on bad documents, without any labels; a document is kept by the
posterior probability that its votes come from a good one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import add_columns, materialize, read_table
from quayside.llm.text_statistics import STATISTICS, text_statistics

KEEP_FROM = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_ALARMS = 0.02
BAD, GOOD, ABSTAIN = 0, 1, 2


def _per_word(name: str) -> Column:
    return F.col(name) / F.greatest("n_words", F.lit(1))


def rules() -> list[tuple[str, Column, Column]]:
    """(name, votes bad if, votes good if) over the columns of text_statistics.

    Where neither condition holds the rule abstains, as all do on an empty text
    except the one on length.
    """
    some = F.col("n_words") > 0
    length = _per_word("word_chars")
    upper = F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    marks = (F.col("n_symbols") + F.col("n_exclamations")) / F.greatest("word_chars", F.lit(1))
    dup_lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    return [
        ("length", F.col("n_words") < 5, F.col("n_words") >= MIN_WORDS),
        ("word_length", some & ((length < 2) | (length > 15)), length.between(3, 10)),
        ("symbols", _per_word("n_symbols") > 0.15, some & (_per_word("n_symbols") < 0.02)),
        ("symbol_share", marks > 0.03, some & (marks < 0.005)),
        ("repeats", _per_word("n_repeat_words") > 0.4, some & (_per_word("n_repeat_words") < 0.1)),
        ("repeated_lines", dup_lines > 0.4, some & (dup_lines < 0.1)),
        ("stutters", _per_word("n_stutters") > 0.1, some & (_per_word("n_stutters") < 0.02)),
        ("capitals", upper > 0.4, some & (upper < 0.15)),
        ("exclamations", _per_word("n_exclamations") > 0.15, some & (_per_word("n_exclamations") < 0.02)),
        ("distinct_words", some & (_per_word("n_distinct_words") < 0.2), _per_word("n_distinct_words") > 0.4),
    ]


def fit_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good document for each row of votes.

    Starts from the belief that every bad vote halves the odds three times, so
    the class found stays the one the rules mean.  Every count is smoothed by
    one, which keeps rules that never vote from deciding anything, and a rule is
    taken to be wrong on at most MAX_FALSE_ALARMS of the good documents.  A rule
    that abstains says nothing: only the votes cast are counted and weighed.
    """
    if not len(patterns):
        return np.zeros(0)
    votes = patterns[:, :, None] == np.array([BAD, GOOD])
    good = 0.95 * 0.125 ** (patterns == BAD).sum(1) + 0.01
    for _ in range(rounds):
        weights = np.stack([1 - good, good]) * counts
        seen = np.einsum("cp,prv->crv", weights, votes) + 1
        chance = seen / seen.sum(2, keepdims=True)
        chance[1, :, BAD] = np.minimum(chance[1, :, BAD], MAX_FALSE_ALARMS)
        chance = np.log(chance)
        prior = np.log((weights.sum(1) + 1) / (weights.sum() + 2))
        bad_log, good_log = np.einsum("crv,prv->cp", chance, votes) + prior[:, None]
        good = 1 / (1 + np.exp(np.clip(bad_log - good_log, -500, 500)))
    return good


def judge(statistics: DataFrame) -> DataFrame:
    """``statistics`` plus ``good_probability``; reads its input twice."""
    votes = [F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN) for _, bad, good in rules()]
    code = sum((vote * 3**i for i, vote in enumerate(votes)), F.lit(0))
    voted = statistics.withColumn("_votes", code)
    # At most 3 to the power of the number of rules rows, whatever the corpus.
    found = voted.groupBy("_votes").count().orderBy("_votes").collect()
    codes = np.array([row["_votes"] for row in found], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(votes)) % 3
    posterior = fit_posteriors(patterns, np.array([row["count"] for row in found], float))
    table = statistics.sparkSession.createDataFrame(list(zip(codes.tolist(), posterior.tolist())),
                                                    "_votes int, good_probability double")
    return voted.join(F.broadcast(table), "_votes").drop("_votes")


def vote_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Documents under MIN_WORDS words, or with more than half of their words in
    repeated windows, fail at once; the others are kept by their posterior.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = add_columns(docs, ["text"], lambda texts: list(zip(*map(text_statistics, texts.to_pylist()))) or [()] * len(STATISTICS),
                           ", ".join(f"{name} long" for name in STATISTICS)).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judge(materialize(measured, "text-statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("good_probability") >= KEEP_FROM)).alias("kept"), "good_probability")
