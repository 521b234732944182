"""Quality rules that vote, and a verdict from how reliable each rule proves to be.

Each rule says "good", "bad" or nothing about a text.  No single rule has to
be right: expectation-maximisation over the whole corpus estimates from how
the rules agree how often each of them errs, and a text is kept when its
posterior probability of being good is high enough.  Rules overlap, so that a
real fault shows in several votes and a rule that errs is left alone with its
vote.  Only two hard limits stand before that: very short and very repetitive
texts go.

Everything per text is a Spark SQL expression without a shuffle.  Only the
counts of vote patterns, three to the power of the number of rules at most,
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5

#: What is counted in a text, in terms of ``text``, ``words``, ``lines`` (those
#: that hold a word) and ``repeats`` (places of repeated 3-word windows).
MEASURES = {
    "n_words": "cast(size(words) as bigint)",
    "word_chars": "cast(length(array_join(words, '')) as bigint)",
    "n_symbols": r"cast(regexp_count(text, '[#*$%&|<>]') as bigint)",
    "n_lines": "cast(size(lines) as bigint)",
    "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) as bigint)",
    "n_repeat_words": """aggregate(repeats, named_struct('last', -3L, 'total', 0L),
        (seen, at) -> named_struct('last', at, 'total', seen.total + least(3L, at - seen.last)),
        seen -> seen.total)""",
    "n_capitals": "cast(regexp_count(text, '[A-Z]{2,}') as bigint)",
    "n_marked": r"cast(regexp_count(text, '[#*$%&|<>]+') as bigint)",
    "n_letters": r"cast(length(regexp_replace(text, r'[\x00-\x40\x5B-\x60\x7B-\x7F]+', '')) as bigint)",
    "n_upper": "cast(length(regexp_replace(text, '[^A-Z]+', '')) as bigint)",
}


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else not at all."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("word_length", "word_chars not between 3 * n_words and 10 * n_words",
         "word_chars between 4 * n_words and 8 * n_words"),
    Rule("letters", "n_letters * 10 < 7 * word_chars", "n_letters * 10 >= 9 * word_chars"),
    Rule("symbols", "n_symbols * 10 > n_words", "n_symbols * 50 <= n_words"),
    Rule("marked_words", "n_marked * 10 > n_words", "n_marked * 50 <= n_words"),
    Rule("capitals", "n_capitals * 5 > n_words", "n_capitals * 20 <= n_words"),
    Rule("upper_case", "n_upper * 5 > n_letters", "n_upper * 10 <= n_letters"),
    Rule("repeated_lines", "n_dup_lines * 2 > n_lines", "n_dup_lines * 5 <= n_lines"),
    Rule("repeated_words", "n_repeat_words * 3 > n_words", "n_repeat_words * 10 <= n_words"),
    Rule("length", "n_words < 60 and n_lines > 10", "n_words >= 200"),
)
BAD, GOOD, ABSTAINS = 0, 1, 2

# Every 3-word window as its 64-bit hash and its place.  Sorted, equal windows
# are neighbours, so windows are never compared in pairs.
_WINDOWS = """sort_array(if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
    i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as place))))"""
_REPEATS = """sort_array(transform(filter(windows, (x, i) ->
        x.hash <=> get(windows, i - 1).hash or x.hash <=> get(windows, i + 1).hash),
    x -> bigint(x.place)))"""


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with one column for each of MEASURES.

    Words are separated by white space.  A null text counts as empty: no
    words and all counts 0.  Input columns stay inside ``row``, so none can
    clash with a measure.
    """
    parts = (docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
             .withColumn("words", F.expr(r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '')"))
             .withColumn("lines", F.expr(r"filter(split(text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]')"))
             .withColumn("windows", F.expr(_WINDOWS))
             .withColumn("repeats", F.expr(_REPEATS)))
    return parts.select("row", *[F.expr(sql).alias(name) for name, sql in MEASURES.items()])


def _vote(rule: Rule) -> Column:
    return F.expr(f"case when {rule.bad} then {BAD} when {rule.good} then {GOOD} else {ABSTAINS} end")


@dataclass(frozen=True)
class Reliability:
    """Share of good texts, and each rule's chance to call a bad and a good text bad, if it votes."""

    good_share: float
    says_bad: tuple[tuple[float, float], ...]


#: Counts as much as one text: rules call more bad texts bad than good ones.
BEFORE_ANY_TEXT = Reliability(0.8, ((0.3, 0.02),) * len(RULES))


def _good_odds(reliability: Reliability, votes) -> float | Column:
    """Odds of a text to be good after all votes, given as odds factors by ``votes``."""
    odds = reliability.good_share / (1 - reliability.good_share)
    for vote, (if_bad, if_good) in zip(votes, reliability.says_bad):
        odds = vote(if_good / if_bad, (1 - if_good) / (1 - if_bad)) * odds
    return odds


def estimate_reliability(measured: DataFrame, rounds: int = 30) -> Reliability:
    """Expectation-maximisation over the vote patterns of all measured texts.

    It starts from BEFORE_ANY_TEXT and returns that for an empty corpus.
    """
    names = [f"vote_{rule.name}" for rule in RULES]
    patterns = [(tuple(row)[:-1], row["texts"]) for row in
                measured.select(*[_vote(rule).alias(name) for rule, name in zip(RULES, names)])
                .groupBy(*names).agg(F.count("*").alias("texts")).collect()]
    total, now = sum(texts for _, texts in patterns), BEFORE_ANY_TEXT
    for _ in range(rounds if total else 0):
        good_texts = BEFORE_ANY_TEXT.good_share
        #: By rule: bad votes on bad texts, votes on bad texts, and the same for good texts.
        counts = [[0.0] * 4 for _ in RULES]
        for votes, texts in patterns:
            odds = _good_odds(now, [lambda bad, good, v=v: (bad, good, 1.0)[v] for v in votes])
            good = texts * odds / (1 + odds)
            good_texts += good
            for vote, sums in zip(votes, counts):
                for side, weight in ((0, texts - good), (2, good)):
                    sums[side] += weight * (vote == BAD)
                    sums[side + 1] += weight * (vote != ABSTAINS)
        says_bad = tuple(((first[0] + bad) / (1 + n_bad), (first[1] + wrong) / (1 + n_good))
                         for (bad, n_bad, wrong, n_good), first in zip(counts, BEFORE_ANY_TEXT.says_bad))
        now = Reliability(good_texts / (total + 1), says_bad)
    return now


def good_probability(reliability: Reliability) -> Column:
    """Posterior probability of a measured text to be good, from all its votes."""
    odds = _good_odds(reliability, [
        lambda bad, good, v=_vote(rule): F.when(v == BAD, bad).when(v == GOOD, good).otherwise(1.0)
        for rule in RULES])
    return odds / (1 + odds)


def judge(measured: DataFrame, reliability: Reliability) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (0 to 1) and ``kept`` to measured texts."""
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return (measured.withColumn("base_failed", failed)
            .withColumn("quality", good_probability(reliability))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, unchanged.

    Texts are measured once and written with their counts, from which the
    votes are counted and then judged.
    """
    measured = written_table(measure(docs), "measured-texts")
    return judge(measured, estimate_reliability(measured)).where("kept").select("row.*")


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measured = measure(docs)
    measured = written_table(measured.select("row.doc_id", *MEASURES), "quality-measures")
    return judge(measured, estimate_reliability(measured))
