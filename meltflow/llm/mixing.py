"""Mixing documents to target domain weights, in DataFrame functions only.

A naive Bayes classifier, learned from a labelled table, gives each document a soft
membership in every domain from letters of its whole text, those that tell the labelled
domains apart.  Rates, how often a
document is used, then follow from nonnegative least squares: the expected tokens of
each domain, summed over documents, shall match the target.  The projected gradient
only needs one sum per domain from each pass, so documents never leave their tasks.

Defined cases: a text without counted letters gets the domains' shares in the
labelled table; null texts have no tokens and keep the rate 1; a table without tokens
keeps all rates at 1; without labelled documents there are no domains, and every rate
is 1; where no rates meet the target weights, those that came closest count.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import settled, with_once

#: Letters to count in all, shared out among the domains, and the least number for each.
ALL_LETTERS = 20
DOMAIN_LETTERS = 3
#: Labelled documents, by a hash of their id, from whose whole texts the letters to count are chosen.
LETTER_SAMPLE = 2000
MAX_ROUNDS = 100
#: Rounds without a better result after which a target counts as out of reach.
PATIENCE = 10


def telling_letters(labelled: DataFrame, text_col: str = "text", domain_col: str = "domain") -> list[str]:
    """The letters of any script that tell the domains of a labelled table apart best."""
    letters = F.explode(F.split(F.lower(text_col), "")).alias("letter")
    found = labelled.where(F.col(domain_col).isNotNull()).select(F.col(domain_col).cast("string").alias("domain"), letters)
    rows = found.groupBy("domain", "letter").agg(F.count(F.lit(1)).alias("n")).where(F.col("letter").rlike(r"^\p{L}$")).collect()
    totals: Counter = Counter()
    for r in rows:
        totals[r.domain] += r.n
    mean: Counter = Counter()
    for r in rows:
        mean[r.letter] += r.n / totals[r.domain] / len(totals)
    scores: dict[str, list[tuple[float, str]]] = {d: [] for d in totals}
    for r in rows:
        share = r.n / totals[r.domain]
        scores[r.domain].append((share * math.log(share / mean[r.letter]), r.letter))
    each = max(DOMAIN_LETTERS, ALL_LETTERS // max(1, len(totals)))
    return sorted({letter for found in scores.values() for _, letter in sorted(found, reverse=True)[:each]})


def with_letter_counts(docs: DataFrame, text_col: str, letters: list[str] | None = None) -> DataFrame:
    """``docs`` with ``_counted``, the letters, and ``_letters``, how often the text holds each in upper or lower case.

    Without ``letters``, those that tell the values of the column ``domain`` apart are counted.
    """
    letters = telling_letters(docs, text_col) if letters is None else letters
    docs = with_once(docs, "_plain", F.lower(F.coalesce(text_col, F.lit(""))))
    size = F.octet_length("_plain")
    counts = [(size - F.octet_length(F.replace("_plain", F.lit(c), F.lit("")))) / len(c.encode()) for c in letters]
    docs = with_once(docs, "_letters", F.array(*counts).cast("array<double>")).drop("_plain")
    return docs.withColumn("_counted", F.array(*map(F.lit, letters)).cast("array<string>"))


def learn_domains(labelled: DataFrame, domain_col: str = "domain") -> tuple[list[str], dict[str, tuple[float, list[float]]]]:
    """The counted letters, and log share and log letter frequencies of each domain; the domains must fit the driver.

    ``labelled`` comes from ``with_letter_counts``, so that joins before this step need not move texts.
    """
    counts = labelled.where(F.col(domain_col).isNotNull()).select(F.col(domain_col).cast("string").alias("domain"), "_letters")
    first = labelled.select("_counted").head()
    letters = first[0] if first else []
    sums = [F.sum(F.get("_letters", i)).alias(f"l{i}") for i in range(len(letters))]
    rows = counts.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), *sums).orderBy("domain").collect()
    total = sum(r.n for r in rows)
    model = {}
    for r in rows:
        seen = [r[f"l{i}"] + 1.0 for i in range(len(letters))]
        model[r.domain] = (math.log(r.n / total), [math.log(x / sum(seen)) for x in seen])
    return letters, model


def _numbers(values: list[float]) -> Column:
    return F.array(*map(F.lit, values))


def with_memberships(docs: DataFrame, letters: list[str], model: dict[str, tuple[float, list[float]]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (one per four bytes) and ``membership``, a probability per domain in the model's order."""
    scores = F.array(*(
        F.lit(prior) + F.aggregate(F.zip_with("_letters", _numbers(logs), lambda n, w: n * w), F.lit(0.0), lambda a, b: a + b)
        for prior, logs in model.values()
    ))
    docs = docs.withColumn("n_tokens", F.coalesce(F.octet_length(text_col) / 4, F.lit(0.0)).cast("double"))
    docs = with_once(with_letter_counts(docs, text_col, letters), "_scores", scores)
    docs = with_once(docs, "_top", F.array_max("_scores"))
    docs = with_once(docs, "_odds", F.transform("_scores", lambda s: F.exp(s - F.col("_top"))))
    docs = with_once(docs, "_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
    docs = with_once(docs, "membership", F.transform("_odds", lambda o: o / F.col("_sum")))
    return docs.drop("_letters", "_counted", "_scores", "_top", "_odds", "_sum")


def _rate(steps: list[list[float]]) -> Column:
    """Rate after the given gradient steps, each a change per domain, never below zero."""
    if not steps:
        return F.lit(1.0)
    change = lambda step: F.aggregate(F.zip_with("membership", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(F.array(*map(_numbers, steps)), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate + change(step)))


def fit_rates(members: DataFrame, weights: list[float] | None = None, evenness: float = 0.8, tolerance: float = 1e-3) -> Column:
    """The rate of each document as a column over ``membership``.

    ``weights`` are the target shares of the domains' tokens.  Without them, present
    shares are raised to the power ``evenness`` and scaled, which favours small
    domains.  The total is set so that the most plentiful domain keeps its tokens.
    Steps end where all shares are within ``tolerance`` of their targets, or come no closer.
    """
    n = len(members.select("membership").head(1)[0].membership) if not members.isEmpty() else 0

    def totals(rate: Column) -> list[float]:
        parts = [F.sum(rate * F.col("n_tokens") * F.get("membership", k)).alias(f"d{k}") for k in range(n)]
        return [x or 0.0 for x in members.agg(*parts).first()]

    held = totals(F.lit(1.0)) if n else []
    if not sum(held):
        return F.lit(1.0)
    weights = weights or [h**evenness for h in held]
    weights = [w / sum(weights) for w in weights]
    tokens = max(h / w for h, w in zip(held, weights) if w)
    target = [w * tokens for w in weights]
    steps: list[list[float]] = []
    now, best, n_best = held, math.inf, 0
    for _ in range(MAX_ROUNDS):
        miss = max(abs(t - x) for t, x in zip(target, now))
        if miss < best * (1 - tolerance):
            best, n_best = miss, len(steps)
        if miss <= tolerance * tokens or len(steps) - n_best >= PATIENCE:
            break
        steps.append([(t - x) / h if h else 0.0 for t, x, h in zip(target, now, held)])
        now = totals(_rate(steps))
    return _rate(steps[:n_best])


def mix_documents(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_tokens, domain, membership, rate)`` for every row of ``docs``.

    ``labelled`` has a ``domain`` and the counts of ``with_letter_counts``.
    """
    letters, model = learn_domains(labelled)
    if not model:
        tokens = F.ceil(F.coalesce(F.octet_length(text_col) / 4, F.lit(0.0))).cast("long")
        no_domain = F.lit(None).cast("string").alias("domain"), F.array().cast("array<double>").alias("membership")
        return docs.select(id_col, tokens.alias("n_tokens"), *no_domain, F.lit(1.0).alias("rate"))
    members = settled(with_memberships(docs.select(F.col(id_col), F.col(text_col)), letters, model, text_col).drop(text_col))
    names = list(model)
    rate = fit_rates(members, [weights.get(d, 0.0) for d in names] if weights else None)
    top = F.array_position("membership", F.array_max("membership")).cast("int")
    return members.select(
        id_col, F.ceil("n_tokens").cast("long").alias("n_tokens"), F.element_at(F.array(*map(F.lit, names)), top).alias("domain"), "membership",
        F.when(F.col("n_tokens") > 0, rate).otherwise(1.0).alias("rate"),
    )


def repeated_by_rate(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each row as often as its rate says, at least once.

    The rate's fraction is settled by a hash of the text, so a rerun repeats the same rows.
    """
    letters, model = learn_domains(labelled)
    if not model:
        return docs
    members = with_memberships(docs, letters, model, text_col)
    rate = fit_rates(settled(members.select("n_tokens", "membership")))
    chance = F.pmod(F.xxhash64(text_col, id_col), F.lit(1_000_003)) / 1_000_003
    times = F.greatest(F.lit(1), F.floor(rate + chance)).cast("int")
    return members.withColumn("_times", F.explode(F.array_repeat(F.lit(1), times))).select(*(F.col(f"`{c}`") for c in docs.columns))
