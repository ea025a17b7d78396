"""Record linkage: customers registered more than once, despite misspelt names.

Pairs are formed only among customers who share the birth date and one of their
names.  How well a pair agrees in each remaining value is a pattern, such as
"last name similar, country equal, gender missing".  What a pattern is worth is
learned from the customers themselves: random pairs show how often different
people agree by chance, and expectation maximisation over the patterns of the
pairs found shows how often one and the same person does, and how many such
pairs there are.  Bayes' rule turns this into a probability per pattern.

Missing and 'Unknown' values speak neither for nor against a match; case and
surrounding spaces don't matter.  Customers without an id or birth date are
never linked, as names alone don't tell people apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import known_rows, materialize

NAMES = ("first_name", "last_name")
OTHERS = ("country", "marital_status", "gender")
#: Names that share the birth date with their pair, and so are not compared.
BLOCKS = NAMES
MISSING, DIFFERENT, SIMILAR, EQUAL = 0, 1, 2, 3
LEAST_PROBABILITY = 0.8
ROUNDS, SETTLED = 500, 1e-9


def comparable(customers: DataFrame) -> DataFrame:
    """One row per customer id with the values to compare, lower-cased and trimmed; null where nothing is known."""
    known = lambda c: F.nullif(F.nullif(F.lower(F.trim(c)), F.lit("unknown")), F.lit("")).alias(c)
    rows = customers.where(F.col("customer_id").isNotNull() & F.col("birthdate").isNotNull())
    return rows.select("customer_id", "birthdate", *map(known, NAMES + OTHERS)).dropDuplicates(["customer_id"])


def _agreement(column: str) -> Column:
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if column in NAMES:
        # One edit, or two in longer names.
        edits = F.when(F.greatest(F.length(a), F.length(b)) >= 8, 2).otherwise(1)
        level = level.when((F.least(F.length(a), F.length(b)) >= 3) & (F.levenshtein(a, b) <= edits), SIMILAR)
    return level.otherwise(DIFFERENT).alias(column)


def _patterns(pairs: DataFrame, fields: tuple[str, ...]) -> dict[tuple[int, ...], int]:
    """How many pairs show each pattern; there are at most a few hundred."""
    return {tuple(r[f] for f in fields): r["count"] for r in pairs.groupBy(*fields).count().collect()}


def chance_agreement(people: DataFrame) -> dict[str, list[float]]:
    """Per field, how often two random customers agree on each level, among those who have both values.

    Two different hashes of the id deal all customers into as many buckets as
    there are customers; those who meet in one are random pairs, about one each.
    """
    fields, buckets = NAMES + OTHERS, F.lit(max(known_rows(people) or 0, 1))
    one, other = (people.withColumn("bucket", F.pmod(F.xxhash64("customer_id", F.lit(seed)), buckets)).alias(name) for seed, name in ((1, "a"), (2, "b")))
    met = one.join(other, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.customer_id") != F.col("b.customer_id")))
    counts = _patterns(met.select(*map(_agreement, fields)), fields)
    levels = {f: [0.0] * 4 for f in fields}
    for pattern, n in counts.items():
        for f, level in zip(fields, pattern, strict=True):
            levels[f][level] += n
    # Levels that never occurred by chance still may.
    return {f: _shares(found, 0.5) for f, found in levels.items()}


def _shares(counts: list[float], more: float) -> list[float]:
    """Shares of the levels above MISSING, each counted ``more`` often; a missing value fits everything."""
    total = sum(counts[1:]) + 3 * more
    return [1.0, *[(n + more) / total for n in counts[1:]]]


def match_probabilities(patterns: dict[tuple[int, ...], int], chance: list[list[float]]) -> dict[tuple[int, ...], float]:
    """The probability that a pair with each pattern is one person, by expectation maximisation.

    ``chance`` stays fixed; the share of matches and their agreement are fitted.
    """
    total = sum(patterns.values())
    same, share = [[1.0, 0.05, 0.15, 0.8] for _ in chance], 0.5
    worth = lambda levels, pattern: math.prod(field[level] for field, level in zip(levels, pattern, strict=True))
    for _ in range(ROUNDS):
        found = {p: share * worth(same, p) / (share * worth(same, p) + (1 - share) * worth(chance, p)) for p in patterns}
        matches = sum(n * found[p] for p, n in patterns.items())
        fitted = []
        for k in range(len(chance)):
            counts = [0.0] * 4
            for p, n in patterns.items():
                counts[p[k]] += n * found[p]
            fitted.append(_shares(counts, 0.1))
        before, same, share = share, fitted, min(max(matches / total, 1e-9), 1 - 1e-9)
        if abs(share - before) < SETTLED:
            break
    return found


def duplicate_customers(customers: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Pairs of customer ids judged to be one person: customer_a (the smaller), customer_b and probability.

    ``customers`` has customer_id, the names, birthdate, country,
    marital_status and gender; of rows that share an id, any one is taken.
    """
    people = materialize(comparable(customers), "people")
    chance = chance_agreement(people)
    found = []
    for block in BLOCKS:
        fields = tuple(f for f in NAMES + OTHERS if f != block)
        same = (F.col("a.birthdate") == F.col("b.birthdate")) & (F.col(f"a.{block}") == F.col(f"b.{block}"))
        pairs = people.alias("a").join(people.alias("b"), same & (F.col("a.customer_id") < F.col("b.customer_id")))
        pairs = materialize(pairs.select(F.col("a.customer_id").alias("customer_a"), F.col("b.customer_id").alias("customer_b"), *map(_agreement, fields)), "pairs")
        patterns = _patterns(pairs, fields)
        judged = match_probabilities(patterns, [chance[f] for f in fields]) if patterns else {}
        kept = [(*p, probability) for p, probability in judged.items() if probability >= least_probability]
        table = people.sparkSession.createDataFrame(kept, ", ".join(f"{f} int" for f in fields) + ", probability double")
        found.append(pairs.join(F.broadcast(table), list(fields)).select("customer_a", "customer_b", "probability"))
    return found[0].unionByName(found[1]).groupBy("customer_a", "customer_b").agg(F.max("probability").alias("probability"))
