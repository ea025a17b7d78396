"""Recommendations on held-out purchases of made-up tastes, and record linkage of made-up people."""

from __future__ import annotations

import datetime as dt
import random

from strata.plans import linkage

FACT = "order_number string, customer_key long, product_key long"


PERSON = "customer_id long, first_name string, last_name string, birthdate date, country string, marital_status string, gender string, source string"


def test_misspelt_customers_are_linked_and_twins_are_not(spark):
    rng = random.Random(3)
    syllables = ["ka", "lo", "mir", "sten", "vo", "ber", "ti", "nau", "gri", "pel", "dur", "sa"]
    name = lambda: "".join(rng.sample(syllables, 3)).capitalize()
    firsts, lasts = [name() for _ in range(40)], [name() for _ in range(300)]
    day = lambda: dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(18_000))
    person = lambda i: [i, rng.choice(firsts), rng.choice(lasts), day(), rng.choice(["Germany", "Norway", "France"]), rng.choice(["Single", "Married"]), rng.choice(["Male", "Female"]), "crm"]
    people = [person(i) for i in range(3000)]
    planted = set()
    for i in range(0, 3000, 30):
        copy = list(people[i])
        copy[0], copy[5] = 10_000 + i, "Unknown"
        k = 1 + i // 30 % 2
        copy[k] = f" {copy[k][:2]}{copy[k][3:]}".upper()
        people.append(copy)
        planted.add((i, copy[0]))
    for i in range(1, 3000, 60):
        # Twins share the birth date and the last name.
        twin = list(people[i])
        twin[0], twin[1], twin[6] = 20_000 + i, next(f for f in firsts if f[:3] != twin[1][:3]), "Male" if twin[6] == "Female" else "Female"
        people.append(twin)
    people += [[None, *people[0][1:]], people[1], [30_000, "Ann", "Lee", None, "Norway", None, None, "crm"], [30_001, "Ann", "Lee", None, "Norway", None, None, "crm"]]
    found = linkage.duplicate_customers(spark.createDataFrame(list(map(tuple, people)), PERSON)).collect()
    pairs = {(r.customer_a, r.customer_b) for r in found}
    assert len(pairs) == len(found) and all(0.8 <= r.probability <= 1 for r in found)
    assert len(pairs & planted) >= 95 and len(pairs - planted) <= 3
    assert linkage.duplicate_customers(spark.createDataFrame([], PERSON)).count() == 0


def test_matches_are_learned_from_patterns_alone():
    # A fifth of the pairs agree in everything; among the others agreement is as rare as by chance.
    chance = [[1.0, 0.9, 0.05, 0.05], [1.0, 0.5, 0.0, 0.5]]
    patterns = {(linkage.EQUAL, linkage.EQUAL): 205, (linkage.DIFFERENT, linkage.EQUAL): 370, (linkage.DIFFERENT, linkage.DIFFERENT): 370, (linkage.EQUAL, linkage.DIFFERENT): 20}
    found = linkage.match_probabilities(patterns, chance)
    assert found[linkage.EQUAL, linkage.EQUAL] > 0.8 and found[linkage.DIFFERENT, linkage.DIFFERENT] < 0.05
