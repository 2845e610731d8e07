"""The filter audit against a plain simulation of every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from pulsekit.llm.filter_audit import audit_filters, positional_counts

DOCS = "doc_id long, text string, source string, part int, fails string"
LABELS = "doc_id long, quality int, toxic int"


def simulated(docs, labels):
    """Apply the filters one after another in all 120 orders."""
    failed = []
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, *_ in docs),
        }
        good = any(i == doc_id and q == 1 for i, q, _ in labels if i is not None)
        toxic = any(i == doc_id and t == 1 for i, _, t in labels if i is not None)
        failed.append((source or "", own, good, toxic))
    rows, total = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, *_ in failed}:
            left = [x for x in failed if x[0] == part]
            every = list(left)
            for step, name in enumerate(order, 1):
                gone = [x for x in left if x[1][name]]
                left = [x for x in left if not x[1][name]]
                fails = [x for x in every if x[1][name]]
                unique = sum(sum(x[1].values()) == 1 for x in fails)
                total[part, name] += len(gone)
                rows[part, order, step] = (len(left), len(gone), len(fails) - len(gone), unique, sum(x[2] for x in gone), sum(x[3] for x in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_simulation(spark):
    rng = random.Random(5)
    words = ["the", "a", "Cat", "DOG", "50%", "and", "été", *[f"w{i}" for i in range(80)]]
    texts = [" ".join(rng.choices(words[: rng.choice([5, 87])], k=rng.choice([3, 49, 50, 90]))) for _ in range(25)]
    texts += [None, "", " \n", "X" * 60, " ".join(f"w{i}" for i in range(60))]
    docs = [(rng.choice([None, 7, *range(60)]), rng.choice(texts), rng.choice([None, "", "web", "book"]), 1, "x") for _ in range(120)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in [None, 7, *range(0, 60, 2)]]
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == simulated(docs, labels)
    assert len(found) == 3 * 600


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert audit_filters(empty, spark.createDataFrame([], LABELS)).count() == 0


def test_carry_save_counts_equal_plain_sums():
    rng = np.random.default_rng(2)
    for n, groups in ((0, 1), (1, 1), (5, 2), (1000, 7), (4097, 1)):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        group = rng.integers(0, groups, n)
        plain = np.array([[(words[group == g] >> b & 1).sum() for b in range(32)] for g in range(groups)])
        assert (positional_counts(words, group, groups) == plain).all()
