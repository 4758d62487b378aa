"""The filter audit against a plain walk through every order. All texts are made up."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from searchtrail.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(120))
DOCUMENTS = [
    (1, LONG, "en", "x"), (2, LONG, "en", "x"), (2, LONG, "en", "x"), (3, LONG, "de", None), (None, LONG, "de", "y"),
    (4, None, "en", "x"), (5, "", None, "x"), (6, "", "en", "x"), (7, "LOUD " * 150, "en", "x"), (8, "a#b", "de", "x"),
    (9, "one two one", "de", "x"), (10, "\t\n  \x0b", "en", "x"), (11, LONG + " $", "", "x"), (12, "é" * 5000 + " A", "fr", "x")]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (3, None, 1), (7, 0, 1), (8, 1, None), (None, 1, 1), (99, 1, 1)]


def plain_report(documents, labels):
    marks = {}
    for doc, quality, toxic in labels:
        good, bad = marks.get(doc, (False, False))
        marks[doc] = good or quality == 1, bad or toxic == 1
    marks.pop(None)
    smallest = {}
    for doc, text, *_ in documents:
        if doc is not None:
            smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    rows = []
    for doc, text, lang, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        first = smallest.get(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": first is not None and (doc is None or first < doc)}
        rows.append((lang or "", {f for f, failed in fails.items() if failed}, *marks.get(doc, (False, False))))
    report, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                hit = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[part, name] += len(hit)
                report[part, order, step] = (
                    len(left), len(hit), sum(name in r[1] for r in gone), sum(r[0] == part and r[1] == {name} for r in rows),
                    sum(r[2] for r in hit), sum(r[3] for r in hit))
                gone += hit
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


def test_report_equals_plain_walk(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(documents, labels).collect()}
    assert got == plain_report(DOCUMENTS, LABELS)
    assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0
    unlabelled = filter_audit.audit_filters(documents, labels.limit(0))
    assert unlabelled.count() == len(got) and unlabelled.where("good_lost + toxic_lost > 0").count() == 0


def test_removal_step_is_the_earliest_failed_filter():
    fails = np.array([[False, False], [True, False], [False, True], [True, True]])
    places = np.array([[0, 1], [1, 0]])
    assert filter_audit.removal_steps(fails, places).tolist() == [[2, 2], [0, 1], [1, 0], [0, 0]]


def test_too_many_filters_are_refused(spark):
    counts = spark.createDataFrame([], "part string, fails int, good boolean, toxic boolean, n long")
    for names in ("", "AA", "ABCDEFGH"):
        with pytest.raises(ValueError):
            filter_audit.interaction_report(counts, names)
