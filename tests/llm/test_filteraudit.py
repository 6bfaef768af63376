"""The filter audit against running the filters one after another in every order."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from opsframe.llm import filteraudit


def plain(docs, labels):
    marks = {}
    for id, quality, toxic in labels:
        held = marks.get(id, (0, 0))
        marks[id] = (max(held[0], quality or 0), max(held[1], toxic or 0))
    first = {}
    for id, text, *_ in docs:
        if id is not None:
            first[text or ""] = min(first.get(text or "", id), id)
    parts = defaultdict(list)
    for id, text, part, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": id is not None and first[text] < id,
        }
        parts[part or ""].append(({name for name, failed in tests.items() if failed}, *marks.get(id, (0, 0))))
    rows, totals = {}, defaultdict(int)
    for part, own in parts.items():
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                rows[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in row[0] for row in gone), sum(row[0] == {name} for row in own),
                    sum(row[1] == 1 for row in removed), sum(row[2] == 1 for row in removed),
                )
                gone += removed
                totals[part, name] += len(removed)
    return {(*key, *row, totals[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_equals_filtering_in_every_order(spark):
    pick = random.Random(2)
    prose = lambda size, kinds: " ".join(f"w{pick.randrange(kinds)}" for _ in range(size))
    texts = [None, "", " \n\t", "ABC def", "a|b", "\x1cx\xa0y " * 120, "É" * 5, prose(6000, 10**6), prose(99, 10**6), prose(100, 10**6)]
    texts += [prose(pick.randrange(60, 200), pick.choice([50, 10**6])) + pick.choice(["", "", " $5", " NOW" * 30]) for _ in range(60)]
    docs = [(id, pick.choice(texts), pick.choice(["aa", "bb", "", None]), "x") for id in range(300)]
    docs += docs[:9] + [(None, texts[12], "aa", "x"), (None, texts[12], "aa", "x"), (5, texts[13], "bb", "another text"), (4, docs[3][1], "aa", "x")]
    labels = [(id, pick.choice([0, 1, None]), pick.choice([0, 1])) for id in range(0, 300, 2)] + [(2, 1, 1), (None, 1, 1), (999, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, quality string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = [tuple(row) for row in filteraudit.audit_filters(frame, marks).collect()]
    assert set(found) == plain(docs, labels) and len(found) == 600 * 3


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filteraudit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
