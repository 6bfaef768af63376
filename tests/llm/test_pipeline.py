"""The whole corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    pick = random.Random(3)
    prose = lambda n: " ".join(pick.choice("abcdefghij") + pick.choice("klmnopq") + str(pick.randrange(900)) for _ in range(n))
    base, other, question = prose(300), prose(120), " ".join(f"word{chr(97 + k)}" for k in range(20))
    words = base.split()
    rows = [
        (1, base, 7), (2, base, 7), (3, base + " tail", None), (4, other + " " + " ".join(words[100:170]), 7),
        (5, prose(60) + " " + question + " " + prose(60), 7), (6, None, 7), (7, "", 7), (8, "again and " * 90, 7), (None, prose(80), 7),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, id int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert {id: " ".join(row.text.split()) for id, row in kept.items()} == {1: base, 4: other, None: rows[-1][1]}
    assert all(row.id == 7 and len(row.ids) == 4 * row.n_tokens > 0 for row in kept.values())


def test_other_columns_survive_whatever_their_names(spark, scratch):
    pick = random.Random(4)
    names = ["source url", "_", "a.b", "rest", "kept", "n_words", "n_removed", "ids", "n_tokens", "component_id", "benchmark_matches", "id"]
    rows = [(k, " ".join(f"w{pick.randrange(10**6)}" for _ in range(90)), *range(len(names))) for k in range(4)]
    spark.createDataFrame(rows, ["doc_id", "text", *names]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "not there")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    done = corpus_pipeline.run(spark, scratch)
    assert sorted(done.columns) == sorted(["doc_id", "text", *names])
    for row in done.collect():
        assert all(row[name] == place for place, name in enumerate(names) if name not in ("ids", "n_tokens"))
        assert len(row["ids"]) == 4 * row["n_tokens"] > 0
    assert done.count() == len(rows)
