"""The jobs over stored tables: their digests, checksums and ids. All texts are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from tempfile import mkdtemp

import numpy as np
import pytest

from opsframe.llm import bytepairs, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(9)
    prose = lambda size: " ".join(f"{pick.choice('abcdefé')}{pick.randrange(500)}" for _ in range(size))
    passage, base = prose(55), prose(200)
    found = {3: base, 5: base, 6: base + " tail", 8: None, 9: "", 11: " \n x\x1c ", 12: passage, 14: prose(30) + "\n" + passage + "\t" + prose(9), 20: "Ünï 🙂 <|endoftext|>  end "}
    return found | {30 + k: prose(pick.randrange(1, 60)) for k in range(12)}


@pytest.fixture(scope="module")
def folder(spark, texts):
    folder = mkdtemp(prefix="opsframe-test-")
    spark.createDataFrame([(id, text, "aa") for id, text in texts.items()], "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    pages = [(id, "http://a.example/", text) for id, text in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).write.parquet(f"{folder}/pages.parquet")
    return folder


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_file(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected, start = set(), 0
    for id in sorted(texts):
        ids = [*tokenizer.encode(texts[id] or "", add_special_tokens=False).ids, 0]
        expected.add((id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert {tuple(row) for row in queries.token_file(spark, folder).collect()} == expected


def test_token_round_trip(spark, folder, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in queries.token_round_trip(spark, folder).collect():
        text = texts[row.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_passage_removal(spark, folder, texts):
    words = {id: WORD.findall(text or "") for id, text in texts.items()}
    windows = {id: [tuple(own[k : k + 50]) for k in range(len(own) - 49)] for id, own in words.items()}
    first = {}
    for id in sorted(texts):
        for window in windows[id]:
            first.setdefault(window, id)
    for row in queries.passage_removal(spark, folder).collect():
        own = words[row.doc_id]
        gone = {k + j for k, window in enumerate(windows[row.doc_id]) if first[window] < row.doc_id for j in range(50)}
        left = " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())


def test_page_archive(spark, folder, texts):
    payloads = {id: (text or "").encode() for id, text in texts.items()}
    response = {payload: id for id, payload in sorted(payloads.items())}
    for row in queries.page_archive(spark, folder).collect():
        payload, original = payloads[row.page_id], response[payloads[row.page_id]]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if original == row.page_id else ("revisit", original))


def test_shards_groups_and_quality(spark, folder, texts):
    shards = queries.document_shards(spark, folder).collect()
    assert {(row.doc_id, row["size"], row.text_crc32) for row in shards} == {(id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for id, text in texts.items()}
    assert sorted((row.shard, row.slot) for row in shards) == [(s, k) for s in range(8) for k in range(sum(row.shard == s for row in shards))]
    groups = {row.doc_id: row.component_id for row in queries.near_duplicate_groups(spark, folder).collect()}
    assert groups == {id: 3 if id in (5, 6) else id for id in texts}
    assert {row.doc_id: row.n_words for row in queries.text_quality(spark, folder).collect()} == {id: len(WORD.findall(text or "")) for id, text in texts.items()}
