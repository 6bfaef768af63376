"""Corpus operators against plain versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from opsframe.llm import archive, bytepairs, components, leaks, licenses, lossdiff, passages, quality, shards, similar, tokenfiles

SCHEMA = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    prose = lambda n: " ".join(pick.choice("abcdefghijklmnopqrstuvwxyzé") + str(pick.randrange(40)) for _ in range(n))
    passage, base = prose(70), prose(300)
    found = [None, "", " \n ", "one", "One", "a b c", "x " * 120, "\x1cq\xa0r s\x0bt", "é" * 3000, prose(9000)]
    found += [base, base, base.upper(), base.replace("a1 ", "zz "), base + " tail", prose(40) + " " + passage + "\n" + prose(30), passage + " " + prose(20)]
    found += [prose(pick.randrange(1, 90)) for _ in range(40)] + ["\n".join(["same line here"] * 9 + [prose(60)])]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_quality_measures_equal_a_plain_count(docs, texts):
    rows = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for id, text in enumerate(texts):
        own = words_of(text)
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        again = {k + j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        row = rows[id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(own) < 20 or 100 * len(again) > 30 * len(own))
        assert not (row.base_failed and row.kept)


def test_one_long_repeat_is_enough_to_reject(spark):
    own = [f"w{k}" for k in range(4300)]
    texts = [" ".join(own + own[:size]) for size in (300, 700)]
    rows = quality.quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in rows} == {0: (False, True), 1: (False, False)}


def test_longest_repeats_equal_a_plain_search():
    pick = random.Random(1)
    text = " ".join(pick.choice("abc") for _ in range(60))
    own = text.split()
    for at, found in enumerate(quality.longest_repeats(quality.split_words(pa.array([text])))):
        lengths = [next((k for k in range(60) if max(at, o) + k >= 60 or own[at + k] != own[o + k]), 60) for o in range(60) if o != at]
        assert found == max(lengths)


def test_passages_are_cut_like_a_plain_search(docs, texts):
    first, rows = {}, {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for id, text in enumerate(texts):
        own = words_of(text)
        gone = {k + j for k in range(len(own) - 49) if first.setdefault(tuple(own[k : k + 50]), id) < id for j in range(50)}
        assert (rows[id].n_words, rows[id].n_removed) == (len(own), len(gone))
        assert words_of(rows[id].text) == [w for k, w in enumerate(own) if k not in gone]
        assert rows[id].lang == "xx" and (gone or rows[id].text == text)


def test_rows_without_id_or_with_a_shared_one_keep_their_own_text(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(None, long, "a"), (1, long, "b"), (2, long, "c"), (2, "other", "d"), (2, long, "e")]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.lang: r.n_removed for r in found} == {"a": 0, "b": 0, "c": 60, "d": 0, "e": 60}
    assert len(similar.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()) == 5


def plain_groups(texts):
    sets = []
    for text in texts:
        own = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set())
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    sizes, group = plain_groups(texts)
    for row in similar.near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id) == (sizes[row.doc_id], group[row.doc_id])


def test_many_near_copies_and_a_common_passage(spark):
    pick = random.Random(2)
    base = [f"b{k}" for k in range(120)]
    texts = []
    for n in range(150):
        own = list(base) if n % 2 else [f"u{n}_{k}" for k in range(60)] + base[:40]
        for _ in range(pick.randrange(4)):
            own[pick.randrange(len(own))] = f"e{pick.random()}"
        texts.append(" ".join(own))
    _, group = plain_groups(texts)
    found = similar.near_duplicates(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_tree_finds_all_pairs_that_counts_allow():
    pick = np.random.default_rng(3)
    points = pick.integers(0, 4, (200, similar.GROUPS)).astype("<u4")
    points[100:] = np.maximum(points[:100].astype(int) - (pick.random((100, similar.GROUPS)) < 0.05), 0)
    left, right = similar.tree_pairs(points, np.arange(200), np.zeros(200, int), 80)
    sizes = points.sum(axis=1).astype(int)
    allowed = {(a, b) for b in range(200) for a in range(b) if np.minimum(points[a], points[b]).sum() >= similar.least_shared(sizes[a] + sizes[b], 80)}
    assert {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist())} == allowed and allowed


def test_sketches_allow_all_similar_sets():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 1 << 62, 400).astype(np.uint64)
    sets = [np.append(base[gone:], pick.integers(0, 1 << 62, new).astype(np.uint64)) for gone, new in pick.integers(0, 90, (120, 2))]
    sizes = np.array([len(s) for s in sets])
    sketch = similar.sketches(np.concatenate(sets), np.repeat(np.arange(120), sizes), 120)
    left, right = np.triu_indices(120, 1)
    allowed = similar.sketches_allow(sketch, sizes, left, right, 80)
    shared = np.array([len(np.intersect1d(sets[a], sets[b])) for a, b in zip(left, right)])
    linked = 100 * shared >= 80 * (sizes[left] + sizes[right] - shared)
    assert allowed[linked].all() and 0 < linked.sum() <= allowed.sum() < len(left)


def test_few_texts_with_a_common_passage_are_compared(spark, monkeypatch):
    """All 4950 pairs share 70 percent of their shingles, too few for a link."""
    base = [f"b{k}" for k in range(330)]
    rows = [(n, " ".join(base + [f"u{n}_{k}" for k in range(70)]), "") for n in range(100)]
    compared, verified = [], similar.verified
    monkeypatch.setattr(similar, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    found = similar.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(compared) < 500


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 130)}}


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as lines:
        ranks = bytepairs.read_ranks(list(lines))
    known = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bytepairs.decode(bytepairs.encode(docs, path), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(row.ids) // 4
    assert bytepairs.decoded_text("é".encode()[:1]) == "�"


def test_token_file_gives_back_all_documents_and_single_tokens(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_token_file(docs, path, f"{scratch}/tokens")
    known, start = Tokenizer.from_file(path), 0
    rows = {r.doc_id: r for r in tokenfiles.read_documents(spark, f"{scratch}/tokens").collect()}
    for id, text in enumerate(texts):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[id].start, np.frombuffer(rows[id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    ids = np.random.default_rng(1).choice([3, 255, 256, 50_000, 70_000, 2**31], 3000).astype(np.uint32)
    levels = tokenfiles.pack_levels(ids)
    assert (tokenfiles.unpack_levels(levels) == ids).all()
    assert [tokenfiles.token_at(levels, k) for k in range(0, 3000, 7)] == ids[::7].tolist()


def test_new_words_are_encoded_many_in_a_row(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path) as file:
        encoder = tokenfiles.json_encoder(file.read())
    known, encode, given = Tokenizer.from_file(path), encoder.encode, []
    encoder.encode = lambda pieces: given.extend(pieces) or encode(pieces)
    words = " ".join(f"w{chr(97 + k % 26)}{k}é" for k in range(5000))
    odd = [" a", " ", "  b ", " \u00a0c", " d\u3000", "e\n f", " g\n", "h à\u2003 i", " 's 're", "\u0085 j"]
    ids, ends = encoder(pa.array([words]))
    assert ids.tolist() == known.encode(words, add_special_tokens=False).ids and len(given) < 50
    # With sizes that do not fit the ids, pieces are encoded one by one.
    for sizes in (encoder.sizes, encoder.sizes + 1):
        encoder.sizes = sizes
        encoder._forget()
        ids, ends = encoder(pa.array(texts + odd))
        for text, begin, end in zip(texts + odd, ends, ends[1:]):
            assert ids[begin:end].tolist() == known.encode(text or "", add_special_tokens=False).ids


def test_largest_shard_is_as_small_as_can_be(docs, texts):
    rows = shards.assign_shards(docs, 4).collect()
    sizes, first = defaultdict(int), {}
    for id, text in enumerate(texts):
        first.setdefault(text or "", id)
        sizes[first[text or ""]] += len((text or "").encode()) + 1
    order = [sizes[k] for k in sorted(sizes)]

    def needed(capacity):
        count, left = 0, 0
        for size in order:
            count, left = (count, left - size) if size <= left else (count + 1, capacity - size)
        return count

    best = next(c for c in range(max(order), sum(order) + 1) if needed(c) <= 4)
    filled, slots, place = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        filled[row.shard] += row.size
        slots[row.shard].append(row.slot)
        place[texts[row.doc_id] or ""].add(row.shard)
    assert max(filled.values()) == best and len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in place.values())


def test_archive_gives_back_records(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\r\nX: 1", ""), (4, "u", None), (None, "u", "<p>é</p>")]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    rows = {r.page_id: r for r in archive.read_records(spark, f"{scratch}/a").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), None: ("revisit", 2)}
    assert bytes(rows[2].record).endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode()) and b"\r\nX: 1" not in bytes(rows[3].record)
    assert rows[1].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert archive.read_payloads(spark, f"{scratch}/a").count() == 2


QUESTION = "A train with Anna on board covers 120 km and Anna gets off after 3 hours near the old mill"


def test_benchmark_questions_are_found_with_other_values(spark):
    changed = QUESTION.replace("Anna", "Boris").replace("120 km", "75 mi")
    mixed_up = QUESTION.replace("Anna gets", "Carla gets")
    rows = [(1, "Well then. " + QUESTION + "."), (2, "So " + changed + " now"), (3, mixed_up), (4, None), (5, "1 2 3 " * 30), (6, "nothing here")]
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r.benchmark_matches for r in leaks.find_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found[1][0].same_values and found[2][0].item_id == 7 and not found[2][0].same_values
    assert not found[4] and not found[5] and not found[6]
    assert not found[3] or found[3][0].found_words < found[1][0].found_words


def test_license_notices_with_changes(spark):
    rows = [(1, "text before\nreleased under the MIT license"), (2, "Licensed under the well known Apache License, Version 2.0. More"), (3, "a license to thrill"), (4, None)]
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT"), (2, "Apache-2.0")}


def test_copies_of_names_numbers_and_short_items_are_found(spark):
    items = [
        "Anna Boris Carla Dora Emil Frida Gustav Hanna Ivan Julia Karl Lena Max Nora",
        "1 2.5 kg 3 40 km 5 6 m 7 8 900 10 11 12 13 14",
        "Élan Of The Great Northern Railway And Its Many Old Wooden Bridges In Winter",
        "Which river is longest?",
        "0 " * 40,
    ]
    copies = [form(item) for item in items for form in (str, str.upper, str.lower)]
    texts = [f"So it goes: {copy} and so on." for copy in copies] + ["Which river is the longest? 1 2.5 kg 3", "0 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.find_benchmark_text(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    held = {r.doc_id: [(m.item_id, m.found_words == m.item_words, m.same_values) for m in r.benchmark_matches] for r in found}
    assert held == {**{k: [(k // 3, True, True)] for k in range(15)}, 15: [], 16: [(4, True, True)]}


def test_licenses_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    notices = {
        "All rights reserved.": "All-Rights-Reserved",
        gnu.format("", 2): "GPL-2.0",
        gnu.format("", 3): "GPL-3.0",
        gnu.format("", 7): "GPL",
        gnu.format("Lesser ", 2.1): "LGPL-2.1",
        gnu.format("Affero ", 3): "AGPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0",
        "distributed under the GPLv2+": "GPL-2.0",
        "Licensed under the GNU General Public License (GPL) v2": "GPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "See https://creativecommons.org/licenses/by-nc-nd/4.0/ for it": "CC-BY-NC-ND-4.0",
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "CC-BY-NC-SA-4.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        "Released under the BSD license or the MIT license": "BSD",
        "SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "Running under Apache with no public license at all, 3 rights of the general public": None,
    }
    rows = [(k, f"Some words. {notice}\nMore of them.") for k, notice in enumerate(notices)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(k, name) for k, name in enumerate(notices.values()) if name}
    assert {(r.begin_word, r.end_word) for r in found if r.doc_id == 11} == {(2, 7)}


def test_short_license_notices_may_lack_any_word(spark):
    notice = "Released under the MIT License.".split()
    texts = ["Released under MIT License.", "Released under an MIT License."]
    texts += [" ".join(["Well.", *notice[:k], *other, *notice[k + 1 :]]) for k in (0, 1, 2, 4) for other in ([], ["other"])]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.license, r.coverage) for r in found} == {k: ("MIT", 0.8) for k in range(len(texts))}


def test_scores_tell_held_out_texts_apart(spark):
    pick = random.Random(4)
    text = lambda kind: " ".join(pick.choice([f"{kind}{k}" for k in range(30)] + ["the", "of"]) for _ in range(80))
    rows = [(i, text("good" if i % 3 == 0 else "bad")) for i in range(300)] + [(300, None)]
    target = spark.createDataFrame([(i,) for i in range(0, 150, 3)], "doc_id long")
    found = {r.doc_id: r.score for r in lossdiff.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), target).collect()}
    assert found[300] is None
    assert max(found[i] for i in range(150, 300, 3)) < min(found[i] for i in range(151, 300, 3))


def test_every_target_document_counts(spark):
    """Each text has a word of its own, which a model without that text would not know."""
    docs = spark.range(100_200).selectExpr("id as doc_id", "concat('w', id) as text")
    found = lossdiff.score_texts(docs, docs.select("doc_id"))
    assert (found.count(), found.where("score = 0").count()) == (100_200, 100_200)


def test_only_repeated_words_add_rows_after_the_shuffle(spark, monkeypatch):
    """Each word and pair occurs once here, but for the last word of two texts and its pair with the boundary."""
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(40)) + " both" * (i < 2)) for i in range(50)]
    docs, made = spark.createDataFrame(rows, "doc_id long, text string"), []
    plain = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *given: made.append(plain(*given)) or made[-1])
    # With one task, each text would have one row in any case.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        lossdiff.score_texts(docs, docs.select("doc_id"))
        assert made[-1].count() == len(rows) + 4
    finally:
        spark.conf.set(coalesce, before)


def test_losses_are_the_same_when_no_target_ids_are_sent(spark, docs, monkeypatch):
    target = docs.where("doc_id % 2 = 0").select("doc_id")
    sent = lossdiff.score_texts(docs, target).collect()
    monkeypatch.setattr(lossdiff, "SENT_IDS", 0)
    assert sorted(lossdiff.score_texts(docs, target).collect(), key=lambda r: r.doc_id) == sorted(sent, key=lambda r: r.doc_id)


def test_rare_words_share_rows_in_the_shuffle(spark, monkeypatch):
    """Each text has 40 words of its own, and none of them needs a row for itself."""
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(40))) for i in range(50)]
    docs, made = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), []
    plain = type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda *given: made.append(plain(*given)) or made[-1])
    lossdiff.score_texts(docs, docs.where("doc_id < 9").select("doc_id"))
    assert made[-2].count() <= len(rows)


def test_losses_are_the_same_in_many_parts(spark, docs, monkeypatch):
    monkeypatch.setattr(lossdiff, "FREQUENT", 20)
    target = docs.where("doc_id % 2 = 0").select("doc_id")
    whole = lossdiff.score_texts(docs, target).collect()
    monkeypatch.setattr(lossdiff, "PART", 10)
    assert sorted(lossdiff.score_texts(docs, target).collect(), key=lambda r: r.doc_id) == sorted(whole, key=lambda r: r.doc_id)


def test_losses_equal_a_plain_count(spark, texts, monkeypatch):
    """Few words are frequent here, so most are counted after the shuffle."""
    monkeypatch.setattr(lossdiff, "FREQUENT", 20)
    rows = [(i, t, "") for i, t in enumerate(texts)] + [(None, "x y", ""), (None, "x z", "")]
    target = set(range(0, len(texts), 2))
    found = lossdiff.score_texts(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in target] * 2, "doc_id long")).collect()
    sides = [[t for i, t, _ in rows if i in target], [t for _, t, _ in rows]]
    tokens = lambda text: ["", *words_of(text)]
    models = []
    for side in sides:
        single = Counter(w for t in side for w in tokens(t))
        models.append((single, Counter(p for t in side for p in zip(tokens(t), [*tokens(t)[1:], ""])), sum(single.values())))
    unseen = 0.1 * len(models[1][0])
    for row in found:
        own = [t for i, t, _ in rows if i == row.doc_id]
        assert row.n_words == sum(len(words_of(t)) for t in own)
        for (single, pairs, total), loss in zip(models, (row.target_loss, row.background_loss)):
            losses = [
                -0.5 * np.log((single[w] + 0.1) / (total + unseen)) - 0.5 * np.log((pairs[p] + 0.1) / (single[p[0]] + unseen))
                for t in own for w, p in zip(tokens(t), zip(tokens(t), [*tokens(t)[1:], ""]))
            ]
            assert loss == pytest.approx(np.mean(losses), abs=1e-6) if row.n_words else loss is None
    assert len(found) == len(texts) + 1


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert quality.quality_rules(empty).count() == passages.remove_repeated_passages(empty).count() == similar.near_duplicates(empty).count() == 0
    assert shards.assign_shards(empty).count() == bytepairs.round_trip(empty, path).count() == licenses.find_licenses(empty).count() == 0
    assert lossdiff.score_texts(empty, empty.select("doc_id")).count() == 0
    tokenfiles.write_token_file(empty, path.replace("tiktoken", "json"), f"{scratch}/t")
    archive.write_archive(empty.selectExpr("doc_id page_id", "lang url", "text html"), f"{scratch}/a")
    assert tokenfiles.read_documents(spark, f"{scratch}/t").count() == archive.read_records(spark, f"{scratch}/a").count() == 0
