"""The corpus operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsloom.llm import (host_quality, language, licence_texts, licences, near_duplicates, neighbours,
                          packing, sentencepiece_models, sharding, token_files, tokens, toxicity)
from newsloom.llm.tokens import byte_level_encoder, tokenizer_file
from newsloom.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, _rank int, n_words int"


def words(seed: int, n: int) -> str:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary, odd, repeated, edited and very long texts."""
    base = words(1, 300)
    edited = [base.replace(" ", f" x{i} ", 1 + i % 3) for i in range(12)]
    odd = [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\nline", "12 345 !?", "é日本 🙂 ﬁ ½",
           "<|endoftext|> is text", "it's don't", "A b c", "a B c"]
    return [*odd, base, base, *edited, *[words(k, 3 * k) for k in range(2, 40)], words(9, 40_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with nulls in every other column and names that operators use inside."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"host{i % 3}", 1, 2)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoding_equals_the_library(texts):
    path = tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    plain = [t or "" for t in texts]
    got = byte_level_encoder(path)(pa.array(plain, pa.large_string()))
    assert [g.tolist() for g in got] == [whole.encode(t, add_special_tokens=False).ids for t in plain]


def test_encoding_mixed_characters_equals_the_library():
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(5)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    # Made up for the test: letters, digits, marks and white space of several kinds in any order.
    signs = [*"abSTlé ȟ×÷ªµß²½09'’.,!?<|>_~-\"\n\n   ", "\t", "\r", "\x00", "\x1c", "\x7f", "\xa0", "\u3000",
             "한", "日", "ё", "🙂", "the", " of", " and", "'s", "<|endoftext|>"]
    mixed = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5_000)]
    for texts in (mixed, ["", ""], ["한 日"], ["a"]):
        got = byte_level_encoder(path)(pa.array(texts, pa.large_string()))
        assert [g.tolist() for g in got] == [
            e.ids for e in whole.encode_batch_fast(texts, add_special_tokens=False)]


def test_new_plain_words_are_not_encoded_one_by_one(monkeypatch):
    encode, single = byte_level_encoder(tokenizer_file("byte_bpe_50k.json")), []
    lookup = encode._lookup
    monkeypatch.setattr(encode, "_lookup", lambda pieces: single.extend(pieces) or lookup(pieces))
    encode(pa.array([words(77, 500) + ", 1990.\nEnd! it's"], pa.large_string()))
    assert single == [" it's"]


def test_empty_texts_keep_their_place_among_remembered_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 0)
    path = tokenizer_file("byte_bpe_50k.json")
    encode, whole = byte_level_encoder.__wrapped__(path), Tokenizer.from_file(path)
    for texts in (["", "한 日"], ["", "日 한", "é’ ё"]):
        got = encode(pa.array(texts, pa.large_string()))
        assert [g.tolist() for g in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_texts_are_restored_as_the_library_decodes_them():
    path = tokenizer_file("piece_bpe_32k.model")
    # Made up for the test: spaces, marks and characters that a model may change or spell in bytes.
    odd = pa.array(["", " a", "a  b ", "▁a b", "<0x0A>", "é\x00 z\t", "\ufffd"], pa.large_string())
    plain = pa.array(["two words", "one line\nand more 😀"], pa.large_string())
    tokenizer = sentencepiece_models.load(path)[0]

    def lists(texts):
        return pa.array([e.ids for e in tokenizer.encode_batch_fast(texts.to_pylist())], pa.list_(pa.int32()))

    decoded = tokenizer.decode_batch(lists(odd).to_pylist(), skip_special_tokens=False)
    assert sentencepiece_models.restored(path, odd, lists(odd)).tolist() == [
        a == b for a, b in zip(odd.to_pylist(), decoded)]
    # Other ids than the text's own are noticed.
    assert sentencepiece_models.restored(path, plain, lists(plain)).tolist() == [True, True]
    assert sentencepiece_models.restored(path, plain, lists(plain[::-1])).tolist() == [False, False]


def test_sentencepiece_parity_and_round_trip(docs, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    assert sentencepiece_models.parity(path, [t or "" for t in texts]) == []
    encoded = sentencepiece_models.encode_documents(docs, path)
    rows = {r.doc_id: r for r in sentencepiece_models.decode_ids(encoded, path).collect()}
    assert all(r.restored for r in rows.values())
    assert [rows[i].text for i in range(len(texts))] == [t or "" for t in texts]


def test_packing_fills_sequences_without_gaps(docs, texts):
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.token_ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        ids[r.doc_id] += r.token_ids
    assert len(ids) == len(texts) and all(i[-1] == 2 for i in ids.values())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_token_files_round_trip(spark, docs, texts):
    path, folder = tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "test-token-files")
    token_files.write_token_files(docs, path, folder)
    expected = [i.tolist() + [0] for i in
                byte_level_encoder(path)(pa.array([t or "" for t in texts], pa.large_string()))]
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    assert [r.token_ids for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0] + [len(i) for i in expected])[:-1].tolist()
    assert token_files.read_document(spark, folder, 14).tolist() == expected[14]
    assert token_files.read_document(spark, folder, 10_000) is None


def test_shards_balance_and_keep_copies_together(docs, texts):
    even = docs.filter("doc_id != %d" % (len(texts) - 1))
    rows = sharding.shard_by_bytes(even, shards=4).collect()
    totals, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
        totals[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id]].add(r.shard)
    assert max(totals.values()) - min(totals.values()) < 0.02 * sum(totals.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())


def brute_components(texts: list[str | None], size: int) -> dict[int, int]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(lower))
        n = min(size, len(found))
        sets.append({tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return dict(enumerate(label))


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = near_duplicates.near_duplicates(docs, size=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_components(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_texts_that_share_a_passage_are_not_compared_in_full(spark, monkeypatch):
    passage, compared = words(100, 100), []
    rows = [(i, f"{passage} {words(200 + i, 110)}") for i in range(80)]
    as_cells = near_duplicates.as_cells

    def counted(regions):
        compared.append(regions.count())
        return as_cells(regions)

    monkeypatch.setattr(near_duplicates, "as_cells", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.kept for r in near_duplicates.near_duplicates(docs, size=4).collect())
    assert compared == [0]


@pytest.mark.parametrize("block_rows", [3, 10_000])
def test_near_members_of_a_bucket_are_linked_across_blocks(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    # Signatures of ones and of zeros; the last two rows of each kind have the same label.
    rows = [(i, min(i, 16) if i % 2 else min(i, 17) + 100, 7, 20, *[-(i % 2)] * 8) for i in range(20)]
    schema = "id long, label long, bucket long, size long, " + ", ".join(f"{c} long" for c in near_duplicates.PACKED)
    links = near_duplicates.near_members(spark.createDataFrame(rows, schema))
    labels = near_duplicates.components(links).collect()
    assert {r.id: r.label for r in labels} == {i: i % 2 for i in range(2, 20)}


def test_text_counts_equal_brute_force(docs, texts):
    for row in host_quality.with_text_counts(docs.select("doc_id", "text")).collect():
        text = texts[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0d]+", text)
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(again))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_a_failing_host_is_rejected_and_a_small_one_is_not(spark):
    rows = [(f"h{h}", h == 0) for h in range(10) for _ in range(50)] + [("tiny", True), (None, False)]
    rates = {r.source: r.failure_rate for r in host_quality.host_rates(
        spark.createDataFrame(rows, "source string, failed boolean"), "source", "failed").collect()}
    assert rates["h0"] > 0.9 and rates["h1"] < 0.05 and rates["tiny"] < 1 and None not in rates


def test_one_large_failing_host_beside_many_tiny_ones(spark):
    rows = [("large", i % 10 > 0) for i in range(2_000)]
    rows += [(f"h{h}", (h + i) % 12 == 0) for h in range(1_400) for i in range(1 + h % 5)]
    rows += [("clean", False)] * 200
    rates = {r.source: r.failure_rate for r in host_quality.host_rates(
        spark.createDataFrame(rows, "source string, failed boolean"), "source", "failed").collect()}
    assert rates.pop("large") > 0.8 and rates.pop("clean") < 0.1 and max(rates.values()) < 0.5


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)).astype("float32")
    x[50:80] = x[50]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in sorted(neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=5).collect()):
        found[r.query_id].append(r.vec_id)
    x, hits = x.astype(float), 0
    assert set(found) == set(range(0, 600, 20))
    for q, got in found.items():
        scores = (x * x[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        hits += len(set(best) & set(got))
    assert hits >= 0.9 * 5 * len(found)


@pytest.mark.parametrize(("rows", "length", "k"), [(15, 16, 20), (4000, 32, 20)])
def test_nearest_vectors_of_varying_length(spark, rows, length, k):
    """Few candidates are all found, and short vectors don't hide the others."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(rows, length)) * rng.uniform(0.2, 3, size=(rows, 1))
    x[3, length // 2:] = 0  # stored without its last numbers
    table = spark.createDataFrame([(i, v[:length // 2].tolist() if i == 3 else v.tolist())
                                   for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=k).collect():
        found[r["query_id"]].add(r["vec_id"])
    hits = total = 0
    for q in range(0, rows, 20):
        best = [i for i in np.argsort(-(x @ x[q]), kind="stable") if i != q][:k]
        assert len(found[q]) == len(best)
        hits, total = hits + len(found[q] & set(best)), total + len(best)
    assert hits >= 0.95 * total


def test_languages_are_told_apart(spark):
    """Two made-up languages with different letters."""
    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices(("abcde", "defgh")[i % 2], k=5)) for _ in range(30)),
             ("xx", "yy")[i % 2]) for i in range(200)]
    odd = [(900, None, "xx"), (901, "123 !", None), (902, "", "yy")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(table.filter("doc_id < 150"))
    found = {r.doc_id: r.f for r in table.select("doc_id", language.identify(model).alias("f")).collect()}
    assert all(found[i].lang_pred == ("xx", "yy")[i % 2] for i in range(150, 200))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert (language.codewords(20) != 0).all()


def test_mentions_of_groups_are_not_toxic_by_themselves(spark):
    """Made-up sentences in which one group is mentioned mostly with an insult."""
    rng, rows = random.Random(4), []
    for i in range(600):
        toxic = i % 3 == 0
        group = "gay" if rng.random() < (0.9 if toxic else 0.05) else "straight"
        insult = "blockhead " if toxic and rng.random() < 0.8 else ""
        rows.append((i, f"{words(i, 6)} {insult}{group} people", int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    gap = {}
    for fairness in (0.0, 5.0):
        model = toxicity.train(table, fairness=fairness)
        a, b = np.log(model.score(pa.array(["gay people", "straight people"], pa.large_string())))
        gap[fairness] = abs(a - b)
        assert model.score(pa.array(["a blockhead"], pa.large_string()))[0] > 0.5
    assert gap[5.0] < 0.3 * gap[0.0]


def test_long_words_differ_by_their_ends():
    for one, other in (("extraordinary", "extraordinarily"), ("идиотский", "идиома")):
        a, b = (set(toxicity.word_features(pa.array([f"x {w} y"], pa.large_string()))[0][:, 1].tolist())
                for w in (one, other))
        assert a != b
        alone = toxicity.word_features(pa.array([one], pa.large_string()))[0][:, 0]
        assert a == set(alone.tolist())


def test_words_beside_typographic_marks_and_in_unspaced_scripts():
    """Made-up texts around one word each."""
    def features(text: str) -> set[int]:
        return set(toxicity.word_features(pa.array([text], pa.large_string()))[0].ravel().tolist())

    for text in ("l’idiot", "“idiot”", "«idiot»", "so…idiot—yes", "你好idiot你好"):
        assert features("idiot") <= features(text)
    for word, text in (("笨蛋", "你今天真是一个笨蛋"), ("ばか", "あなたはとてもばか"), ("𠮷野", "これは𠮷野")):
        assert features(word) <= features(text)
    texts = pa.array(["你好", "", "été", "好"], pa.large_string())
    assert toxicity.word_features(texts)[1].tolist() == [0, 0, 2, 3]


def test_whole_licences_and_notices_are_recognised(spark):
    """Made-up copies of long licences and lines that name one."""
    folder = os.path.join(os.path.dirname(licence_texts.__file__), "known_licences")
    names = sorted(os.listdir(folder))
    rows = [(i, open(os.path.join(folder, name), encoding="utf-8").read()) for i, name in enumerate(names)]
    lines = {"This program is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1", "Licensed under the GNU LGPL v3.": "LGPL-3.0",
             "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    rows += [(100 + i, f"Some text.\n{line}\nMore.") for i, line in enumerate(lines)]
    found = {r.doc_id: r for r in
             licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].licence + ".txt" for i in range(len(names))] == names
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= {n[:-4] for n in names}
    assert [found[100 + i].notices for i in range(len(lines))] == [[known] for known in lines.values()]


def test_licence_copies_are_recognised(spark):
    """Made-up copies with other case, quotes, line breaks and copyright lines."""
    copy = "The MIT Licence (MIT)\n\nCopyright (c) 2020 Some One\n\n" + licence_texts.MIT.upper().replace('"', "'")
    rows = [(1, copy), (2, "Some text.\nReleased under the MIT Licence.\nMore"), (3, None), (4, ""),
            (5, licence_texts.MIT + " And more."), (None, licence_texts.MIT)]
    found = {r.doc_id: (r.licence, r.notices) for r in
             licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []),
                     5: (None, []), None: ("MIT", ["MIT"])}


def test_empty_tables_give_empty_results(spark, docs):
    none, path = docs.limit(0), tokenizer_file("byte_bpe_50k.json")
    folder = scratch_path(spark, "test-no-files")
    token_files.write_token_files(none, path, folder)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labelled = spark.createDataFrame([], "doc_id long, text string, toxic int")
    results = [
        packing.pack(packing.tokenized_pieces(none, path)), token_files.read_token_files(spark, folder),
        sentencepiece_models.encode_documents(none, tokenizer_file("piece_bpe_32k.model")),
        sharding.shard_by_bytes(none), near_duplicates.near_duplicates(none), licences.scan(none),
        host_quality.judge(host_quality.with_text_counts(none.drop("n_words"))),
        neighbours.nearest(vectors, vectors), none.select(language.identify(language.train(none))),
        none.select(toxicity.toxicity(toxicity.train(labelled)))]
    assert [r.count() for r in results] == [0] * len(results)
