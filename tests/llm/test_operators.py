"""Each corpus operator on small tables, with odd rows, against plain Python."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyframes.llm.decontamination import FMIndex, find_benchmark_passages
from keyframes.llm.fingerprints import changed_leaves, fingerprint_documents, likeness
from keyframes.llm.near_duplicates import components, group_near_duplicates, signatures
from keyframes.llm.packing import OpenBins, pack_documents
from keyframes.llm.quality import AttentionModel, passage_features, score_quality, train_quality_model
from keyframes.llm.queries import UNIGRAM_PIECES, WORD_PIECES, tokenizer_file
from keyframes.llm.repeated_lines import find_repeats, remove_repeats
from keyframes.llm.secrets import find_secrets
from keyframes.llm.sharding import assign_shards, cut_evenly, plan_shards
from keyframes.llm.spans import replace_spans
from keyframes.llm.token_counts import Viterbi, count_tokens, read_pieces, split_words
from keyframes.llm.token_files import PerfectHash, fetch_documents, read_token_files, write_token_files
from keyframes.llm.word_hashes import shingle_sets
from keyframes.llm.word_pieces import WordPieces, read_definition

from .conftest import SCHEMA, table, words


@pytest.fixture(scope="module")
def definition():
    return read_definition(tokenizer_file(WORD_PIECES))


def ids_of(definition, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from([*map(chr, range(128)), *"aAbs  ..,,\n≠é́ß漢🙂…×K▁"]), max_size=30))
def test_word_by_word_ids_equal_the_librarys(text):
    definition = read_definition(tokenizer_file(WORD_PIECES))
    packed = WordPieces(definition).encode(text.encode()) if text else b""
    assert np.frombuffer(packed, "<u4").tolist() == ids_of(definition, text)


def test_secrets(spark, odd_texts):
    # Made-up credentials and words.
    key = "q8Zr2LxV0bTn5KwE7yHd"
    plain = " ".join(words(1, 400))
    docs = table(spark, [*odd_texts, f"{plain} {key} {plain}", "AKIA" + "Q1" * 9, "é " + "0a1b" * 8])
    found = find_secrets(docs.withColumn("secrets", F.lit(1))).orderBy("doc_id").collect()
    kinds = [[s.kind for s in r.secrets] for r in found]
    assert kinds == [[]] * 8 + [["assign"], [], ["random"], ["access"], ["hex"]]
    last = found[-1].secrets[0]
    assert (last.start, last.end) == (2, 34)
    at = found[10].secrets[0]
    assert found[10].text[at.start : at.end] == key


def test_random_letters_and_keys_joined_to_others(spark):
    # Made-up credentials and words.
    letters, access, key = "qZrLxVobTnKwEyHdRjUc", "AKIA" + "Q1" * 8, "kz8Zr2LxV0bTn5KwE7yHdPq3"
    draw = random.Random(6)
    plain = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(8, 24))) for _ in range(3000)]
    ordinary = " ".join([*plain, *(w.capitalize() for w in plain), *(w.upper() for w in plain)])
    docs = table(spark, [f"a {letters} b", f"{access}/{key}", f"{key}/{access}", ordinary, "-" * 40 + " " + "12" * 10])
    rows = find_secrets(docs).orderBy("doc_id").collect()
    got = [[(s.kind, r.text[s.start : s.end].strip("/")) for s in r.secrets] for r in rows]
    assert got == [[("random", letters)], [("access", access), ("random", key)], [("random", key), ("access", access)], [], []]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=6))
def test_fm_index_finds_every_occurrence(segments):
    symbols = np.array([s for own in segments for s in [*own, 0]])
    index = FMIndex(symbols, 3)
    for size in (1, 2, 3):
        patterns = np.array(np.meshgrid(*[[1, 2, 3]] * size)).reshape(size, -1).T
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            want = [i for i in range(len(symbols) - size + 1) if (symbols[i : i + size] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_benchmark_passages(spark, odd_texts):
    item, short = words(10_005, 14), words(10_006, 4)
    own = " ".join(words(10_007, 20))
    texts = [f"{own} {' '.join(item[2:13]).upper()}, {own}", f"{own} {' - '.join(short)}", f"{own} {' '.join(item[:9])} x", *odd_texts]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, ""), (None, None)], "item_id bigint, text string")
    for chars in (10, 10**6):
        found = [r.found for r in find_benchmark_passages(table(spark, texts), benchmark, block_chars=chars).orderBy("doc_id").collect()]
        assert [(f.n_hit, list(f["items"])) for f in found[:3]] == [(11, ["1"]), (4, ["2"]), (0, [])]
        assert all(f.n_hit == 0 for f in found[3:])
        span = found[0].spans[0]
        assert texts[0][span.start : span.end] == " ".join(item[2:13]).upper()
    none = find_benchmark_passages(table(spark, texts), benchmark.limit(0)).select("found.n_hit").collect()
    assert all(r.n_hit == 0 for r in none)


def test_repeated_lines(spark, odd_texts):
    shared, own = " ".join(words(3, 30)), " ".join(words(4, 30))
    texts = [f"{own}\n{shared}", f"x {own}\n  {shared.upper()}\nshort line", f"{shared}\n{shared}"]
    got = {(r.doc_id, r.start, r.end, r.first_id) for r in find_repeats(table(spark, texts)).collect()}
    at = len(own) + 5
    assert got == {(1, at, at + len(shared), 0), (2, 0, len(shared), 0), (2, len(shared) + 1, 2 * len(shared) + 1, 0)}
    odd = find_repeats(table(spark, odd_texts)).groupBy("doc_id", "first_id").count().collect()
    assert {(r.doc_id, r.first_id) for r in odd} >= {(7, 6)} and all(r.doc_id in (5, 7) for r in odd)


def test_repeated_passages_of_short_sentences(spark):
    short = [" ".join(words(2000 + i, 3 + i % 3)) + "." for i in range(20)]
    passage = " ".join(short[:9]) + "\n" + " ".join(short[9:])
    own = [" ".join(words(2100 + i, 12)) + "." for i in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\n{own[3]}", "Ha ha. " * 40]
    got = {(r.doc_id, r.start, r.end, r.first_id) for r in find_repeats(table(spark, texts)).collect()}
    at = len(own[2]) + 1
    assert got == {(1, at, at + len(passage), 0), (2, 27, 279, 2)}


def test_repeats_are_removed_from_each_row(spark, odd_texts):
    shared, own = " ".join(words(3, 30)), [" ".join(words(2200 + i, 12)) for i in range(4)]
    texts = [f"{own[0]}\n{shared}", f"{own[1]}\n{shared}\nend", f"{shared}\n{own[2]}", f"{own[3]}\n{shared}", own[3], None, "é"]
    docs = table(spark, texts, [1, 2, 2, None, None, 5, 6]).withColumn("removed", F.lit("old"))
    docs = docs.withColumns({"_row": F.lit("own"), "_places": F.lit("own"), "doc": F.lit("own")})
    rows = remove_repeats(docs).collect()
    assert {(r._row, r._places, r.doc) for r in rows} == {("own",) * 3}
    got = {(r.doc_id, r.text, tuple((s.start, s.end) for s in r.removed), r.n_chars) for r in rows}
    sizes = [None if t is None else len(t) for t in texts]
    size, at = len(shared), [len(o) + 1 for o in own]
    assert len(rows) == 7 and got == {
        (None, texts[3], (), sizes[3]),
        (None, "", ((0, len(own[3])),), sizes[4]),
        (1, f"{own[0]}\n", ((at[0], at[0] + size),), sizes[0]),
        (2, f"{own[1]}\n\nend", ((at[1], at[1] + size),), sizes[1]),
        (2, f"\n{own[2]}", ((0, size),), sizes[2]),
        (5, None, (), None),
        (6, "é", (), 1),
    }


def unigram_library(pieces):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("<unk>", 0.0), *pieces, *((f"<0x{b:02X}>", -1e9) for b in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    return library


def test_counts_of_random_texts_equal_the_librarys():
    pieces = read_pieces(tokenizer_file(UNIGRAM_PIECES))
    library, counter, draw = unigram_library(pieces), Viterbi(pieces), random.Random(3)
    signs = [*map(chr, range(128)), *"▁▁▁   aeiou\x85\xa0\u2003é漢"]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 20)))
        assert sum(counter[w][1] for w in split_words(text)) == len(library.encode(text).ids), repr(text)


def test_token_counts_equal_a_unigram_tokenizer(spark, odd_texts):
    pieces = read_pieces(tokenizer_file(UNIGRAM_PIECES))
    library = unigram_library(pieces)
    texts = [t if t is None or len(t) < 9999 else t[:9999] for t in odd_texts]
    got = count_tokens(table(spark, texts), pieces).orderBy("doc_id").collect()
    assert [r.tokens.n_tokens for r in got] == [len(library.encode(t or "").ids) for t in texts]


def test_equal_scores_take_the_longest_piece():
    assert Viterbi([("▁", -1.0), ("a", -1.0), ("▁a", -2.0)])["a"] == (-2.0, 1)
    assert Viterbi([("▁", -1.0), ("a", -1.0), ("aa", -2.0)])["aa"] == (-3.0, 2)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=9), st.integers(1, 5))
def test_cuts_reach_the_least_capacity(sizes, shards):
    def largest(starts):
        return max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)]))

    def best(at, left):
        if left == 1 or at == len(sizes):
            return sum(sizes[at:])
        return min(max(sum(sizes[at:end]), best(end, left - 1)) for end in range(at, len(sizes) + 1))

    starts = cut_evenly(sizes, shards)
    assert len(starts) <= shards and largest(starts) == best(0, shards)


def test_shards_with_a_hot_text(spark, odd_texts):
    texts = [*(" ".join(words(s, 30)) for s in range(400)), *["hot text " * 20] * 300, *odd_texts[:6]]
    docs = table(spark, texts).withColumn("shard", F.lit("old"))
    clashing = ("doc", "_id", "_group", "_part", "_size", "_row", "_before", "_earlier")
    docs = docs.withColumns({c: F.lit("own") for c in clashing})
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    assert assign_shards(docs, size, shards=4).select(*clashing).distinct().collect() == [("own",) * 8]
    rows = assign_shards(docs, size, shards=4).select("text", "shard", "slot", size.alias("size")).collect()
    slots, total, place = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
        place[r.text].add(r.shard)
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in place.values())
    others = [n for s, n in total.items() if s not in place["hot text " * 20]]
    assert max(others) - min(others) < 1000
    assert plan_shards([], 4) == ({}, [0])


def test_attention_model_gradients():
    draw = np.random.default_rng(1)
    model, passages, starts = AttentionModel(), draw.random((7, 260)), np.array([0, 2, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.score(passages, starts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = model._gradients(passages, starts, labels)
    for key, weights in model.weights.items():
        at = tuple(0 for _ in weights.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - found[key][at]) < 1e-6
        weights[at] += 1e-5


def test_quality_of_held_out_documents(spark, odd_texts):
    good = [" ".join(words(s, 150)) + "." for s in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in words(1000 + s, 150)) for s in range(120)]
    docs = table(spark, [*good, *bad, *odd_texts])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3] + [(1, 1), (None, 0), (9999, 1), (5, None)], "doc_id bigint, quality int")
    model = train_quality_model(docs, labels)
    scores = [r.score for r in score_quality(docs, model).orderBy("doc_id").collect()]
    assert all(scores[i] > 0.5 for i in range(0, 120, 3)) and all(scores[i] < 0.5 for i in range(120, 240, 3))
    assert len(scores) == 250 and all(0 <= s <= 1 for s in scores)
    untrained = train_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}
    assert len(passage_features(b"")) == 1


def test_token_files_round_trip(spark, odd_texts, definition, tmp_path):
    texts, ids = odd_texts[:6] + ["a b", "c d"], [5, 3, None, 9, 9, 2**40, None, -4]
    write_token_files(table(spark, texts, ids), str(tmp_path / "files"), definition, block_tokens=50)
    rows = [r.asDict() for r in read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()]
    want = Counter((i, tuple([*ids_of(definition, t), 2])) for i, t in zip(ids, texts))
    assert Counter((r["key"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == want
    assert [r["key"] for r in rows] == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) // 4 for r in rows[:-1])]).tolist()
    fetched = fetch_documents(spark, str(tmp_path / "files"), [9, -4, 7]).collect()
    assert sorted(r.key for r in fetched) == [-4, 9, 9]


def test_records_of_one_key_run_on_into_further_blocks(spark, definition, tmp_path):
    path, ids = str(tmp_path / "files"), [None] * 70 + [7] * 80 + [8]
    texts = [" ".join(words(s, 5)) for s in range(len(ids))]
    write_token_files(table(spark, texts, ids), path, definition, block_tokens=200)
    assert spark.read.parquet(path).agg(F.max("n_tokens")).first()[0] <= 200
    want = Counter((i, tuple([*ids_of(definition, t), 2])) for i, t in zip(ids, texts))
    held = lambda rows: Counter((r.key, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert held(rows) == want and [r.key for r in rows] == ids
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows[:-1])]).tolist()
    assert held(fetch_documents(spark, path, [7]).collect()) == Counter({k: n for k, n in want.items() if k[0] == 7})


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_perfect_hash_is_minimal(keys):
    keys = np.array(sorted(keys), np.int64)
    assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_fingerprints_locate_edits(spark):
    lines = [" ".join(words(s, 8)) for s in range(60)]
    edited = [*lines[:40], "changed", *lines[41:]]
    docs = table(spark, ["\n".join(lines), "\n".join(edited), "\n".join(lines), None, "", "\n".join(lines[::-1])])
    trees = fingerprint_documents(docs).select("doc_id", "tree")
    pairs = trees.alias("a").where("doc_id = 0").crossJoin(trees.alias("b"))
    rows = pairs.select("b.doc_id", likeness(F.col("a.tree"), F.col("b.tree")).alias("near"), changed_leaves(F.col("a.tree"), F.col("b.tree")).alias("at"))
    got = {r.doc_id: r for r in rows.collect()}
    assert got[0].near == got[2].near == 1 and got[0]["at"] == []
    assert 0.9 < got[1].near < 1 and got[3].near == got[4].near == 0 and got[5].near < 1
    leaves = {r.doc_id: r.tree.leaves for r in trees.collect()}
    both = range(max(len(leaves[0]), len(leaves[1])))
    value = lambda own, i: own[i] if i < len(own) else None
    assert got[1]["at"] == [i for i in both if value(leaves[0], i) != value(leaves[1], i)]
    assert leaves[3] == leaves[4] == []


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80), st.integers(1, 4))
def test_open_bins_take_the_best_fit(lengths, limit):
    bins, spaces = OpenBins(50, limit), {}
    for length in lengths:
        fitting = [s for s in spaces.values() if s >= length]
        sequence, offset = bins.place(length)
        if fitting:
            assert 50 - offset == spaces[sequence] == min(fitting)
        else:
            assert offset == 0 and sequence not in spaces
            if len(spaces) == limit:
                closed = min(spaces, key=spaces.get)
                ties = [s for s in spaces if spaces[s] == spaces[closed]]
                spaces.pop(next(s for s in ties if s in bins_closed(bins, spaces)))
        spaces[sequence] = 50 - offset - length
        if not spaces[sequence]:
            spaces.pop(sequence)


def bins_closed(bins, spaces):
    """Sequences of ``spaces`` that are no longer open."""
    open_now = {s for own in bins._by_space.values() for s in own}
    return [s for s in spaces if s not in open_now]


def test_packing_keeps_every_token(spark, odd_texts, definition):
    packed = pack_documents(table(spark, odd_texts), definition, capacity=128).collect()
    found = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) and r.length * 4 == len(r.ids) and r.offset + r.length <= 128
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*ids_of(definition, t), 1] for i, t in enumerate(odd_texts)}


def test_packing_many_documents_fills_the_sequences(spark, definition):
    draw = random.Random(5)
    texts = [" ".join(["a"] * min(int(draw.lognormvariate(4, 1)), 500)) for _ in range(12_000)]
    packed = pack_documents(table(spark, texts).coalesce(1), definition, capacity=512)
    total, sequences = packed.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert sequences <= 1.01 * total / 512


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    for share in (0.2, 0.5, 0.9):
        all_hashes = draw.integers(0, 2**63, 600).astype(np.uint64)
        common = int(600 * share)
        a, b = all_hashes[: common + (600 - common) // 2], np.concatenate([all_hashes[:common], all_hashes[common + (600 - common) // 2 :]])
        both = signatures([a, b], 160)
        assert abs((both[0] == both[1]).mean() - share) < 0.15


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    draw, texts = random.Random(2), []
    for family in range(12):
        base = words(family, 60)
        for _ in range(25 if family else 400):  # the first fills several blocks of a bucket
            own = list(base)
            for _ in range(draw.randint(0, 5)):
                own[draw.randrange(60)] = words(draw.random(), 1)[0]
            texts.append(" ".join(own))
    texts += odd_texts
    sets = [set(s.tolist()) for s in shingle_sets([(t or "").encode() for t in texts], 2)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = [new if r == old else r for r in root]
    got = {r.doc_id: r for r in group_near_duplicates(table(spark, texts).withColumn("kept", F.lit(1)), words=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert all(got[i].kept == (root[i] == i) and got[i].n_shingles == len(sets[i]) for i in got)


def test_near_duplicates_without_ids(spark):
    copies = [" ".join([*words(70, 60), *words(7000 + i, 1)]) for i in range(500)]
    texts = [*copies, *copies[:100], " ".join(words(71, 60)), " ".join(words(71, 60))]
    rows = group_near_duplicates(table(spark, texts, [None] * 600 + [8, None]), words=2).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in rows) == {(None, None, True): 600, (8, 8, True): 1, (None, 8, False): 1}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 90)] + [(3, 3)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint").repartition(5)).collect()
    assert {r.node: r.root for r in found} == {i: 1 for i in range(1, 90)} | {i: 100 for i in range(100, 161)}


def test_spans_are_replaced_once(spark):
    rows = [("abcdef", [(1, 3), (2, 4)]), ("é漢x", [(1, 2)]), (None, [(0, 1)]), ("same", []), ("all", [(0, 3)])]
    df = spark.createDataFrame(rows, "text string, spans array<struct<start:bigint,end:bigint>>")
    got = [r[0] for r in df.select(replace_spans(F.col("text"), F.col("spans"), "-")).collect()]
    assert got == ["a-ef", "é-x", None, "same", "-"]


def test_empty_tables(spark, definition, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    pieces = read_pieces(tokenizer_file(UNIGRAM_PIECES))
    write_token_files(empty, str(tmp_path / "files"), definition)
    results = [
        find_secrets(empty),
        find_benchmark_passages(empty, empty.withColumnRenamed("doc_id", "item_id")),
        find_repeats(empty),
        remove_repeats(empty),
        count_tokens(empty, pieces),
        assign_shards(empty, F.lit(1)),
        score_quality(empty, AttentionModel()),
        read_token_files(spark, str(tmp_path / "files")),
        fingerprint_documents(empty),
        pack_documents(empty, definition),
        group_near_duplicates(empty),
    ]
    assert [r.count() for r in results] == [0] * 11
    assert os.path.isdir(tmp_path / "files")


def test_names_paths_and_dates_are_no_secrets(spark):
    import asyncio
    import http.client
    import os
    import unittest.mock

    modules = (asyncio, http.client, os, unittest.mock, unittest)
    names = {n for m in modules for n in dir(m)} | {n for m in modules for c in vars(m).values() if isinstance(c, type) for n in dir(c)}
    names = sorted(n for n in names if len(n) >= 16)
    names += ["NullPointerException", "getElementsByClassName", "/usr/local/lib/python3/site-packages", "ArrayIndexOutOfBoundsException"]
    names += [f"backup-2024-{m:02}-{d:02}T0930-full-export" for m in range(1, 13) for d in range(1, 9)]
    # Made-up keys, also at the end of a path.
    draw = random.Random(12)
    keys = ["".join(draw.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24)) for _ in range(100)]
    # As in any corpus, most long words are ordinary ones.
    texts = [*names, *keys, *(f"/usr/local/share/{k}" for k in keys), " ".join(names * 60)]
    found = [r.secrets for r in find_secrets(table(spark, texts)).orderBy("doc_id").select("secrets").collect()]
    assert len(names) >= 200 and sum(map(bool, found[: len(names)])) <= 0.01 * len(names)
    assert sum(map(bool, found[len(names) : -1])) >= 0.97 * 200


def test_a_long_list_of_checksums_takes_seconds(spark):
    draw = random.Random(13)
    lines = [f"{draw.getrandbits(160):040x}  é file{i}.txt" for i in range(180_000)]
    start = time.monotonic()
    [row] = find_secrets(table(spark, ["\n".join(lines)])).collect()
    assert len(row.secrets) >= len(lines) and time.monotonic() - start < 60
    assert all(row.text[s.start : s.end] == line[:40] for s, line in zip(row.secrets[:50], lines))
