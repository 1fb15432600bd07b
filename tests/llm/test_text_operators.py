"""Each text operator against a plain version of itself on small rows, odd ones included."""

import collections
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudscope.llm import near_duplicates
from fraudscope.llm.components import connected_components
from fraudscope.llm.decontaminate import find_benchmark_leaks
from fraudscope.llm.edit_counts import TokenTree, apply_edits, leaf_texts, with_token_leaves
from fraudscope.llm.language_id import identify_languages, language_samples, suffix_automaton
from fraudscope.llm.line_dedup import drop_shared_lines
from fraudscope.llm.near_duplicates import near_duplicate_groups
from fraudscope.llm.packing import fullest_choice, pack_documents
from fraudscope.llm.text_batches import text_chunks
from fraudscope.llm.token_files import read_token_files, write_token_files
from fraudscope.llm.token_ids import default_tokenizer
from fraudscope.llm.toxicity import learn_examples, nearest_examples, score_toxicity
from fraudscope.llm.vector_search import nearest_vectors
from fraudscope.llm.web_archive import address_key, look_up, write_archives

DOCS = "doc_id long, text string, lang string, n_lines string"
#: Made-up texts: null, empty, white space, odd characters, special-token look-alikes, a very long one.
ODD_TEXTS = [
    None, "", " \n\t ", "Don't  stop,believing... it's 42% ok!!", "É́tude naïve ΑΣ ΟΔΟΣ ẖ H̱ İstanbul", "a\x01b \x01 c \x1cd e",
    "x<|endoftext|>y <|startoftext|>", "ONE one One, one; (one)", "日本語 テスト 🙂🙂", "word " * 9000, "z" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, None, "clash") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", None)], DOCS).repartition(3)


def words(seed: int, count: int) -> str:
    """Made-up text of four-letter words."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghijklmnop", k=4)) for _ in range(count))


def expected_ids(tokenizer, text, end_id):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


def test_chunks_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 50, "", "c" * 3]})
    chunks = list(text_chunks([batch], size=12))
    assert pa.Table.from_batches(chunks)["text"].to_pylist() == batch["text"].to_pylist()
    assert [c.num_rows for c in chunks] == [2, 1, 2]


def test_fullest_choice_is_the_best_there_is():
    source = random.Random(3)
    for _ in range(200):
        pieces = [source.randint(1, 30) for _ in range(source.randint(1, 9))]
        capacity = source.randint(30, 60)
        best = max(s for r in range(len(pieces) + 1) for c in itertools.combinations(pieces, r) if (s := sum(c)) <= capacity)
        counts = collections.Counter(pieces)
        chosen = fullest_choice(sorted(counts), counts, capacity)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_keeps_every_id_once(spark, odd_docs, tokenizer):
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for p in pack_documents(odd_docs, capacity=64, end_id=2).collect():
        assert p.length * 4 == len(p.token_ids)
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64 and (end == 64 or end & (end - 1) == 0)
    for doc_id, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        ids = expected_ids(tokenizer, text, 2)
        copies = 2 if doc_id == 3 else 1
        assert sum(p.length for p in pieces[doc_id]) == len(ids) * copies
        for p in pieces[doc_id]:
            assert p.doc_tokens == len(ids)
            assert bytes(p.token_ids) == ids[p.start : p.start + p.length].tobytes()
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizer, scratch):
    write_token_files(odd_docs, f"file://{scratch}/tokens", end_id=1)
    read = sorted(read_token_files(spark, f"file://{scratch}/tokens").collect(), key=lambda r: r.start)
    expected = [(None, "no id"), *sorted([*enumerate(ODD_TEXTS), (3, ODD_TEXTS[3])], key=lambda x: x[0])]
    start = 0
    for row, (doc_id, text) in zip(read, expected, strict=True):
        ids = expected_ids(tokenizer, text, 1)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.token_ids)) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)
    write_token_files(odd_docs.limit(0), f"file://{scratch}/none")
    assert read_token_files(spark, f"file://{scratch}/none").count() == 0


def test_shared_lines_go_and_others_stay(spark):
    texts = ["Menu\nown one\n", " menu \nÉté\nown two", "MENU\nété", None, "", "own one\nown one", "\t\x0b\nlast"]
    rows = [(k, t, None, "clash") for k, t in enumerate(texts)] + [(0, "Menu", None, None), (None, "été", None, None)]
    out = drop_shared_lines(spark.createDataFrame(rows, DOCS), min_documents=3)
    found = sorted((r.doc_id is None, r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in out.collect())
    assert out.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert found == [
        (False, 0, "", 1, 1), (False, 0, "own one\n", 3, 1), (False, 1, "Été\nown two", 3, 1), (False, 2, "été", 2, 1), (False, 3, "", 1, 0),
        (False, 4, "", 1, 0), (False, 5, "own one\nown one", 2, 0), (False, 6, "\t\x0b\nlast", 2, 0), (True, 0, "été", 1, 0),
    ]


def test_shared_lines_of_rows_without_ids_and_with_clashing_names(spark, scratch):
    rows = [(None, f"menu\nown {k}", 0, "x", 1) for k in range(10)] + [(5, "Footer", 0, "x", 1)] * 12
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, drop_high string, _row int")
    found = corpus_pipeline.remove_shared_lines(spark, docs, scratch)
    assert found.columns == docs.columns
    expected = [(None, f"own {k}", 5, "x", 1) for k in range(10)] + [(5, "Footer", 6, "x", 1)] * 12
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_components_match_a_plain_search(spark):
    source = random.Random(5)
    links = [(source.randint(0, 300), source.randint(0, 300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1060)] + [(7, 7), (None, 3)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a is not None and a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((n, root[n]) for n in linked)


def test_near_duplicates_match_brute_force(spark):
    source, texts = random.Random(1), [None, "", "...", "two words", "two, WORDS", "two words more"]
    for group in range(12):
        base = words(group, 120).split()
        for _ in range(source.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(source.randint(0, 6)):
                copy[source.randrange(len(copy))] = "edit" + str(source.randint(0, 99))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = [w for w in (w.strip(".,").lower() for w in (text or "").split()) if w]
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    linked = collections.defaultdict(set)
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            linked[a].add(b)
            linked[b].add(a)
    group = list(range(len(sets)))
    for _ in group:
        group = [min([group[k], *(group[j] for j in linked[k])]) for k in range(len(sets))]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    found = sorted(tuple(r) for r in near_duplicate_groups(docs).collect())
    assert found == [(k, group[k], len(linked[k])) for k in range(len(sets))]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_leaks_are_found_also_with_new_values(spark):
    item = "Then Alice bought 12 apples at 3 dollars each and gave 5 of them to Robert before she walked home again"
    other = item.replace("Alice", "Carol").replace("12", "40").replace("dollars", "euros").replace("Robert", "Hugo")
    mixed = "so 7 and 7 make a sum that is as large as 14 for all who count"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "too short"), (4, mixed)], "item_id long, text string")
    texts = [f"{words(1, 30)} {item} {words(2, 30)}", f"{words(3, 9)}\n{other}", item.lower(), words(4, 90), None, "", mixed.replace("7 and 7", "7 and 8")]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.item_id): (r.coverage, r.verbatim) for r in find_benchmark_leaks(docs, benchmark).collect()}
    assert found[0, 1] == (1.0, True) and found[1, 1] == (1.0, False) and found[2, 1] == (1.0, True)
    assert {d for d, _ in found} <= {0, 1, 2, 6} and found.get((6, 4), (0,))[0] < 1
    assert find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_lists_of_values_are_no_leaks(spark):
    item = "What comes next: 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = ["we counted 31 35 40 41 47 52 58 63 66 70 of them", item.upper(), "What comes next: 3, 9, 27, 81, 243, 729, 2187, 6561, 19683, 59049?", item[17:]]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.coverage, r.verbatim) for r in find_benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1.0, True), (2, 0.25, False), (3, 0.25, True)}


def test_leaks_of_short_items_are_found(spark):
    items = [(1, "How many moons does Mars have?"), (2, "Tom has 5 apples. How many are left?"), (3, "..."), (4, "Why?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{words(1, 30)} how many moons does mars have {words(2, 30)}", "Ann has 7 apples. How many are left?", "how many moons does it have", "Why?", "..."]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.item_id, r.coverage, r.verbatim) for r in find_benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 1.0, True), (1, 2, 1.0, False), (3, 4, 1.0, True)}


def test_very_short_items_must_fill_a_sentence(spark):
    benchmark = spark.createDataFrame([(1, "The"), (2, "Why me?")], "item_id long, text string")
    texts = ["The dog saw the cat.", "It was so.\nThe\nend", "Who? Why me? Nobody knows", "Tell me why me", "the", "He said: why me", "on (the). No"]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2), (4, 1), (5, 2)}


def test_new_values_must_agree_over_the_whole_item(spark):
    item = "On Monday Alice bought apples for all of her friends and after the long walk home Alice counted what was left of them"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    one_name, two_names = item.replace("Alice", "Bob"), item.replace("Alice", "Bob", 1).replace("Alice", "Carol")
    texts = [one_name, two_names, f"{one_name}. {one_name.replace('Bob', 'Carol')}", item]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.coverage for r in find_benchmark_leaks(docs, benchmark).collect()}
    assert found.pop(1, 0) < 0.5 and found == {0: 1.0, 2: 1.0, 3: 1.0}


def test_the_corpus_keeps_one_row_per_document_also_without_ids(spark, scratch):
    item = "so seven and seven make a sum that is as large as fourteen for all who count"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    same, own = words(1, 40), words(2, 40)
    rows = [(5, same), (5, same), (3, same), (3, same), (None, same), (None, own), (None, own), (7, ""), (7, ""), (8, ""), (None, item), (9, item)]
    docs = spark.createDataFrame([(k, t, None, None) for k, t in rows], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    by_id = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    assert kept.columns == docs.columns
    assert by_id(kept) == sorted([(3, same), (None, own), (7, ""), (8, ""), (9, item)], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs.filter("doc_id IS NULL"), scratch)
    assert by_id(clean) == sorted([(None, same), (None, own), (None, own)], key=str)


def test_nearest_vectors_reach_the_recall_and_are_exact(spark):
    random_rows = np.random.default_rng(2).normal(size=(1500, 24))
    rows = [(k, v.tolist()) for k, v in enumerate(random_rows)] + [(1500 + k, random_rows[40].tolist()) for k in range(30)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, []), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in sorted(nearest_vectors(table, "vec_id % 20 = 0", count=10).collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.vec_id, r.score))
    vectors = np.array([v for _, v in rows])
    assert sorted(found) == list(range(0, 1530, 20))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(len(scores)), -scores)) if k != query][:10]
        hits += len(set(best) & {v for v, _ in near})
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and len(near) == 10
        assert all(abs(score - scores[v]) < 1e-12 for v, score in near)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for v, _ in found[40]] == list(range(1500, 1510))
    few = nearest_vectors(table.filter("vec_id < 5"), "vec_id % 20 = 0", count=10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_archived_pages_come_back(spark, scratch):
    long = "<p>é</p>" * 40
    rows = [(5, "http://www.a.org/x?q=1", long), (3, "http://a.org:8080/", long), (9, None, long), (4, "http://[bad", "short"), (6, "http://b.org", "short"), (7, "http://b.org", None), (8, "x\ty\nz", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"file://{scratch}/warc")
    found = {r.page_id: r for r in look_up(spark, f"file://{scratch}/warc", pages).collect()}
    assert len(found) == len(rows)
    for page_id, url, html in rows:
        row, payload = found[page_id], (html or "").encode()
        first = 3 if html == long and page_id != 3 else None
        assert (row.url, row.payload_bytes, row.payload_digest) == (url or "", len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("response" if first is None else "revisit", first)
        assert row.payload is None if first else bytes(row.payload) == payload
    one = look_up(spark, f"file://{scratch}/warc", spark.createDataFrame([("http://b.org",), ("http://none.org",)], "url string"))
    assert sorted(r.page_id for r in one.collect()) == [6, 7]
    assert address_key("http://www.a.org/x?q=1") == "org,a,www)/x?q=1"
    write_archives(pages.limit(0), f"file://{scratch}/empty")
    assert look_up(spark, f"file://{scratch}/empty", pages).count() == 0


def test_nearest_examples_are_exact_and_scores_tell_the_classes_apart(spark):
    docs = [(k, words(k, 60) + (" zzap qrex" if k % 4 == 0 else ""), None, None) for k in range(400)] + [(900, None, None, None), (901, "", None, None)]
    docs = spark.createDataFrame(docs, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(5, None)], "doc_id long, toxic int")
    index = learn_examples(docs, labels)
    queries = np.random.default_rng(1).random((50, len(index.words)))
    near, example = nearest_examples(index, queries, 5)
    assert np.allclose(near, -np.sort(-(queries @ index.weights), axis=1)[:, :5])
    assert np.allclose(near, np.take_along_axis(queries @ index.weights, example, axis=1))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, index).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.3) == (k % 4 == 0) for k in range(300, 400))
    assert scores[900] == scores[901] < 0.3
    unlearned = score_toxicity(docs, learn_examples(docs, labels.limit(0))).collect()
    assert {r.score for r in unlearned} == {0.0}


def test_languages_are_told_apart(spark):
    letters = {"aa": "abcdef", "bb": "defghi"}

    def text(lang, seed, count=40):
        source = random.Random(f"{lang}{seed}")
        return " ".join("".join(source.choices(letters[lang], k=5)) for _ in range(count))

    rows = [(k, text(lang, k), lang, None) for k in range(60) for lang in letters] + [(99, "12 !?", "aa", None), (98, None, "bb", None), (97, "abc", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    samples = language_samples(docs)
    assert sorted(samples) == ["aa", "bb"]
    tests = spark.createDataFrame([(k, text(lang, k), lang, None) for k in range(100, 130) for lang in letters] + [(1, None, "und", None), (2, "", "und", None), (3, "7 + 7", "und", None)], DOCS)
    found = identify_languages(tests, samples).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.lang == "und")
    assert {r.lang_pred for r in identify_languages(tests, language_samples(docs.limit(0))).collect()} == {"und"}


def test_languages_of_many_copies_are_sampled(spark):
    rows = [(k, words(k % 3, 20), "aa", None) for k in range(6000)] + [(k, words(k, 20), "bb", None) for k in range(10, 20)]
    samples = language_samples(spark.createDataFrame(rows, DOCS))
    assert sorted(samples["aa"].decode().split("\n")) == sorted(words(k, 20) for k in range(3))
    assert len(samples["bb"].split(b"\n")) == 10


def test_the_automaton_knows_just_the_substrings():
    text = b"abcbcababc"
    steps = suffix_automaton(text)
    for size in range(1, 6):
        for part in itertools.product(b"abc", repeat=size):
            state = 0
            for byte in part:
                state = steps[state].get(byte) if state is not None else None
            assert (state is not None) == (bytes(part) in text)


def test_edited_counts_equal_a_new_count(spark, tokenizer):
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    source, text = random.Random(9), words(1, 400)
    leaves = leaf_texts(text)
    assert "".join(leaves) == text
    tree = TokenTree(leaves, [count(x) for x in leaves], count)
    for _ in range(150):  # made-up edits, some at and beyond the ends
        start = source.randint(0, len(text) + 3)
        stop, new = start + source.choice([0, 1, 30, 900]), source.choice(["", "x", " ", " new words ", words(2, 900)])
        tree.edit(start, stop, new)
        text = text[:start] + new + text[max(start, stop) :]
        assert "".join(tree.leaves) == text and tree.tokens[1] == count(text)
    edits = "doc_id long, text string, edits array<struct<start: int, stop: int, text: string>>"
    rows = [(1, "one two", [(3, 4, "")]), (2, None, [(0, 0, "new")]), (3, "same", None), (4, "", [None, (None, None, None)])]
    out = apply_edits(with_token_leaves(spark.createDataFrame(rows, edits))).collect()
    assert {r.doc_id: (r.text, r.tokens_before, r.tokens_after) for r in out} == {
        1: ("onetwo", 2, count("onetwo")), 2: ("new", 0, 1), 3: ("same", 1, 1), 4: ("", 0, 0)
    }


def test_queries_match_plain_versions_on_the_small_tables(spark, sf001, tokenizer):
    from fraudscope.llm import queries

    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    packed = collections.Counter()
    for r in queries.packed_sequences(spark, sf001).collect():
        ids = expected_ids(tokenizer, docs[r.doc_id], 2)
        assert zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        packed[r.doc_id] += r.length
    assert packed == {k: len(expected_ids(tokenizer, t, 2)) for k, t in docs.items()}


def test_every_two_texts_of_a_large_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 10)
    paths = spark.range(64).selectExpr("id AS first", "IF(id < 57, 1L, id) AS path")  # 57 alike at the chosen places
    buckets = near_duplicates._bounded_buckets(paths).groupBy("bucket").agg(F.collect_list("first").alias("members")).collect()
    met = {(a, b) for row in buckets for a in row.members for b in row.members if a < b}
    assert met == {(a, b) for b in range(57) for a in range(b)}
    assert max(len(row.members) for row in buckets) < 57
