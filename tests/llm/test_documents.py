"""Document operators on small rows made up here, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usage_lake.llm import (
    decontaminate, licences, near_duplicates, packing, quality_rules, repeated_passages, shards,
    site_quality, token_files, tokens, toxicity,
)

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefghijklmno") for _ in range(RNG.randint(1, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def edited(text: str, n: int) -> str:
    words = text.split(" ")
    for i in RNG.sample(range(len(words)), n):
        words[i] = "edit" + str(RNG.random())
    return " ".join(words)


BASE, PASSAGE = prose(300), prose(70)
TEXTS = [
    None, "", "  \n\t", "one", "One", "tiny text of few words", BASE, BASE, BASE.upper(), edited(BASE, 4), edited(BASE, 15),
    prose(40) + " " + PASSAGE + " " + prose(30), prose(20) + "\n" + PASSAGE + "\n" + prose(60), prose(6000),
    "Äpfel, it's <|endoftext|> \x01 ß!? x" + "y" * 3000, prose(12), prose(25) + " ### " * 40,
] + [prose(RNG.randint(1, 500)) for _ in range(30)]
#: Two rows repeat others, one has no id.
ROWS = [*((i, t) for i, t in enumerate(TEXTS)), (6, BASE), (1, ""), (None, prose(60))]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """Also with columns that operators use as names of their own."""
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("length", F.lit("x")).withColumn("component_id", F.lit(-1)).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_text_in_order(spark, docs, tokenizer, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokens.default_tokenizer())
    files = token_files.read_token_files(spark, str(tmp_path / "t"))
    got = sorted(token_files.token_index(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in ROWS), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert r.start == start
        assert (r.n_tokens, r.ids_crc32) in {(len(x), crc(x)) for i, t in ROWS if i == r.doc_id for x in [ids_of(tokenizer, t)]}
        start += r.n_tokens
    assert files.where("doc_id = 9").first().token_ids == ids_of(tokenizer, TEXTS[9])


def test_packing_places_every_piece_once_without_gaps(docs, tokenizer):
    got = packing.pack_corpus(docs, tokens.default_tokenizer(), 512).collect()
    want = []
    for i, t in ROWS:
        x = ids_of(tokenizer, t)
        want += [(i, k // 512, k, len(x[k : k + 512]), crc(x[k : k + 512])) for k in range(0, len(x), 512)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 512 + 1


def test_plan_holds_exactly_the_histogram():
    counts = {n: RNG.randint(1, 50) for n in RNG.sample(range(1, 257), 90)}
    plan = packing.plan_sequences(counts, 256)
    used = {}
    for pieces, times in plan:
        assert sum(pieces) <= 256
        for n in pieces:
            used[n] = used.get(n, 0) + times
    assert used == counts
    assert sum(t for _, t in plan) <= 1.01 * sum(t for _, t in packing.best_fit(counts, 256))
    assert packing.plan_sequences({}, 256) == []


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_comparing_all_pairs(docs):
    sets = {i: shingles(t) for i, t in ROWS if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert label[10] != 10 or label[9] == 6


def test_near_duplicates_finds_each_link_in_a_group_with_one_template(spark):
    template = prose(204)
    rows = []
    for i in range(0, 600, 2):
        # Two texts of a pair share 13 more words; all others only the template.
        own = " " + " ".join(f"p{i}w{k}" for k in range(13))
        rows += [(j, template + own + " " + " ".join(f"t{j}w{k}" for k in range(28))) for j in (i, i + 1)]
    sets = [shingles(t) for _, t in rows]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert alike(0, 1) >= 0.75 > 0.73 > alike(0, 2) > 0.7
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(600)}


def test_later_copies_of_passages_are_cut(docs):
    got = {(r.doc_id, r.text): r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    by_id = {i: [r for (d, _), r in got.items() if d == i] for i in range(len(TEXTS))}
    assert PASSAGE in by_id[11][0].text and by_id[11][0].n_cut == 0
    cut = by_id[12][0]
    assert cut.n_cut == 70 and PASSAGE not in cut.text
    assert cut.text.split() == TEXTS[12].replace(PASSAGE, "").split()
    assert by_id[7][0].text == "" and by_id[7][0].n_cut == 300
    assert by_id[0][0].text is None and by_id[13][0].text == TEXTS[13]
    assert repeated_passages.remove_repeated_passages(docs).count() == len(ROWS)


def words_left(texts: list[str]) -> dict[int, tuple[list[str], int, int]]:
    """By comparing all runs of 50 words: the words left of each text, its words before, words cut."""
    seen, want = {}, {}
    for i, t in enumerate(texts):
        w, hit = t.split(), set()
        for k in range(len(w) - 49):
            source = seen.setdefault(tuple(w[k : k + 50]), (i, k))
            if source[0] < i or k >= source[1] + 50:
                hit |= set(range(k, k + 50))
        want[i] = [x for k, x in enumerate(w) if k not in hit], len(w), len(hit)
    return want


def test_exactly_the_runs_that_stand_earlier_are_cut(spark):
    texts = []
    for _ in range(40):
        # A phrase alone, then twice in a longer passage; two phrases side by side aren't one.
        phrase, other = prose(40), prose(45)
        passage = prose(9) + " " + phrase + " " + prose(11)
        texts += [prose(30) + " " + t + " " + prose(30) for t in (phrase, passage, passage, other, phrase + " " + other)]
    texts.append("again " * 130)
    want = words_left(texts)
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: (r.text.split(), r.n_words, r.n_cut) for r in got} == want
    assert [want[i][2] for i in (0, 1, 3, 4, 200)] == [0, 0, 0, 0, 80] and want[2][2] >= 60


def test_passages_in_ever_new_surroundings(spark):
    # Texts put together from a few pieces, some of which repeat within themselves.
    pieces = [prose(n) for n in (12, 20, 26, 33, 49, 50, 51, 64, 90, 130)] + ["one two three " * 30, "again " * 61, (prose(55) + " ") * 2]
    texts = [" ".join(RNG.choice(pieces) for _ in range(RNG.randint(1, 7))) for _ in range(150)]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: (r.text.split(), r.n_words, r.n_cut) for r in got} == words_left(texts)


def test_quality_statistics_and_rules(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(len(TEXTS))] + [(None, 0), (2, None)], "doc_id long, quality int")
    for r in quality_rules.apply_rules(docs, labels).collect():
        options = []
        for t in (t for i, t in ROWS if i == r.doc_id):
            w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
            windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
            hit = {i + j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)} if len(w) < 1000 else set()
            options.append((len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(hit)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words) in options
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_rules_are_learned_in_order_and_hold_on_new_rows():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 3))
    bad = (x[:, 0] > 0.8) | ((x[:, 1] < 0.2) & (x[:, 2] > 0.5))
    rules = quality_rules.learn_rules(x[:2000], bad[:2000])
    found = np.zeros(1000, bool)
    for rule in rules:
        found |= quality_rules._holds(x[2000:], rule)
    assert (found == bad[2000:]).mean() > 0.95


def test_benchmark_windows_are_found_as_by_comparing_all(spark):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [(1, prose(30)), (2, "Two Words"), (3, None), (4, "..."), (5, "solo"), (None, prose(13))]
    rows = [(i, t) for i, t in enumerate([
        None, "", "x solo, y", items[0][1].upper(), prose(50) + " " + items[0][1][:120] + " " + prose(400), "two-words two words",
        prose(9) + " " + items[5][1] + "!", prose(300)])]
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    got = decontaminate.contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    for r in got.collect():
        w, hit, found = words(rows[r.doc_id][1]), set(), set()
        for pattern, of in windows.items():
            for k in range(len(w) - len(pattern) + 1):
                if tuple(w[k : k + len(pattern)]) == pattern:
                    hit |= set(range(k, k + len(pattern)))
                    found |= of
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_shards_hold_every_row_and_grow_by_taking(spark, docs, tmp_path):
    shards.write_shards(docs, str(tmp_path / "s"), 4)
    got = shards.read_shards(spark, str(tmp_path / "s")).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, ROWS))
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert all(r.grown_shard in (r.shard, 4) for r in got)


def test_licences_are_found_whatever_their_spelling(spark):
    mit = licences.NOTICES[-1][1]
    rows = [(0, None), (1, ""), (2, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ;")),
            (3, "Text\nreleased under the MIT licence\nmore"), (4, "All rights reserved, they said"), (3, "Text\nreleased under the MIT licence\nmore")]
    got = sorted((r.doc_id, r.licence, r.notices, r.n_notices) for r in licences.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect() if r.doc_id != 2)
    assert got == [(0, None, [], 0), (1, None, [], 0), (3, None, ["MIT"], 1), (3, None, ["MIT"], 1), (4, None, [], 0)]
    assert licences.scan_licences(spark.createDataFrame(rows[2:3], SCHEMA)).first().licence == "MIT"


def test_notices_as_by_looking_up_every_line(spark):
    known = [("A", "Free to use, by all."), ("B", "No warranty"), ("C", "free to use\nno warranty")]
    plain = lambda t: " ".join(re.findall(r"[a-z]+", t.lower()))
    names = {plain(t): name for name, t in known}
    lines = ["Free to use by ALL", "free; to use, by all!", "NO WARRANTY.", "no warranty at all", "", "free to use", "x"]
    rows = [(i, "\n".join(RNG.choice(lines) for _ in range(RNG.randint(1, 5)))) for i in range(120)] + [(120, "Free to use. No\nwarranty")]
    want = {}
    for i, t in rows:
        found = [names[plain(x)] for x in t.split("\n") if plain(x) in names]
        want[i] = names.get(plain(t)), sorted(set(found)), len(found)
    got = {r.doc_id: (r.licence, r.notices, r.n_notices) for r in licences.scan_licences(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert got == want and want[120][0] == "C"


def test_whole_licences_are_found_however_they_are_wrapped(spark):
    texts = {**{name: t for name, t in licences.NOTICES if len(t) > 500}, **{n: t for n, t in reversed(licences.full_texts()) if n not in ("ISC", "MIT")}}
    assert {"ISC", "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    isc = texts["ISC"].replace("\n", " ").replace("above copyright", "above\ncopyright")
    rows = [(name, "Copyright 2020 Jane Doe\n\n" + t) for name, t in texts.items()]
    rows += [("ISC", isc), ("ISC", "Copyright Jane Doe\n" + isc), ("ISC", "(c) Jane Doe\n" + isc), ("ISC", "© 2020 Jane Doe\n" + isc)]
    rows += [("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Jane Doe\n\n" + texts["MIT"]),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Jane Doe\nAll rights reserved.\n\n" + re.sub(r"(?m)^\d\.", "*", texts["BSD-3-Clause"]))]
    # Any "copyright" in the terms may begin a line; the one in "[name of copyright owner]" is part of such a line.
    rows += [(name, re.sub(r"(?<=[A-Za-z,;])(?<!name of) (copyright|COPYRIGHT) ", r"\n\1 ", t)) for name, t in texts.items()]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r.licence for r in licences.scan_licences(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_toxicity_chain_on_held_out_texts():
    texts = [prose(80) + (" vilestword" + RNG.choice("abc") if i % 4 == 0 else "") + " " + prose(20) for i in range(1600)]
    y = np.array([[int(i % 8 == 0), int(i % 4 == 0)] for i in range(1600)])
    chain = toxicity.fit_chain([t.encode() for t in texts[:1200]], y[:1200], ("first", "second"))
    found = chain.predict([t.encode() for t in texts[1200:]])[:, 1] >= chain.limits[1]
    assert (found == (y[1200:, 1] == 1)).mean() > 0.97


def test_site_rates_shrink_sparse_sites(spark):
    rows = [(i, prose(30), "big" if i < 400 else f"s{i}", None) for i in range(420)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0 if i < 400 else i % 2)) for i in range(420)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, section string")
    rates = {r.site: r.site_rate for r in site_quality.site_rates(docs, labels)[0].collect()}
    assert abs(rates["big"] - 0.9) < 0.03 and 0.3 < rates["s400"] < rates["s401"] < 1
    assert site_quality.judge_documents(docs, labels).count() == 420


def test_empty_tables(spark, empty, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = tokens.default_tokenizer()
    sites = empty.selectExpr("*", "text as site", "text as section")
    shards.write_shards(empty, str(tmp_path / "shards"))
    token_files.write_token_files(empty, str(tmp_path / "tokens"), path)
    for result in (
        shards.read_shards(spark, str(tmp_path / "shards")),
        token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "tokens"))),
        near_duplicates.near_duplicates(empty), repeated_passages.remove_repeated_passages(empty), packing.pack_corpus(empty, path),
        quality_rules.apply_rules(empty, labels), licences.scan_licences(empty), site_quality.judge_documents(sites, labels),
        toxicity.score_toxicity(empty, labels, ("toxic",)),
        decontaminate.contamination(empty, spark.createDataFrame([], "item_id long, text string")),
    ):
        assert result.count() == 0
