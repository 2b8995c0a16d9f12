"""Training-data operators against plain Python over small rows.

All texts, pages and list entries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import (components, decontaminate, jaccard_join, language_id, line_rules, mixing, packing, perplexity,
                          sharding, url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, words string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two", "One  two\tthree\n", "é ñ ß", "$$$ ###", "x" * 5000, "a b c " * 3000]


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, plain ones, exact and near copies, and two sources with a clashing extra column."""
    rng = random.Random(7)
    out = list(ODD_TEXTS)
    for _ in range(25):
        words = sentence(rng, rng.randint(20, 120))
        out.append(" ".join(words))
        for edits in (0, 1, 2, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "xx", None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words_of(text, pattern=rb"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower())


def shingle_set(text):
    words = words_of(text)
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 31), (31, 40), (50, 50)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 40: 31}


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    smallest = {node: node for link in links for node in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((node, low) for node, low in smallest.items() if node != low)


def test_finished_components_take_no_round(spark):
    def stored():
        return sum(name.startswith("rdd-") for name in os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))

    before = stored()
    found = components.connected_components(spark.createDataFrame([(1, 5), (7, 1), (2, 3), (3, 2), (4, 4)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {5: 1, 7: 1, 3: 2}
    assert stored() == before + 1


def test_jaccard_groups_match_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_contamination_matches_window_search(spark, docs, texts):
    items = [("b", " ".join(texts[12].split()[3:18])), ("a", texts[12]), ("short", "ONE, two"), ("none", "?!"), ("null", None)]
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        words, covered, hit = words_of(text, pattern), set(), set()
        for item, item_text in items:
            wanted = words_of(item_text, pattern)
            size = min(13, len(wanted))
            windows = {tuple(wanted[k:k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    covered.update(range(k, k + size))
                    hit.add(item)
        assert found[i] == (len(words), len(covered), sorted(hit)), text


def test_mixture_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), "xx", "abcd"[min(i % 10, 3)] if i % 9 else None, "") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (found["taken"] == found["size"] * found["copies"]).all() and found["copies"].between(0, 2).all()
    by_source = found.groupby(found["source"].fillna("~")).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    # Weights 5, 2, 1, 5, 2 for a, b, c, d and null; the excess of full sources goes to the others.
    left, full, total = dict(zip("abcd~", (5, 2, 1, 5, 2), strict=True)), {}, 1.5 * by_source["size"].sum()
    while over := [s for s, w in left.items() if (total - sum(full.values())) * w / sum(left.values()) > 2 * by_source["size"][s]]:
        full |= {s: 2 * by_source["size"][s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    wanted = full | {s: (total - sum(full.values())) * w / sum(left.values()) for s, w in left.items()}
    for source, row in by_source.iterrows():
        assert row["target"] == pytest.approx(wanted[source])
        assert row["taken"] == pytest.approx(row["target"], rel=0.01)


def test_rule_counts_match_plain_python(docs, texts):
    found = {r.doc_id: r for r in line_rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_windows_with_similar_hashes_are_no_repeat(spark):
    # The hashes of these two windows differ in their last 16 bits only.
    text = " ".join(["4709466 a b 21166906 a b", *(f"w{i}" for i in range(40_000))])
    docs = spark.createDataFrame([(1, text)], "id long, text string")
    assert line_rules.text_counts(docs).first().n_repeat_words == 0


def test_documents_of_shared_lines_are_depleted(spark):
    own = [(i, f"menu home about contact\nown line number {'x' * i}", "h") for i in range(30)]
    shared = [(100 + i, f"menu home about contact\nall rights reserved by us\n{i}", "h") for i in range(30)]
    rows = spark.createDataFrame([*own, *shared, (200, None, "h"), (201, "menu home about contact", None)], "id long, text string, host string")
    found = {r.id for r in line_rules.depleted_documents(rows).collect()}
    assert {i for i in found if i >= 100} == set(range(101, 130))  # the first document keeps its lines
    assert not any(i in found for i in range(25, 30))


def test_long_document_is_rejected_for_its_shared_lines_alone(spark):
    rng = random.Random(11)
    passage = " ".join(sentence(rng, 60))
    rows = [(i, f"{passage}\n{' '.join(sentence(rng, 20))}", "xx", "s", "") for i in range(3)]
    rows += [(10 + i, " ".join(sentence(rng, 80)), "xx", "s", "") for i in range(3)]
    found = {r.doc_id: (r.base_failed, r.kept) for r in line_rules.apply_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: (False, i not in (1, 2)) for i, *_ in rows}


def test_shards_are_even_and_gapless(docs, texts):
    found = sharding.shard_by_bytes(docs, 4).toPandas()
    assert len(found) == len(texts)
    assert list(found.sort_values("doc_id")["size"]) == [len((t or "").encode()) + 1 for t in texts]
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_language_of_held_out_rows(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcdef", "bb": "uvwxyz", "cc": "éèüöñ"}
    rows = [(lang, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20))) for lang, letters in alphabets.items() for _ in range(40)]
    model = language_id.train(spark.createDataFrame([r for i, r in enumerate(rows) if i % 4], "lang string, text string"))
    asked = [r for i, r in enumerate(rows) if i % 4 == 0] + [("und", t) for t in (None, "", "12 !?", "½")]
    found = language_id.identify(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(asked)], "doc_id long, text string"), model).collect()
    assert all(r.lang_pred == asked[r.doc_id][0] and 0 <= r.score <= 1 for r in found) and len(found) == len(asked)
    nothing = language_id.train(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in language_id.identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), nothing).collect()} == {"und"}


def plain_perplexity(trained: list[str], asked: str, order: int) -> float:
    """The same model over plain dictionaries, asked letter by letter."""
    def grams(text, size):
        marked = "\1" * order + text + "\2"
        return [marked[i - size + 1:i + 1] for i in range(order, len(marked))]

    counts = [Counter(g for text in trained for g in grams(text, order))]
    for _ in range(order - 1):
        counts.append(Counter(g[1:] for g in counts[-1]))
    levels = []
    for level in counts:
        tally = Counter(level.values())
        n1, n2, n3, n4 = (max(tally[k], 1) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        held = [min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        total, withheld = Counter(), Counter()
        for gram, n in level.items():
            total[gram[:-1]] += n
            withheld[gram[:-1]] += held[min(n, 3) - 1]
        levels.append((level, held, total, withheld))

    def chance(gram, k):
        if k == order:
            return 1 / (len(counts[-1]) + 1)
        level, held, total, withheld = levels[k]
        if not total[gram[:-1]]:
            return chance(gram[1:], k + 1)
        n = level[gram]
        return ((n - held[min(n, 3) - 1] if n else 0) + withheld[gram[:-1]] * chance(gram[1:], k + 1)) / total[gram[:-1]]

    asked = grams(asked, order)
    return math.exp(-sum(math.log(chance(gram, 0)) for gram in asked) / len(asked))


def test_perplexity_equals_a_plain_model(spark, monkeypatch):
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("abcé-") + rng.choice("xyz") for _ in range(n))
    trained, asked = [draw(rng.randint(1, 60)) for _ in range(40)], [*(draw(n) for n in (1, 2, 30, 200)), "q", "ж" * 9, "ax" * 40]
    # Whether n-grams are looked up or joined changes nothing.
    for frequent in (1, 50, 10**9):
        monkeypatch.setattr(perplexity, "FREQUENT", frequent)
        model = perplexity.train(spark.createDataFrame([(t,) for t in trained], "text string"), order=3)
        texts = spark.createDataFrame([(t,) for t in [*asked, asked[2], None, ""]], "text string").select("text", *perplexity.text_key())
        found = {r.text: r.perplexity for r in texts.join(perplexity.perplexities(texts, model), ["text_a", "text_b"]).collect()}
        assert found == {t: pytest.approx(plain_perplexity(trained, t, 3), rel=1e-4) for t in asked}


def jobs_of(spark, name, work):
    """How many Spark jobs ``work`` starts.  The driver keeps a record of each, so long sessions need few."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_training_takes_few_jobs_per_order(spark):
    trusted = spark.createDataFrame([(" ".join(sentence(random.Random(i), 30)),) for i in range(20)], "text string")
    few, many = (jobs_of(spark, f"train-{order}", lambda order=order: perplexity.train(trusted, order=order)) for order in (2, 6))
    assert (many - few) / 4 <= 8, (few, many)


def test_a_repeated_word_is_one_symbol():
    codes, offsets = perplexity.symbols(pa.array(["The the  the cat 42", None, "cat", " a a", ""]))
    texts = ["".join(map(chr, codes[a:b])) for a, b in zip(offsets, offsets[1:], strict=False)]
    assert texts == ["\1the \3\3cat 00\2", "", "\1cat\2", "\1 a \3\2", ""]


def test_noise_is_implausible(spark):
    rng = random.Random(9)
    good = [(i, " ".join(sentence(rng, 60)), "xx") for i in range(200)]
    trusted = spark.createDataFrame(good[:150], "doc_id long, text string, lang string")
    noise = [(1000, "$$ %% ## " * 50, "xx"), (1001, "abc " * 100, "yy"), (1002, None, "xx"), (1003, "", None)]
    rows = perplexity.classify(spark.createDataFrame(good[150:] + noise, trusted.schema), trusted).collect()
    assert {r.doc_id for r in rows if not r.kept} == {1000, 1001, 1002, 1003}


def test_shuffled_words_are_implausible(spark):
    rng = random.Random(13)
    vocabulary = [a + b for a in ("ка", "по", "ми", "re", "lo") for b in ("та", "ро", "ne", "su", "vi", "da")]
    follows = {word: rng.sample(vocabulary, 2) for word in vocabulary}

    def text():
        words = [rng.choice(vocabulary)]
        while len(words) < 80:
            words.append(rng.choice(follows[words[-1]]))
        return words

    trusted = spark.createDataFrame([(i, " ".join(text()), "xx") for i in range(120)], "doc_id long, text string, lang string")
    good = [text() for _ in range(10)]
    rows = [(i, " ".join(words), "xx") for i, words in enumerate(good)]
    rows += [(100 + i, " ".join(rng.sample(words, len(words))), "xx") for i, words in enumerate(good)]
    found = perplexity.classify(spark.createDataFrame(rows, trusted.schema), trusted).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(10)) and len(found) == 20


def test_packing_loses_no_id(docs, texts):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, parts = packing.Encoder(rank_file), {}
    for row in packing.pack(docs, rank_file, length=64).collect():
        ids, ends = np.frombuffer(row.ids, "<u2"), row.cumulative_lengths
        assert len(ids) == 64 and ends[-1] == row.n_ids and row.position_resets == ends[:-1]
        for start, end, doc, offset in zip(ends, ends[1:], row.doc_ids, row.doc_offsets, strict=False):
            parts.setdefault(doc, []).append((offset, ids[start:end].tolist()))
    whole = {doc: [i for _, piece in sorted(pieces) for i in piece] for doc, pieces in parts.items()}
    assert whole == {i: [*encoder.encoding.encode_ordinary(t), 50256] for i, t in enumerate(texts) if t}


def test_best_fit_takes_the_fullest_sequence():
    packed = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert packed == [[0, 2], [1, 3, 4]]


def test_archives_round_trip(spark, scratch):
    long_page = "<p>é</p>" * 40
    pages = [(1, "http://a.example/x y", long_page), (2, "http://a.example/b", long_page), (3, None, None), (4, "c", "short"), (5, "c", "short"),
             (6, "http://d.example", "WARC/1.0\r\n\r\n" * 20)]
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string"), path, id_col="id", uri_col="url", payload_col="html")
    captures = {r.record_id: r for r in warc.assemble(warc.read_records(spark, path)).collect()}
    assert len(captures) == len(pages)
    for key, _, html in pages:
        row, payload = captures[f"<urn:capture:{key}:response>"], (html or "").encode()
        assert row.response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (row.response.type, row.response.refers_to) == (("revisit", "<urn:capture:1:response>") if key == 2 else ("response", None))
        assert key == 2 or bytes(row.response.payload) == payload
        assert row.request.concurrent_to == row.metadata.concurrent_to == row.record_id


def test_lists_hold_only_while_active(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = spark.createDataFrame([("bad.example", True, day(10), "spam"), ("bad.example", False, day(100), None), ("bad.example", True, day(300), "spam"),
                                     ("a.example/x", True, day(0), "page"), (None, True, day(0), "?"), ("same.example", True, day(5), "s"),
                                     ("same.example", False, day(5), None)], "pattern string, listed boolean, since timestamp, category string")
    asked = [("http://www.bad.example/p", 9, False), ("http://www.bad.example/p", 10, True), ("https://bad.example:80/", 99, True), ("http://bad.example", 100, False),
             ("http://bad.example", 400, True), ("http://notbad.example", 50, False), ("http://a.example/x#top", 50, True), ("http://a.example/y", 50, False),
             ("http://same.example", 50, False), (None, 50, False), ("http://bad.example", None, False)]
    captures = spark.createDataFrame([(i, u, None if d is None else day(d)) for i, (u, d, _) in enumerate(asked)], "id long, url string, at timestamp")
    found = url_filter.match_captures(captures, entries, id_col="id", url_col="url", time_col="at").collect()
    assert {r.id: r.blocked for r in found} == {i: blocked for i, (_, _, blocked) in enumerate(asked)}


def test_lists_match_a_plain_search(spark):
    """Random list histories against a replay of each pattern's entries; the same page is written in several ways."""
    rng = random.Random(21)
    patterns, categories = ["a.example", "b.a.example", "b.a.example/Page?q=1", "B.A.example:80/Page?q=1"], ["spam", "adult", None]
    entries = [(rng.choice(patterns), rng.random() < 0.6, rng.randrange(60), rng.choice(categories)) for _ in range(40)]
    pages = {"http://B.a.Example:8080/Page?q=1#top": "b.a.example/Page?q=1", "https://me:pw@b.A.example/Page?q=1": "b.a.example/Page?q=1",
             "http://b.a.example/page?q=1": "b.a.example", "http://x.a.example": "a.example", "http://other.example/Page?q=1": None}
    covers = {"b.a.example/Page?q=1": ["b.a.example/Page?q=1", "b.a.example", "a.example"], "b.a.example": ["b.a.example", "a.example"],
              "a.example": ["a.example"], None: []}

    def active(pattern, day):
        listed = set()
        # At one time, removals come last.
        for entry, add, since, category in sorted(entries, key=lambda e: (e[2], not e[1])):
            if since <= day and entry.replace("B.A.example:80", "b.a.example") == pattern:
                listed = listed | {category} if add else set() if category is None else listed - {category}
        return listed

    start = dt.datetime(2024, 1, 1)
    asked = [(i, url, day) for i, (url, day) in enumerate((u, d) for u in pages for d in range(0, 70, 3))]
    found = url_filter.match_captures(
        spark.createDataFrame([(i, u, start + dt.timedelta(days=d), "old") for i, u, d in asked], "id long, url string, at timestamp, category string"),
        spark.createDataFrame([(p, a, start + dt.timedelta(days=d), c) for p, a, d, c in entries], "pattern string, listed boolean, since timestamp, category string"),
        id_col="id", url_col="url", time_col="at").collect()
    expected = {i: next((p for p in covers[pages[url]] if active(p, day)), None) for i, url, day in asked}
    assert {r.id: r.pattern for r in found} == expected
    assert all(r.blocked == (r.pattern is not None) and (not r.blocked or r.category in active(r.pattern, asked[r.id][2])) for r in found)
    assert len(set(expected.values())) == 4


@pytest.mark.parametrize("apply", [
    jaccard_join.jaccard_groups, mixing.mix, line_rules.apply_rules, lambda d: sharding.shard_by_bytes(d, 3),
    lambda d: decontaminate.contamination(d, d, item_col="doc_id"), lambda d: perplexity.classify(d, d)])
def test_empty_table(docs, apply):
    assert apply(docs.where("false")).count() == 0
