"""Token alignment, manifests and fingerprints against plain Python over small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundlake.llm import manifest, simhash, token_alignment

ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two", "One  two\tthree\n", "é ñ ß 漢字 😀", "$$$ ### 's don't", "a b c " * 900, "<s> <|endoftext|>",
             "a piece marker ▁", "nul \x00 byte", "x" * 5000, " " * 3000 + "x" + "\n" * 2500]
DOCS = "doc_id long, text string, source string, row string, id string, component_id string, pair string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        plain = ["".join(rng.choice("abcdefghijKLM") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 300))]
        texts.append(" ".join(plain))
        for edits in (0, 1, 2, 5):
            copy = list(plain)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    return [(i, text, None if i % 5 == 0 else f"s{i % 3}", "clash", "clash", "clash", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_spans(text, byte_file, piece_file):
    """Ids with their byte ranges, from the tokenizers' own encoding of the whole text."""
    vocabularies = token_alignment.Vocabularies(byte_file, piece_file)
    plain = Tokenizer.from_file(byte_file)
    plain.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=piece_file)

    def spans(ids, table):
        ends = np.cumsum([len(table[k]) for k in ids]).tolist()
        return list(zip(ids, [0, *ends], ends, strict=False)), b"".join(table[k] for k in ids)

    out = []
    for one in text:
        (a, joined_a), (b, joined_b) = (spans(plain.encode(" " + (one or ""), add_special_tokens=False).ids, vocabularies.a_bytes),
                                        spans(pieces.encode(one or ""), vocabularies.b_bytes))
        out.append((a, b) if one and joined_a == joined_b == (" " + one).encode() else ([], []))
    return out


@pytest.mark.parametrize("hot_pairs", [1_000_000, 20])
def test_alignment_matches_overlapping_ranges(docs, rows, vocabularies, hot_pairs):
    encoded = token_spans([row[1] for row in rows], *vocabularies)
    links, groups = [], []
    for a, b in encoded:
        low, found = 0, []
        for k, start, end in a:
            while low < len(b) and b[low][2] <= start:
                low += 1
            at = low
            while at < len(b) and b[at][1] < end:
                found.append((k, b[at][0]))
                at += 1
        links.append(found)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        side = [[[] for _ in cuts] for _ in "ab"]
        for tokens, parts in zip((a, b), side, strict=True):
            at = 0
            for k, _, end in tokens:
                while end > cuts[at]:
                    at += 1
                parts[at].append(str(k))
        groups.append(";".join(f"{','.join(x)}|{','.join(y)}" for x, y in zip(*side, strict=True)))
    counts = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {i: (len(a), len(b), groups[i].count(";") + bool(a), len(links[i]), sum(counts[p] == most[p[1]] for p in links[i]),
                sum(counts[p] for p in links[i]), sha256(groups[i].encode()).hexdigest() if a else "")
            for i, (a, b) in enumerate(encoded)}
    found = token_alignment.score_links(docs, *vocabularies, hot_pairs=hot_pairs).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == want
    written = {row.doc_id: row.groups for row in token_alignment.align_tokens(docs, *vocabularies).collect()}
    assert written == dict(enumerate(groups))


def test_shared_cuts_follow_any_ends():
    rng = np.random.default_rng(1)
    for share in (0.02, 0.5, 0.95):
        both = rng.random((2, 4000)) < share
        both[:, [999, 3999]] = True
        a, b = (np.flatnonzero(side) for side in both)
        last = np.searchsorted(a, [999, 3999])
        cut = token_alignment.shared_cuts(a, b, np.array([0, last[0] + 1]), last)
        assert a[cut].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(nodes):
    """Root of a list of nodes, and for each the siblings on its way, by hashing runs of 16 step by step."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = at // 16 * 16
            proofs[leaf] += nodes[run:at] + nodes[at + 1:run + 16]
        nodes, own = [hashed(nodes[k:k + 16]) for k in range(0, len(nodes), 16)], [at // 16 for at in own]
    return nodes[0], proofs


def leaf(*fields):
    return hashed("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def check_manifest(spark, rows, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string").repartition(3)
    changed = F.when(F.col("doc_id") % 7 == 0, F.upper("text")).otherwise(F.col("text"))
    built = manifest.build(docs, ["doc_id", "source", "text"], id_col="doc_id", group_col="source",
                           claimed=manifest.row_digest([F.col("doc_id"), F.col("source"), changed]))
    found = manifest.prove(built, built.leaves, with_siblings=True).collect()
    groups = {}
    for doc_id, source, text, _ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), text))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: root_and_proofs([row[2] for row in sorted(groups[source])]) for source in order}
    root, above = root_and_proofs([trees[source][0] for source in order])
    want = Counter()
    for source, higher in zip(order, above, strict=True):
        for (known, doc_id, digest, text), siblings in zip(sorted(groups[source]), trees[source][1], strict=True):
            same = not known or doc_id % 7 or text is None or text == text.upper()
            want[doc_id if known else None, digest, trees[source][0], root, hashed(siblings + higher), bool(same)] += 1
    assert Counter((r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root == r.root) for r in found) == want
    assert all(hashed(r.siblings) == r.proof_sha256 for r in found)


def test_manifest_matches_plain_hashing(spark, monkeypatch):
    rows = [(None if i % 90 == 0 else i, None if i % 11 == 0 else f"s{min(i % 40, 3)}" if i % 41 else f"é{i}", None if i % 13 == 0 else f"text {i}", "x")
            for i in range(700)]
    check_manifest(spark, rows + rows[5:9] + rows[:1], monkeypatch, 100)


def test_manifest_of_one_row_and_of_none(spark, monkeypatch):
    check_manifest(spark, [(1, None, "only", "x")], monkeypatch, 100)
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    built = manifest.build(empty, ["doc_id", "text"], id_col="doc_id", group_col="source", claimed=F.lit(""))
    assert manifest.prove(built, built.leaves).count() == 0


def test_proofs_of_some_leaves_equal_those_of_all(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    built = manifest.build(docs, ["doc_id"], id_col="doc_id", group_col="source", claimed=manifest.row_digest([F.col("doc_id")]))
    every = {row.id: row for row in manifest.prove(built, built.leaves).collect()}
    some = manifest.prove(built, built.leaves.where("id % 50 = 3")).collect()
    assert len(some) == 6 and all(row == every[row.id] and row.folded_root == row.root for row in some)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance):
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= distance and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_groups_match_all_pairs(docs, rows):
    prints = [fingerprint(row[1]) for row in rows]
    group = smallest_reachable(prints, 4)
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.simhash_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(rows))}


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_vantage_trees_lose_no_close_entries(spark, distance):
    rng = random.Random(distance)
    values = []
    for size in [1] * 500 + [30] * 10 + [400]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            value = centre
            for _ in range(rng.randint(0, distance + 2) if size > 1 else 0):
                value ^= 1 << rng.randrange(64)
            values.append(value)
    values = list(dict.fromkeys(values))
    entries = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    # Small shards and blocks, so that entries cross many borders.
    links = simhash.close_entries(entries, distance, shard=8, block=64).collect()
    place = {v: i for i, v in enumerate(values)}
    group = list(range(len(values)))
    for row in links:
        a, b = (group[place[v % (1 << 64)]] for v in (row.a, row.b))
        group = [min(a, b) if g == max(a, b) else g for g in group]
    assert group == smallest_reachable(values, distance)


def test_empty_tables(spark, vocabularies):
    empty = spark.createDataFrame([], DOCS)
    assert token_alignment.score_links(empty, *vocabularies).count() == 0
    assert simhash.simhash_groups(empty).count() == 0
    null = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (None, "other")], "doc_id long, text string")
    assert sorted(row.component_id or 0 for row in simhash.simhash_groups(null).collect()) == [0, 3, 3, 3]
