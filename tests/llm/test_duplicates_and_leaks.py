"""Near-duplicates and benchmark leaks against brute force, the packing round trip, and odd inputs."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import bins, decontaminate, jobs, packing, simhash


def random_texts(count, words=40, seed=5):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(words)) for _ in range(count)]


def test_fingerprint_bits_follow_sparks_own_hash(spark):
    text = "One two  THREE\tfour five"
    hashes = spark.range(1).select(*(F.xxhash64(F.lit(s)) for s in ("one two three", "two three four", "three four five"))).first()
    want = sum(1 << b for b in range(64) if sum((h >> b) & 1 for h in hashes) >= 2)
    assert simhash.fingerprint(text, 3) == want
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base[:150] ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    chain = [np.uint64((1 << (3 * i)) - 1) for i in range(20)]
    bits = np.unique(np.concatenate([base, near, np.array(chain, np.uint64)]))
    links = simhash.fingerprint_links(spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long"), 3, shard_rows=20)
    parent = {int(b): int(b) for b in bits}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = []
    for pairs in ([(int(np.int64(r.src).view(np.uint64)), int(np.int64(r.dst).view(np.uint64))) for r in links.collect()], [(int(a), int(b)) for i, a in enumerate(bits) for b in bits[i + 1 :] if (int(a) ^ int(b)).bit_count() <= 3]):
        parent = {int(b): int(b) for b in bits}
        for a, b in pairs:
            assert (a ^ b).bit_count() <= 64
            parent[max(root(a), root(b))] = min(root(a), root(b))
        groups.append({x: root(x) for x in parent})
    assert groups[0] == groups[1]


def test_one_row_stays_of_each_group(spark):
    a, b = random_texts(2)
    rows = [(7, a, "x"), (3, a, "y"), (3, a, "y"), (9, b, "z"), (None, b, "n"), (4, None, "e"), (5, "", "e"), (None, "other words", "m"), (None, "other words", "m")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(documents, 3, 3).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 9), (3, 3), (3, 3), (4, 4), (5, 4), (7, 3), (9, 9)]
    kept = simhash.keep_one_of_each(documents, 3, 3)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 9]
    assert simhash.near_duplicates(documents.limit(0), 3, 3).count() == 0


@pytest.mark.parametrize("block", [10**6, 200])
def test_leaks_equal_brute_force(spark, block):
    texts = random_texts(30, 60)
    items = [(1, " ".join(texts[0].split()[5:25])), (1, " ".join(texts[0].split()[5:25])), (2, "Aaa, b! " + texts[1][:40]), (10, "short ITEM"), (11, None), (12, "..."), (None, "aa bb")]
    texts += [None, "", "a short-item, then", "short item short item", texts[0]]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.find_leaks(documents, benchmark, block_characters=block).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    for i, text in enumerate(texts):
        doc, hit, ids = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for k in range(max(1, len(w) - 9)) if w else ():
                window = w[k : k + 10]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= set() if item is None else {str(item)}
        assert found[i] == (len(doc), len(hit), sorted(ids))
    kept = decontaminate.drop_leaked(documents, benchmark, block_characters=block)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in found.items() if not hit}


def test_best_fit_and_its_bound():
    rng = np.random.default_rng(2)
    for capacity in (10, 64, 1024):
        sizes = rng.integers(1, capacity + 1, 400)
        into, offsets, count = bins.best_fit_decreasing(sizes, capacity)
        order = np.lexsort((offsets, into))
        filled = np.bincount(into, sizes, count)
        assert filled.max() <= capacity and len(filled) == count
        ends = np.cumsum(sizes[order]) - np.repeat(np.cumsum(filled) - filled, np.bincount(into))
        assert (ends - sizes[order] == offsets[order]).all()
        assert -(-sizes.sum() // capacity) <= bins.lower_bound(sizes, capacity) <= count
    assert bins.lower_bound(np.array([6, 6, 6]), 10) == 3
    assert bins.lower_bound(np.array([4, 4, 4, 4, 4]), 10) == 3


def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    texts = [*random_texts(60, 300), None, "", "a <|endoftext|> mark", "naïve 你好 \n\n don't", "word " * 5000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "no id")]
    pieces = packing.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), jobs.vocabulary_file(jobs.PACKING_VOCABULARY), max_tokens=256)
    packed = packing.pack(pieces, 256, pieces_per_task=40).toPandas()
    for _, sequence in packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert sequence.length.sum() <= 256
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in range(1, len(texts)):
        mine = packed[packed.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (mine.length.iloc[1:] == 256).all()
    assert packed.sequence_id.nunique() <= bins.lower_bound(packed.length.to_numpy(), 256) + 3
    assert packing.pack(pieces.limit(0), 256).count() == 0


def test_benchmark_text_without_an_id_still_counts(spark):
    documents = spark.createDataFrame([(1, "before one two three four after"), (2, "nothing of it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two three four")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {1: (4, []), 2: (0, [])}
    assert [r.doc_id for r in decontaminate.drop_leaked(documents, benchmark).collect()] == [2]
