"""Manifest witnesses, tokenizer alignment and Katz scores against plain versions, with odd rows.

All texts are made up for these tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from dimforge.llm import alignment, jobs, katz, manifest
from dimforge.sources.tables import work_dir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes`` and each one's siblings, level by level, by hashing every run of eight."""
    members, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for place, group in enumerate(members[start : start + 8]):
                for i in group:
                    siblings[i].append(("".join(run[:place]), "".join(run[place + 1 :])))
        members = [sum(members[s : s + 8], []) for s in range(0, len(nodes), 8)]
        nodes = [sha("".join(nodes[s : s + 8])) for s in range(0, len(nodes), 8)]
    return nodes[0], siblings


def test_witnesses_equal_a_tree_hashed_level_by_level(spark):
    sizes = {None: 1, "a": 8, "b": 9, "c": 130, "d": 64, "é": 2}
    rows = [(lang, i, sha(f"{lang} {i}"), "x") for lang, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    leaves = spark.createDataFrame(rows, "lang string, id long, digest string, block string")
    found = manifest.witnesses(leaves, "lang", ["id"], block_levels=1).collect()
    assert len(found) == len(rows)
    trees = {lang: plain_tree([sha(f"{lang} {i}") for i in range(n)]) for lang, n in sizes.items()}
    root, upper = plain_tree([trees[lang][0] for lang in sizes])
    for row in found:
        subroot, lower = trees[row.lang]
        assert (row.subroot, row.root, row.block) == (subroot, root, "x")
        assert [(w.before, w.after) for w in row.witness] == lower[row.id] + upper[[*sizes].index(row.lang)]


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    leaves = spark.range(20).select(F.lit("t").alias("tree_name"), "id", F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    found = manifest.witnesses(leaves, "tree_name", ["id"])
    right = manifest.fold(F.col("digest"), F.col("witness")) == F.col("root")
    wrong = manifest.fold(F.sha2("digest", 256), F.col("witness")) == F.col("root")
    assert [tuple(r) for r in found.select(right, wrong).distinct().collect()] == [(True, False)]


def test_row_digest_tells_nulls_and_borders_of_values_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("-", "é")], "x string, y string")
    found = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [sha("-2:ab"), sha("0:2:ab"), sha("1:a1:b"), sha("1:-2:é")]


def test_repeated_rows_and_an_empty_table_have_witnesses(spark):
    twice = spark.createDataFrame([(1, "d"), (1, "d"), (None, "d")], "id long, digest string").withColumn("lang", F.lit(None).cast("string"))
    assert manifest.witnesses(twice, "lang", ["id"]).select("root").distinct().count() == 1
    assert manifest.witnesses(twice.limit(0), "lang", ["id"]).count() == 0


ODD_TEXTS = [
    None, "", " ", "  two  spaces  ", "tab\tand\nlines \n ", "<|endoftext|> <s> ▁ _", "x" * 3000, "naïve café — 日本語のテキスト 🙂", "\x00\x1f a\x85b",
    "the cat sat on the mat, the cat didn't", "the cat sat on the mat, the cat didn't", "1234567890 3.14", "a b  c",
]


def vocabulary(name):
    return jobs.vocabulary_file(name)


def test_alignment_equals_a_sweep_over_both_token_lists(spark):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{jobs.PIECE_MODEL}")
    a, b = alignment.byte_pairs(vocabulary(jobs.PACKING_VOCABULARY)), alignment.sentence_pieces(vocabulary(jobs.PIECE_MODEL))
    wanted, documents = {}, Counter()
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if text and any(b"".join(side.pieces[i] for i in found) != f" {text}".encode() for side, found in zip((a, b), ids)):
            ids = [[], []]
        spans = []
        for side, found in zip((a, b), ids):
            ends = [sum(len(side.pieces[i]) for i in found[: n + 1]) for n in range(len(found))]
            spans.append([(end - len(side.pieces[i]), end, i) for i, end in zip(found, ends)])
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        common = sorted({s[1] for s in spans[0]} & {s[1] for s in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *common], common)]
        wanted[doc_id] = [len(ids[0]), len(ids[1]), len(groups), links, sha(";".join(groups)) if groups else ""]
        documents.update(set(links))
    most = {}
    for (one, _), n in documents.items():
        most[one] = max(most.get(one, 0), n)
    table = spark.createDataFrame([*enumerate(ODD_TEXTS)], "doc_id long, text string").withColumn("batch", F.lit("extra"))
    ranks, model = vocabulary(jobs.PACKING_VOCABULARY), vocabulary(jobs.PIECE_MODEL)
    found = alignment.align(table, ranks, model, work_dir(spark, "alignment")).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        n_a, n_b, n_groups, links, described = wanted[row.doc_id]
        counts = (len(links), sum(documents[link] == most[link[0]] for link in links), sum(documents[link] for link in links))
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups_sha256) == (n_a, n_b, n_groups, *counts, described)
    assert alignment.align(table.limit(0), ranks, model, work_dir(spark, "alignment")).count() == 0


def plain_katz(texts, learn):
    """Probabilities of a word after another, from counts in dictionaries."""
    words = [[*(t or "").encode().lower().split(), "end"] for t in texts]
    single, pairs, before = Counter(), Counter(), Counter()
    for w, used in zip(words, learn):
        if used:
            single.update(w)
            pairs.update(zip(["start", *w], w))
            before.update(["start", *w[:-1]])
    n = single.total()
    kept = katz.discounts([sum(c == r for c in pairs.values()) for r in range(1, katz.RELIABLE + 2)])
    new = (sum(c == 1 for c in single.values()) + 1) / (n + 2)

    def alone(word):
        return (1 - new) * single[word] / n if single[word] else new

    def after(first, word):
        if pairs[first, word]:
            return kept[min(pairs[first, word], katz.RELIABLE) - 1] * pairs[first, word] / before[first]
        if not before[first]:
            return alone(word)
        followed = [w for v, w in pairs if v == first]
        return (1 - sum(after(first, w) for w in followed)) / (1 - sum(map(alone, followed))) * alone(word)

    return words, single, after


@pytest.mark.parametrize("bytes_a_part", [200, 10**6])
def test_katz_scores_equal_plain_counts_and_sum_to_one(spark, bytes_a_part):
    draw = random.Random(11)
    texts = [" ".join(draw.choice(["The", "the", "a", *"bcdefghijklmnop"][: draw.randint(3, 18)]) for _ in range(draw.randint(0, 40))) for _ in range(80)]
    texts += [None, "", " \t\n", "word " * 2000, "unheard of", texts[0], texts[0]]
    learn = [i % 4 > 0 for i in range(len(texts))]
    words, single, after = plain_katz(texts, learn)
    for first in ("start", b"the", b"b"):
        assert math.isclose(sum(after(first, w) for w in [*single, "never seen"]), 1)
    table = spark.createDataFrame([(i, t, used, "x") for i, (t, used) in enumerate(zip(texts, learn))], "doc_id long, text string, used boolean, row string")
    found = katz.score_documents(table, F.col("used"), work_dir(spark, "katz"), bytes_a_part).collect()
    assert len(found) == len(texts)
    for row in found:
        held = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(held), sum(single[w] > 0 for w in held), single.total())
        assert math.isclose(row.score, sum(math.log10(after(v, w)) for v, w in zip(["start", *held], held)), rel_tol=1e-9)
        assert math.isclose(row.base_score, sum(math.log10((single[w] + 0.1) / (single.total() + 0.1 * (len(single) + 1))) for w in held), rel_tol=1e-9)


def test_katz_keeps_one_row_for_each_text_and_context_in_any_number_of_parts(spark):
    texts = [" ".join(f"w{i * j % 97}" for j in range(60)) for i in range(1, 41)]
    table, folder = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), work_dir(spark, "katz")
    katz.score_documents(table, F.lit(True), folder, bytes_a_part=100)
    written = {r.kind: r["count"] for r in spark.read.parquet(folder).groupBy("kind").count().collect()}
    assert written[katz._DOCUMENT] == len(texts)
    # words that something follows, and the start
    assert written[katz._CONTEXT] == len({w for t in texts for w in t.split()}) + 1


def test_katz_scores_without_rows_or_training(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    found = katz.score_documents(table, F.lit(None).cast("boolean"), work_dir(spark, "katz")).collect()
    assert sorted(r.n_tokens for r in found) == [1, 3, 3] and {r.n_known for r in found} == {0}
    assert katz.score_documents(table.limit(0), F.lit(True), work_dir(spark, "katz")).count() == 0


def test_registered_columns(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    n = spark.read.parquet(f"{tables}/documents.parquet").count()
    types = {
        jobs.score_likelihood: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        jobs.verify_manifest: "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        jobs.align_tokenizers: "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
    }
    for job, columns in types.items():
        found = job(spark, tables)
        assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == columns
        assert found.count() == n
