"""Language-model scores, collocations and manifests against plain versions of their rules.

The texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import collocations
from marketlake.llm.batches import packed, packed_sorted, ranges, unpacked, unpacked_sorted
from marketlake.llm.language_model import learn_weights, score_texts
from marketlake.llm.manifest import FANOUT, LEVELS, build_manifest, folded, leaf_digest, siblings_digest

SCHEMA = "doc_id long, text string, lang string, source string, row string, n int, batch int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def made_up_texts(seed, rows):
    """Texts over few words, so that phrases repeat, with punctuation, odd white space and letters outside ASCII."""
    rng = random.Random(seed)
    words = ["the", "The", "big", "red", "fox", "été", "ÉTÉ", "漢字", "a-b", "x\x00", "x", "nbsp y"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".\n", "\r\n", "! ", "\x0b", ";"]
    return ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60))) for _ in range(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    texts = made_up_texts(1, 200) + [None, "", " \n ", "word " * 20_000, "z" * 300_000, *["same text here again"] * 12]
    rows = [(i if i % 50 else None, t, ["en", "fr", None][i % 3], "abc"[i % 3] if i % 7 else None, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[3]], SCHEMA).cache()


def test_numbers_survive_packing():
    rng = np.random.default_rng(2)
    numbers = np.sort(rng.integers(0, 1 << 64, 1000, dtype=np.uint64))
    assert (unpacked(packed(numbers)) == numbers).all() and (unpacked_sorted(packed_sorted(numbers)) == numbers).all()
    parts = list(ranges(numbers, 7))
    assert [p for p, _, _ in parts] == list(range(7)) and sum(b - a for _, a, b in parts) == 1000
    assert list(ranges(numbers[:0], 7)) == [] and len(unpacked(b"")) == 0


def test_single_token_counts_match_a_plain_count(documents):
    rows = documents.withColumn("learns", F.expr("CASE WHEN doc_id % 5 = 0 THEN null ELSE doc_id % 5 <> 1 END"))
    got = Counter(map(tuple, score_texts(rows, "learns", ["doc_id", "text"]).select(
        "row.doc_id", "row.text", "n_tokens", "n_known", "train_tokens", F.round("base_score", 3)).collect()))
    tokens = [(r.doc_id, r.text, r.learns, [*re.findall(r"[^\x20\x09-\x0D]+", lowered(r.text)), None]) for r in rows.collect()]
    counts = Counter(t for _, _, learns, words in tokens if learns for t in words)
    size = counts.total() + len(counts) + 1
    want = Counter((i, text, len(words), sum(counts[w] > 0 for w in words), counts.total(), round(sum(math.log10((counts[w] + 1) / size) for w in words), 3))
                   for i, text, _, words in tokens)
    assert [k[:5] for k in sorted(got.elements(), key=repr)] == [k[:5] for k in sorted(want.elements(), key=repr)]
    assert sum(k[5] * n for k, n in got.items()) == pytest.approx(sum(k[5] * n for k, n in want.items()), abs=1)


def test_order_of_words_improves_scores_of_unseen_texts(spark):
    rng = random.Random(4)
    follows = {w: [f"w{(w * 7 + k) % 200}" for k in range(3)] for w in range(200)}

    def walk():
        word, out = rng.randrange(200), []
        for _ in range(80):
            out.append(f"w{word}")
            word = int(rng.choice(follows[word])[1:])
        return " ".join(out)

    rows = spark.createDataFrame([(i, walk(), i % 7 != 2) for i in range(700)], "doc_id long, text string, learns boolean")
    scores = score_texts(rows, "learns", ["learns"]).where("not row.learns").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert scores[0] / scores[2] == pytest.approx(-math.log10(3), abs=0.12)  # three words may follow each
    assert scores[1] / scores[2] < -2


def test_mixture_weights_maximise_the_held_out_likelihood(spark):
    counts = [(8, 10, 50, 30), (0, 10, 20, 10), (1, 10, 1, 5), (0, 0, 3, 7), (0, 10, 0, 2)]
    weights = learn_weights(spark.createDataFrame(counts, "pair long, before long, own long, n long"), 1000, 99)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0][0] < 1e-6

    def likelihood(w):
        return sum(n * math.log(w[0] * p / b + w[1] * o / 1000 + w[2] / 100) for p, b, o, n in counts if b == 10)

    best = likelihood(weights[4])
    for _ in range(300):
        assert likelihood(np.random.default_rng().dirichlet((1, 1, 1))) <= best + 1e-3


def test_scores_without_training_rows(spark):
    rows = spark.createDataFrame([(1, "one two", False), (2, None, None)], "doc_id long, text string, learns boolean")
    got = {r.row.doc_id: r for r in score_texts(rows, "learns", ["doc_id"]).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[2].n_tokens, got[2].train_tokens) == (3, 0, 1, 0)
    assert score_texts(rows.limit(0), "learns", ["doc_id"]).count() == 0


@pytest.mark.parametrize("bits", [1, 9, 21, 22, 32])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    left, right = rng.integers(0, 1 << bits, 3000, dtype=np.uint64), rng.integers(0, 1 << (2 * bits), 3000, dtype=np.uint64)
    numbers = np.r_[left, left[:500]], np.r_[right, right[:500]]
    entries = collocations.merged(*collocations._aligned(*collocations.permuted(*numbers, bits), bits), np.ones(3500, dtype=np.uint64))
    stored = collocations.from_filter(**collocations.to_filter(*entries))
    back = collocations.restored(*collocations._unaligned(*stored[:2], bits), bits)
    assert Counter(dict(zip(zip(*map(np.ndarray.tolist, back)), stored[2].tolist()))) == Counter(zip(*map(np.ndarray.tolist, numbers)))


def plain_phrases(rows, least, most):
    found, sizes, out = {}, Counter(), []
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, counts in found.items():
        often, scored = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}, []
        for phrase, a in often.items():
            if len(phrase) == 2 and any(100 * b >= 50 * a for longer, b in often.items() if len(longer) == 3 and phrase in (longer[:2], longer[1:])):
                continue
            score, k = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i, text.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, most", [(10, 2000), (3, 25)])
def test_phrases_match_a_plain_count(documents, least, most):
    want = plain_phrases([(r.lang, r.text) for r in documents.collect()], least, most)
    assert len(want) > 60 and sorted(map(tuple, collocations.mine_phrases(documents, least=least, most=most).collect())) == want


def test_phrases_of_tables_without_any(documents):
    assert collocations.mine_phrases(documents.limit(0)).count() == 0
    assert collocations.mine_phrases(documents.where("text is null or text = ''")).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and per leaf the siblings on each level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = at - at % FANOUT
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + FANOUT])))
        nodes = [sha(*nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        places = [at // FANOUT for at in places]
    return nodes[0], paths


def test_manifest_matches_a_plain_tree(documents, spark):
    groups = {}
    for r in documents.collect():
        values = [None if v is None else str(v) for v in (r.doc_id, r.source, r.text)]
        leaf = sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])
        groups.setdefault(r.source, []).append(((r.doc_id is not None, r.doc_id or 0), leaf))
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    want = Counter()
    for g, above in zip(order, upper):
        for ((_, key), leaf), path in zip(sorted(groups[g]), trees[g][1]):
            want[key or None, leaf, trees[g][0], root, sha(*[x for step in path + above for x in step])] += 1
    columns = [F.col("doc_id"), F.col("source"), F.col("text")]
    manifest = build_manifest(documents, leaf_digest(*columns), "doc_id", "source", [F.col("doc_id"), F.col("row")])
    got = manifest.select("row.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")), folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert Counter(tuple(r)[:5] for r in got) == want and all(r.again == r.root for r in got)


def test_a_tall_tree_needs_several_climbs(spark):
    n = FANOUT ** LEVELS + 5
    rows = spark.range(n).selectExpr("id", "'s' source")
    got = build_manifest(rows, leaf_digest(F.col("id")), "id", "source", [F.col("id")])
    got = got.withColumn("again", folded(F.col("leaf"), F.col("path"))).agg(F.count("*"), F.min("again"), F.max("again"), F.max("root"), F.max(F.size("path"))).first()
    assert tuple(got) == (n, *[plain_tree([sha(f"{len(str(i))}:{i}") for i in range(n)])[0]] * 3, LEVELS + 1)
    assert build_manifest(rows.limit(0), leaf_digest(F.col("id")), "id", "source", [F.col("id")]).count() == 0


def test_filters_carry_further_bits_only_where_there_are_some():
    high = np.array([7 << 60, 3, 3, 1 << 50], dtype=np.uint64)
    for further in (np.zeros(4, dtype=np.uint64), np.array([1, 0, 2, 0], dtype=np.uint64)):
        want = collocations.merged(high, further, np.ones(4, dtype=np.uint64))
        got = collocations.merged(high, further)
        assert [a.tolist() for a in got] == [a.tolist() for a in want]
        filled = collocations.to_filter(*got)
        assert bool(filled["further"]) == bool(further.any())
        assert [a.tolist() for a in collocations.from_filter(**filled)] == [a.tolist() for a in want]
