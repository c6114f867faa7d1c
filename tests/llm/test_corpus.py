"""Corpus operators on small tables: exact results, brute-force comparisons and odd rows.

The texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.llm import packing, queries
from marketlake.llm.exact_copies import EXACT_COPIES_SQL, drop_exact_copies, mark_exact_copies
from marketlake.llm.importance import resample
from marketlake.llm.main_text import extract
from marketlake.llm.near_copies import drop_near_copies, mark_near_copies, similarity
from marketlake.llm.repeated_lines import remove_repeated_lines
from marketlake.llm.sketches import containment, fingerprint, likeness, merged
from marketlake.llm.source_mix import mix_sources, mixed_documents, source_targets
from marketlake.llm.toxicity import TermMatcher, ToxicityModel, count_matches
from marketlake.llm.web_archive import read_records, write_archive
from marketlake.llm.words import word_numbers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int, row int"


def table(spark, rows):
    """Documents from (doc_id, text, source), with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, s, len(t or ""), "x", 1, 2) for i, t, s in rows], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghijklmnop") + rng.choice("aeiou") * rng.randint(1, 3) + rng.choice("rstlnmk") for _ in range(n))


ODD = [(1, None, "a"), (2, "", None), (3, " \n\n ", "a"), (4, "same text here", "b"), (4, "same text here", "b"), (None, "same text here", None),
       (5, "x" * 70_000, "a"), (6, "x" * 70_000, "a"), (7, "x" * 69_999 + "y", "a"), (8, "one line\ntwo line\nthree line\nfour line", "b"),
       (9, "zero\none line\ntwo line\nthree line", "b"), (10, "퟿ é 漢字 😀 'LL", "c")]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


def test_exact_copies_of_odd_rows(odd):
    got = mark_exact_copies(odd).select("row.doc_id", "row.text", "keep_id", "group_size", "kept").collect()
    groups = defaultdict(list)
    for i, text, _ in ODD:
        groups[text or ""].append(i)
    assert len(got) == len(ODD)
    for r in got:
        same = groups[r.text or ""]
        assert (r.keep_id, r.group_size) == (max(i for i in same if i is not None), len(same))
    assert Counter(r.text or "" for r in got if r.kept) == Counter(set(groups))
    left = drop_exact_copies(odd)
    assert left.columns == odd.columns and left.count() == len(groups)


def test_exact_copies_match_sql(spark, sf0001):
    documents = duckdb.sql(f"SELECT * FROM '{sf0001}/documents.parquet'")
    assert documents is not None
    want = sorted(duckdb.sql(EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, queries.exact_copies(spark, sf0001).collect())) == want


def test_operators_on_an_empty_table(spark):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mark_exact_copies(empty).count() == 0
    assert mark_near_copies(empty).count() == 0
    assert mix_sources(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert remove_repeated_lines(empty).count() == 0
    assert resample(empty, labels).count() == 0
    assert ToxicityModel.fit(empty, labels).score(empty).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archive(pages)).count() == 0


def test_similarity_is_the_share_of_shingles_left_whole():
    a = prose(1, 200).split()
    b = a[:100] + ["changed"] + a[101:]
    assert similarity(word_numbers(" ".join(a)), word_numbers(" ".join(b))) == pytest.approx(191 / 201)
    assert similarity(word_numbers(" ".join(a)), word_numbers(" ".join(a[100:] + a[:100]))) == 0.0  # order counts
    assert similarity(word_numbers(prose(2, 50)), word_numbers(prose(3, 50))) == 0.0


def test_near_copies_against_all_pairs(spark):
    rng, rows = random.Random(5), []
    for family in range(12):
        base = prose(100 + family, 150).split()
        for _ in range(6):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 12])):
                words[rng.randrange(len(words))] = "w%d" % rng.randrange(10**6)
            rows.append((len(rows), " ".join(words), "a"))
    numbers = {i: word_numbers(t) for i, t, _ in rows}
    got = {r.key: r.class_id for r in mark_near_copies(table(spark, rows)).collect()}
    parent = {i: i for i in numbers}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in numbers:
        for j in range(i):
            if similarity(numbers[i], numbers[j]) > 0:
                parent[top(i)] = top(j)
    for i in numbers:
        for j in numbers:
            assert (got[i] == got[j]) == (top(i) == top(j))


def test_a_large_family_of_edited_copies_stays_together(spark):
    rng, base = random.Random(1), prose(7, 200).split()
    texts, whole = [], []
    for _ in range(1500):
        places = {rng.randrange(200) for _ in range(rng.randint(1, 9))}
        texts.append(" ".join("e%d" % rng.randrange(10**9) if i in places else w for i, w in enumerate(base)))
        whole.append(sum(1 << i for i in range(196) if places.isdisjoint(range(i, i + 5))))  # shingles without an edit
    found, waiting = set(), [max(range(1500), key=lambda i: whole[i].bit_count())]
    while waiting:  # all that links of 0.8 or more connect to the least edited copy
        found.add(a := waiting.pop())
        near = [b for b in range(1500) if b not in found and 1.8 * (whole[a] & whole[b]).bit_count() >= 0.8 * 392]
        found.update(near)
        waiting += near
    got = {r.key: r.class_id for r in mark_near_copies(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    together = Counter(got[i] for i in found).most_common(1)[0][1]
    assert len(found) > 500 and together >= 0.95 * len(found)


def test_near_copies_of_odd_rows(odd):
    got = mark_near_copies(odd).collect()
    assert len(got) == len(ODD)
    assert sum(r.kept for r in got) == len({t or "" for _, t, _ in ODD})
    assert drop_near_copies(odd).columns == odd.columns


def test_targets_fill_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 990)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (1, 2, 3), 3).collect()}
    # a is capped at 30; b and null share the other 1970 at 2 to 3
    assert got == {"a": pytest.approx(30), "b": pytest.approx(788), None: pytest.approx(1182)}


def test_mix_meets_every_budget(spark, odd):
    rows = [(i, prose(i, i % 37), "abc"[i % 3] if i % 5 else None) for i in range(300)]
    for documents in (table(spark, rows), odd.where("doc_id <> 4 or doc_id is null")):
        got = mix_sources(documents).select("row.source", "row.text", "size", "target", "taken").collect()
        taken, target = Counter(), {}
        for r in got:
            assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
            taken[r.source] += r.taken
            target[r.source] = r.target
        assert all(abs(taken[s] - target[s]) <= 1 for s in target)
        assert mixed_documents(documents).columns == documents.columns


def test_packing_is_gapless_and_tokens_match_the_tokenizer(spark, odd):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(odd, with_ids=True).collect()
    texts = {i: t or "" for i, t, _ in ODD}
    for key, text in texts.items():
        pieces = sorted((r for r in got if r.doc_id == key), key=lambda r: r.piece)
        ids = [x for r in pieces for x in r.ids]
        want = plain.encode(text, add_special_tokens=False).ids + [0]
        assert ids == want * (2 if key == 4 else 1)
        assert all(r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in r.ids)) for r in pieces)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    alone = sum(r.length > packing.CAPACITY // 2 for r in got)  # no two of these share a sequence
    assert len(sequences) == max(alone, math.ceil(sum(r.length for r in got) / packing.CAPACITY))


def test_bins_hold_every_piece():
    import numpy as np

    rng = np.random.default_rng(3)
    counts = np.bincount(rng.integers(1, 101, 500), minlength=101)
    bins = packing.fill_bins(counts, 100)
    used = Counter()
    for lengths, times in bins:
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] += times
    assert all(used[n] == counts[n] for n in range(101))
    pieces, first_fit = sorted((n for n in range(101) for _ in range(counts[n])), reverse=True), []
    for n in pieces:
        at = next((i for i, room in enumerate(first_fit) if room >= n), None)
        if at is None:
            first_fit.append(100 - n)
        else:
            first_fit[at] -= n
    assert sum(t for _, t in bins) <= len(first_fit)
    exact = packing.fill_bins(np.bincount([60, 50, 30, 20, 20, 20], minlength=101), 100)  # largest first needs three
    assert sum(t for _, t in exact) == 2
    first = packing.fill_bins(np.bincount([60, 50, 30, 20, 20, 20], minlength=101), 100, steps=1)  # completed whatever the limit
    assert sum(t for _, t in first) == 2


def test_many_small_pieces_do_not_widen_the_search():
    import numpy as np

    counts = np.zeros(2049, dtype=int)
    counts[1:400], counts[1500:] = 90, 7
    bins = packing.fill_bins(counts, 2048)
    assert sum(t for _, t in bins) == math.ceil((counts * np.arange(2049)).sum() / 2048)


def test_term_matcher_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms, rng = ["stupid", "moronic", "fool", "trashy"], random.Random(1)
    matcher = TermMatcher([*terms, "blorg*"])
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word) + 1)
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "o", "s"])
        word = "".join(word)
        close = [d for t in terms if (d := distance(word, t)) <= (len(t) >= 6)]
        assert matcher.edits(word) == min(close, default=None), word
    assert matcher.edits("blorging") == 0 and matcher.edits("blorx") is None


def test_quotation_differs_from_abuse():
    matcher = TermMatcher(["stupid"])
    assert count_matches("You are STUPID and stupib", matcher) == [1, 0, 1, 0]
    assert count_matches('He was angry: "you are stupid", and left', matcher) == [0, 1, 0, 0]


def test_toxicity_on_held_out_documents(spark, sf001):
    got = {r.doc_id: r for r in queries.toxicity_scores(spark, sf001).collect()}
    labels = duckdb.sql(f"SELECT doc_id, toxic FROM '{sf001}/labels.parquet'").fetchall()
    held = [(got[i].predicted, toxic) for i, toxic in labels if got[i].held_out]
    assert sum(p == t for p, t in held) / len(held) > 0.93
    assert not any(p and not t for p, t in held)


def test_resampling_prefers_target_like_texts(spark, sf001):
    drawn = {r.doc_id for r in queries.quality_sample(spark, sf001).collect()}
    labels = duckdb.sql(f"SELECT doc_id, quality FROM '{sf001}/labels.parquet'").fetchall()
    share = {q: sum(i in drawn for i, x in labels if x == q) / sum(x == q for _, x in labels) for q in (0, 1)}
    assert len(drawn) == 800 and share[1] > 0.95 and share[0] < 0.15


def test_archive_round_trip(spark):
    big, rows = "<p>é" + "x" * 200, [(3, "http://a/\r\nX: y", None), (1, None, ""), (5, "u", "<p>é" + "x" * 200), (2, "u", "<p>é" + "x" * 200), (9, "v", "short"), (8, "w", "short\r\n\r\n")]
    index = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {int(r.record_id): r for r in read_records(index).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[page].payload == (None if page == 5 else payload)
    assert (got[5].record_type, got[5].refers_to, got[2].record_type) == ("revisit", "2", "response")
    assert len(big) > 100 and read_records(index.where("url = 'v'")).count() == 1


def test_repeated_windows_stay_once(odd, spark):
    got = {r.doc_id: r for r in remove_repeated_lines(odd).select("row.doc_id", "row.text", "clean_text", "removed").collect()}
    assert got[9].clean_text == "zero" and [tuple(s) for s in got[9].removed] == [(1, 3)]
    assert all(r.clean_text == r.text for i, r in got.items() if i != 9)
    looped = remove_repeated_lines(table(spark, [(1, "a\na\n\na\na\na", "s")])).first()
    assert looped.clean_text == "a\na\n\na"


def test_repeated_passage_inside_a_long_line_goes(spark):
    shared = prose(1, 120)
    rows = [(1, prose(2, 60) + " " + shared, "a"), (2, prose(3, 70) + " " + shared + " " + prose(4, 80) + "\nlast line", "a"), (3, prose(5, 300), "a")]
    got = {r.doc_id: r for r in remove_repeated_lines(table(spark, rows)).select("row.doc_id", "clean_text", "removed").collect()}
    assert got[1].clean_text == rows[0][1] and got[3].clean_text == rows[2][1]
    left = got[2].clean_text
    assert left.startswith(prose(3, 70)) and left.endswith(prose(4, 80) + "\nlast line") and [tuple(s) for s in got[2].removed] == [(0, 0)]
    words = shared.split()
    assert not any(" ".join(words[i:i + 50]) in left for i in range(71))
    assert len(left.split()) <= 152 + 60


def test_fingerprints_estimate_what_texts_share(spark):
    a, b = prose(1, 3000), prose(2, 3000)
    rows = spark.createDataFrame([(a, a + " " + b, b), ("", "", ""), ("tiny", "tiny", "text"), (None, "", "x")], "a string, ab string, b string")
    prints = rows.select(*[fingerprint(c).alias(c) for c in rows.columns])
    got = prints.select(containment(F.col("a"), F.col("ab")).alias("inside"), likeness(F.col("a"), F.col("ab")).alias("like"), likeness(F.col("a"), F.col("b")).alias("apart"),
                        containment(F.col("ab"), merged(F.col("a"), F.col("b"))).alias("together")).collect()
    assert got[0].inside == 1 and got[0].like == pytest.approx(0.5, abs=0.06) and got[0].apart < 0.02 and got[0].together > 0.99
    assert got[1].like == 1 and (got[2].like, got[2].apart) == (1, 0)


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><div id="cookie-notice">We use cookies a lot here</div>
<header><a href="/">Site</a></header><nav><a href="/a">Menu</a></nav><div class="content"><h1>The &amp;
title</h1><p>First   paragraph with <a href="x">a link</a> and
more words.<p>Second &lt;one&gt;, <b>bold</b><br>text.<ul><li>item one<li>item two</ul><form>Sign up now</form></div>
<aside>Other stories</aside><section class="comments"><p>A reader writes at great length about this and that and much more besides</p></section>
<footer>&copy; site</footer></body></html>"""


def test_main_text_leaves_the_surroundings_out():
    assert extract(PAGE) == "The & title\n\nFirst paragraph with a link and more words.\n\nSecond <one>, bold text.\n\nitem one\n\nitem two"
    assert extract("") == "" and extract("plain words") == "plain words" and extract("<p>a<div") == "a"
    assert extract("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


@pytest.mark.parametrize("wrapper", [
    'div class="layout has-sidebar"', 'div style="overflow:hidden"', 'div class="overflow-hidden"', 'div class="sidebar"', 'form id="search"', 'div hidden'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_wrapper_does_not_empty_the_page(wrapper, tag):
    text, name = prose(1, 80), wrapper.split()[0]
    page = f'<body><nav><a href="/">Menu</a></nav><{wrapper}><{tag}><p>{text}</p></{tag}><div class="ad">Buy this</div></{name}><p hidden>Not shown</p></body>'
    assert extract(page) == text


@pytest.mark.parametrize("tag", ["article", "main", "div", None])
@pytest.mark.parametrize("around", [
    "<footer>{}</footer>", '<div class="comments"><article>{}</article></div>', '<section id="comments"><div><p>{}</p></div></section>',
    '<div class="cookie-notice">{}</div>', "<aside><p>{}</p></aside>", "<nav>{}</nav>"])
def test_longer_surroundings_never_replace_the_article(tag, around):
    text, other = prose(1, 30), around.format(prose(2, 400))
    body = f"<{tag}><p>{text}</p></{tag}>" if tag else f"<p>{text}</p>"
    assert extract(f"<body>{other}{body}</body>") == text
    assert extract(f"<body>{body}{other}</body>") == text


def test_a_page_of_menus_has_no_main_text():
    assert extract("<body><nav>One <a>two</a></nav><footer>Three</footer></body>") == ""
