"""Removal of repeated lines against a plain version; the texts are made up for the test."""

import random
from collections import defaultdict

import pytest

from marketlake.llm import batches
from marketlake.llm.repeated_lines import remove_repeated_lines


def plain_removal(rows):
    """Lines left by the rule for windows of three lines; no text is long enough for runs of words."""
    places, left = defaultdict(list), {}
    for key, text in sorted(set(rows)):
        lines = [i for i, line in enumerate(text.split("\n")) if line.split()]
        for i in range(len(lines) - 2):
            places[tuple(tuple(text.split("\n")[n].split()) for n in lines[i:i + 3])].append((key, text, i, lines))
    covered = defaultdict(set)
    for found in places.values():
        for key, text, i, lines in found[1:]:
            same = found[0][:2] == (key, text)
            covered[key, text].update(n for at, n in enumerate(lines) if i <= at < i + 3 and not (same and at < found[0][2] + 3))
    for key, text in rows:
        left[key, text] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in covered[key, text])
    return left


@pytest.mark.parametrize("batch_bytes", [100, 3000, 1 << 20])
def test_repeated_lines_match_a_plain_version(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(batches, "BATCH_BYTES", batch_bytes)
    rng = random.Random(batch_bytes)
    lines = ["a b", "c", "é  漢", "", " ", "d\te", "a", "b"] + [f"own {i}" for i in range(12)]
    rows = [(i // 2 if i % 40 == 1 else i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(400)]
    rows += rows[:3]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("row.*", "clean_text").collect()
    want = plain_removal(rows)
    assert len(got) == len(rows) and sum(r.clean_text != r.text for r in got) > 40
    for r in got:
        assert r.clean_text == want[r.doc_id, r.text]
