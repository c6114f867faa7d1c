"""The whole corpus pipeline on a small table. The texts, insults among them, are made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline
from tests.llm.test_corpus import prose


def test_each_stage_takes_effect(spark, tmp_path):
    clean = {i: prose(i, random.Random(i).randint(80, 1500)) for i in range(1, 21)}
    rows = [*clean.items(), (101, clean[1]), (102, clean[1]), (103, clean[2] + " more"), (104, "changed " + clean[2]),
            (105, "you idiot, you stupid worthless moron, what a pathetic loser you are"), (106, None), (107, "")]
    documents = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 11)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    with_words = {p.doc_id for p in pieces} - {106, 107}
    assert with_words >= set(range(3, 21)), "clean documents stay"
    assert 105 not in with_words, "toxic documents go"
    assert with_words & {1, 101, 102} == {102}, "of equal texts the one with the largest id stays"
    assert len(with_words & {2, 103, 104}) == 1, "one of the similar texts stays"
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
