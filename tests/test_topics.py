"""Topic folders: jobs that run again repeat no message, and messages are plain JSON objects."""

import json
from marketlake.sources.topics import read_topic, write_messages


def _messages(spark, folder, topic):
    return sorted(r.value for r in read_topic(spark, topic, folder=str(folder)).collect())


def test_a_stopped_write_is_completed(spark, tmp_path):
    def write(values):
        write_messages(spark.createDataFrame([(v,) for v in values], "value string"), "t", folder=str(tmp_path))
    write(['{"a":1}'])
    write(['{"a":1}', '{"a":1}', '{"b":\n2}'])
    write(['{"a":1}', '{"a":1}', '{"b":\n2}'])
    assert _messages(spark, tmp_path, "t") == ['{"a":1}', '{"a":1}', '{"b": 2}']


def test_a_topic_with_offsets_takes_only_later_messages(spark, tmp_path, capsys):
    def write(rows):
        df = spark.createDataFrame(rows, "at long, value string")
        write_messages(df, "t", folder=str(tmp_path), offset="at")
    write([])
    assert _messages(spark, tmp_path, "t") == []
    write([(0, '{"a":1}'), (1, '{"a":1}')])
    write([(0, '{"a":1}'), (1, '{"a":1}'), (5, '{"a":1}'), (7, '{"b":2}')])  # equal to an old message, but a new one
    write([(9, '{"a":1}')])
    write([(9, '{"a":1}')])
    assert _messages(spark, tmp_path, "t") == ['{"a":1}'] * 4 + ['{"b":2}']
    # Made-up traces of a stopped write: a range without its note.
    (tmp_path / "t" / "from=10").mkdir()
    (tmp_path / "t" / "from=10" / "part-0.txt").write_text('{"half":1}\n')
    write([(9, '{"a":1}'), (12, '{"half":1}'), (13, '{"c":3}')])
    assert _messages(spark, tmp_path, "t") == ['{"a":1}'] * 4 + ['{"b":2}', '{"c":3}', '{"half":1}']
