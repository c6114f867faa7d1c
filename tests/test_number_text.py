"""Change payloads keep their numbers as they were sent; the messages are made up for the test."""

from marketlake.sources.changes import parse_changes
from marketlake.sources.logs import log_objects


def test_numbers_come_out_as_written(spark):
    data = (r'{"id":7,"price":100.10,"big":1e5,"small":-0.10,"exp":1.50E-3,"huge":123456789012345678901234567890.10,"text":"5.0, \"-6.0\": 7.00",'
            r'"t\\":"8.0\\","nested":{"a":[1.0,"2.0",{"b":-3.40}],"c":"x 1.0"},"yes":true,"none":null,"empty":"","é5":"漢 5.0"}')
    value = '{"database": "d5", "table":"t1","type":"insert","ts":1709251200,"data":' + data + ', "old": {"x": 2.0}}'
    row = parse_changes(spark.createDataFrame([(1, value, None), (2, value + "}", None)], "change_offset long, value string, recv_ts timestamp"), "db").orderBy("change_offset").collect()
    assert (row[0].database, row[0].table, row[0].ts, row[0].valid, row[1].valid) == ("d5", "t1", 1709251200, True, False)
    assert row[0].data == {
        "id": "7", "price": "100.10", "big": "1e5", "small": "-0.10", "exp": "1.50E-3", "huge": "123456789012345678901234567890.10",
        "text": '5.0, "-6.0": 7.00', "t\\": "8.0\\", "nested": '{"a":[1.0,"2.0",{"b":-3.40}],"c":"x 1.0"}', "yes": "true", "none": None, "empty": "", "é5": "漢 5.0"}


def test_log_objects_keep_numbers_and_long_texts(spark):
    value = '{"page":{"during_time": 10.50, "item":"' + "a1 \\\" " * 20_000 + '", "n": 3},"ts":1709251200123}'
    row = log_objects(spark.createDataFrame([(1, value)], "log_offset long, value string")).first()
    assert (row.page["during_time"], row.page["n"], row.ts) == ("10.50", "3", 1709251200123)
    assert row.page["item"] == 'a1 " ' * 20_000
