import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from facetrail.functions.payloads import decode_messages


def test_byte_payload_decoding(spark):
    df = spark.createDataFrame([(1, [104, -61, -87]), (2, [-1]), (3, []), (4, None)], "id int, b array<tinyint>")
    got = {r.id: r.message.message for r in decode_messages(df, "b").collect()}
    assert got == {1: "hé", 2: "�", 3: "", 4: "N/A"}
