"""The corrupt messages in these tests are synthetic."""

import math

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, column, collect_rows
from tests.records import as_json, message, payment, table
from txwatch.operators.feeds import union_feeds
from txwatch.operators.messages import encode, parse, with_rejection
from txwatch.schemas import TRANSACTION_FIELDS, MESSAGE_SCHEMA
from txwatch.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)

INVALID_JSON_OBJECTS = [
    "plain text",
    " ",
    '{"transaction_id": "a"',
    '{"transaction_id": "a", "amount": "x", ',
    '[{"transaction_id": "a"}]',
    '{"transaction_id": "a"} trailing',
    '{"transaction_id": "a"}, {"transaction_id": "b"}',
    "{'transaction_id': 'a'}",
    b'{"transaction_id": "\xff"}',
    "null",
    '"a"',
]


def make_raw_messages(spark, payloads):
    return table(
        spark,
        [message(offset, payload) for offset, payload in enumerate(payloads)],
        "raw_messages",
    )


def test_parse_drops_messages_without_parseable_id(spark):
    missing_id = [
        "{}",
        '{"transaction_id": null}',
        '{"Transaction_ID": "a"}',
        '{"inner": {"transaction_id": "a"}}',
    ]
    assert parse(
        make_raw_messages(spark, [None, "", *INVALID_JSON_OBJECTS, *missing_id])
    ).isEmpty()


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        '{"amount": "12.5", "transaction_id": "quoted", "status": true}',
        '{"amount": {"cents": [1]}, "transaction_id": "nested", "status": "\\u00e9"}',
        '{"transaction_id": 7, "amount": 3, "extra": []}',
        ' {\n"transaction_id" : "", "amount": -Infinity} ',
        '{"transaction_id": "spelt", "amount": "Infinity"}',
    ]
    parsed_df = parse(make_raw_messages(spark, payloads))
    assert column(parsed_df, "amount") == {
        "quoted": None,
        "nested": None,
        "7": 3.0,
        "": -math.inf,
        "spelt": math.inf,
    }
    assert column(parsed_df.dropna(subset="status"), "status") == {
        "quoted": "true",
        "nested": "é",
    }


def test_rejections_report_first_reason_and_all_invalid_fields(spark):
    row = payment("a")
    cases = {
        as_json(
            row, amount=math.nan, latitude=6, longitude=1e300, status="", extra=[1]
        ): (None, None),
        as_json(row, "currency", amount="5", device_id=None): (
            "missing_field",
            "amount,currency,device_id",
        ),
        as_json(row, transaction_id=7, latitude="NaN", status={}): (
            "wrong_type",
            "transaction_id,latitude,status",
        ),
        **dict.fromkeys([None, ""], ("empty", None)),
        **dict.fromkeys(INVALID_JSON_OBJECTS, ("malformed", None)),
    }
    validated_rows = collect_rows(
        with_rejection(make_raw_messages(spark, cases)).orderBy("msg_offset")
    )
    assert [(row["reason"], row["bad_fields"]) for row in validated_rows] == list(
        cases.values()
    )


def test_payments_round_trip_through_topic(spark, lake):
    payments = [
        payment(
            "",
            customer_name='a "quoted"\nline \\ 𝒜',
            amount=math.nan,
            latitude=-math.inf,
        ),
        payment("b", account_id=None, amount=None, currency=""),
        *(payment(f"t{n}", account_id=f"ACC{n % 7}", amount=n / 7) for n in range(40)),
    ]
    payments_df = table(spark, payments).select(*TRANSACTION_FIELDS)
    topic = FolderTopic(spark, lake.path("topic"), "payments")
    topic.publish(encode(payments_df))
    topic.publish(encode(payments_df))

    messages_df = topic.read()
    assert_same_rows(collect_rows(parse(messages_df)), collect_rows(payments_df) * 2)
    assert messages_df.select(
        "msg_partition", "msg_offset"
    ).distinct().count() == 2 * len(payments)
    assert (
        messages_df.dropna(subset="msg_key")
        .select("msg_key", "msg_partition")
        .distinct()
        .count()
        == 7
    )


def test_kafka_source_tolerates_data_loss_and_sink_requires_all_acks(spark):
    topic = open_topic(
        spark, "kafka://broker.example:9092", "payments", {"maxOffsetsPerTrigger": "5"}
    )
    assert isinstance(topic, KafkaTopic)
    read_options = {
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        **topic.options,
    }
    assert read_options.items() <= topic.source_options("latest").items()
    write_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "payments",
        "kafka.acks": "all",
    }
    assert write_options.items() <= topic.sink_options().items()


def test_kafka_records_convert_to_message_schema(spark):
    metadata = {
        "topic": "payments",
        "partition": 3,
        "offset": 2**33,
        "timestamp": F.now(),
    }
    kafka_df = to_kafka(encode(table(spark, [payment("a")]))).withColumns(
        {k: F.lit(v) for k, v in metadata.items()}
    )
    assert from_kafka(kafka_df).schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert column(parse(from_kafka(kafka_df), keep=["msg_offset"]), "msg_offset") == {
        "a": 2**33
    }


def test_feeds_are_unioned_by_column_name(spark):
    atm_df = spark.createDataFrame(
        [(1, "ATM", "a", 5.0)], ["record_id", "feed", "transaction_id", "amount"]
    )
    web_df = spark.createDataFrame(
        [("APP", "b", "ONLINE", 2, 9)],
        ["channel", "transaction_id", "feed", "record_id", "x"],
    )
    combined_df = union_feeds([atm_df, web_df])
    assert combined_df.columns == ["record_id", "feed", *TRANSACTION_FIELDS]
    assert column(combined_df, "channel") == {"a": "ATM", "b": "APP"}
    assert column(combined_df, "amount") == {"a": 5.0, "b": None}
