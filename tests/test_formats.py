"""Test parsing of individual log lines. All lines, valid and malformed, are synthetic."""

from datetime import datetime, timezone

import pytest

from footfall.sources import formats
from tests.helpers import at, create_table_df, collect_tuples

BEHAVIOR_LINES = {
    "7,4001,12,pv,1709035200": None,
    "+007,-1,-2147483648,,0,more,fields": None,
    "-9223372036854775808,00000000000000000000009,1,pv ,4102444799": None,
    "": "too_few_fields",
    "7,4001,12,pv": "too_few_fields",
    "7;4001;12;pv;1709035200": "too_few_fields",
    "user_id,item_id,category_id,behavior,time": "bad_id",
    "9223372036854775808,1,1,pv,1": "bad_id",
    "7,1,2147483648,pv,1": "bad_id",
    "\ufeff7,1,1,pv,1": "bad_id",
    " 7,1,1,pv,1": "bad_id",
    "7\n,1,1,pv,1": "bad_id",
    '"7",1,1,pv,1': "bad_id",
    "7.0,1,1,pv,1": "bad_id",
    "٣,1,1,pv,1": "bad_id",
    "-,1,1,pv,1": "bad_id",
    "7,1,1,pv,": "bad_time",
    "7,1,1,pv,-1": "bad_time",
    "7,1,1,pv,4102444800": "bad_time",
    "7,1,1,pv,9223372036854775807": "bad_time",
    "7,1,1,pv,1709035200\r": "bad_time",
}
ACCESS_LINES = {
    "192.0.2.7 - - 29/02/2024:23:59:59 +0000 GET /": None,
    "   01/01/1970:00:00:00   /a HTTP/2 304": None,
    "192.0.2.7 - - 29/02/2024:23:59:59 +0000 GET": "too_few_fields",
    "192.0.2.7 - - 29/02/2024:23:59:59 +0000 GET  /": "empty_url",
    "192.0.2.7 - - 29/02/2023:00:00:00 +0000 GET ": "bad_time",
    **{
        f"192.0.2.7 - - {time} +0000 GET /": "bad_time"
        for time in (
            "27/Feb/2024:00:00:00",
            "7/02/2024:00:00:00",
            "32/01/2024:00:00:00",
            "00/01/2024:00:00:00",
            "01/13/2024:00:00:00",
            "01/01/2024:24:00:00",
            "01/01/2024:00:00:60",
            "31/12/1969:23:59:59",
            "01/01/2100:00:00:00",
            "01/01/2024:00:00:00.5",
        )
    },
}


def parse(spark, line_format, lines, **options):
    return line_format.parse(
        create_table_df(spark, "behavior_lines", list(enumerate(lines))), **options
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("line_format", "lines"),
    [(formats.BEHAVIOR, BEHAVIOR_LINES), (formats.ACCESS, ACCESS_LINES)],
)
def test_reports_rejection_reasons_for_malformed_lines(spark, line_format, lines, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    reasons = dict(
        collect_tuples(parse(session, line_format, lines).select("seq", "reason"))
    )
    assert {line: reasons[seq] for seq, line in enumerate(lines)} == lines


def test_preserves_string_fields_and_casts_numeric_fields(spark):
    parsed_df = parse(spark, formats.AD_CLICK, ['+007,-3, "North",,1709035200,x'])
    assert collect_tuples(parsed_df.select(*formats.AD_CLICK.fields)) == [
        (7, -3, ' "North"', "", at(0))
    ]


@pytest.mark.parametrize(("zone", "hour"), [("UTC", 20), ("Asia/Shanghai", 12)])
def test_parses_access_timestamps_in_given_time_zone(spark, zone, hour):
    parsed_df = parse(
        spark, formats.ACCESS, ["- - - 27/02/2024:20:00:00 -0500 GET /"], zone=zone
    )
    assert collect_tuples(parsed_df.select("ts")) == [
        (datetime(2024, 2, 27, hour, tzinfo=timezone.utc),)
    ]


def test_payloads_must_be_utf8(spark):
    payloads = ["7,1,1,é,1".encode(), None, b"7,1,1,pv,1,\xff", b"7"]
    messages_df = create_table_df(
        spark, "behavior_topic", [(0, n, at(0), p) for n, p in enumerate(payloads)]
    )
    decoded_df = (
        formats.BEHAVIOR.decode(messages_df)
        .orderBy("msg_offset")
        .select("payload", "reason")
    )
    assert collect_tuples(decoded_df) == [
        (None, None),
        (None, "null_payload"),
        (b"7,1,1,pv,1,\xff", "invalid_utf8"),
        (b"7", "too_few_fields"),
    ]
