from hypothesis import given, settings
from hypothesis import strategies as st

from relaykit.operators.decode import (
    decode_messages,
    decode_steps,
    decode_trades,
    decode_users,
    export_delimited,
    export_users_delimited,
)
from relaykit.plans.text import words

# All payloads, names and times below are made up for the tests, including the
# deliberately broken payloads.


def _one(spark, payloads, schema="payload string"):
    return spark.createDataFrame([(p,) for p in payloads], schema)


def test_message_decoder_follows_java_split(spark):
    rows = decode_messages(
        _one(spark, ["1#a#b#x#y", "1#a#b##y", "1#a#b#", "1#a#b", "x#a#b#c", None, "-5#a#b#c",
                     "+7#a#b#c", " 1#a#b#c", "1.0#a#b#c", "99999999999999999999#a#b#c", "1##b#x",
                     "5#a#b#c\r"])
    ).collect()
    got = [(r.ok, r.ts_ms, r.sender, r.body) for r in rows]
    assert got == [
        (True, 1, "a", "x"),
        (True, 1, "a", ""),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (True, -5, "a", "c"),
        (True, 7, "a", "c"),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (True, 1, "", "x"),
        (True, 5, "a", "c\r"),
    ]
    assert all((r.error is None) == r.ok for r in rows)


def test_user_decoder(spark):
    rows = decode_users(_one(spark, ["Solo", "Solo#", None, "#", "", "#Stone", "A#B#C", "a\tb#c\n"])).collect()
    got = [(r.ok, r.is_delete, r.first_name, r.last_name) for r in rows]
    assert got == [
        (False, False, None, None),
        (False, False, None, None),
        (True, True, None, None),
        (False, False, None, None),
        (False, False, None, None),
        (True, False, "", "Stone"),
        (True, False, "A", "B"),
        (True, False, "a\tb", "c\n"),
    ]


def test_trade_decoder(spark):
    df = spark.createDataFrame(
        [(p, "desk_24-10-2023.csv") for p in [
            "junk,a,b,acme,5", "09:30,a,b,acme", "09:30,a,b,acme, 5", "09:30,a,b,acme,2147483648",
            "t,a,b,acme,-5", "t,a,b,acme,10\r", "t,a,b,acme,5,6", "", "time,buyer,seller,stock,number",
            "t;a;b;acme;5", "t,a,b,acme,5.0", "t,a,b,acme,ten"]],
        "payload string, source_file string",
    )
    rows = decode_trades(df).collect()
    assert [r.ok for r in rows] == [True, False, False, False, True, False, True, False, False,
                                    False, False, False]
    assert rows[0].trade_time == "junk" and rows[0].number == 5
    assert rows[4].number == -5
    assert {str(r.trade_day) for r in rows} == {"2023-10-24"}


def test_step_decoder(spark):
    rows = decode_steps(_one(spark, [
        '{"order":1,"processId":7,"x":0},', "{bad", '{"processId":"p"}', '{"order":"12","processId":7} ,\n',
        "null", "", "[1]", '{"order":3000000000,"processId":1}', '{"order":1.5,"processId":1}', None,
        '{"order":2,"processId":"7"}',
    ])).collect()
    got = [(r.ok, r.process_id, r.ord) for r in rows]
    assert got == [
        (True, "7", 1), (False, None, None), (True, "p", None), (True, "7", 12), (False, None, None),
        (False, None, None), (False, None, None), (False, None, None), (False, None, None),
        (False, None, None), (True, "7", 2),
    ]


def test_word_split_keeps_empty_inner_words(spark):
    lines = spark.createDataFrame(
        [(0, i, None, p) for i, p in enumerate(["Good morning!", "a  b  ", " a", "", "  "])],
        "log_partition int, log_offset bigint, record_key string, payload string",
    )
    rows = words(lines).orderBy("log_offset", "position").collect()
    got = {}
    for r in rows:
        got.setdefault(r.log_offset, []).append(r.word)
    assert got == {0: ["Good", "morning!"], 1: ["a", "", "b"], 2: ["", "a"], 3: [""]}


_field = st.text(alphabet=st.characters(blacklist_characters="#\r\n", blacklist_categories=["Cs"]), min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), _field, _field, _field), min_size=1, max_size=5))
def test_export_then_decode_is_identity(spark, messages):
    df = spark.createDataFrame(
        [(0, i, m[0], m[1], m[2], m[3]) for i, m in enumerate(messages)],
        "log_partition int, log_offset bigint, ts_ms bigint, sender string, receiver string, body string",
    )
    lines = export_delimited(df)
    back = decode_messages(lines.withColumnRenamed("line", "payload")).orderBy("log_offset").collect()
    assert [(r.ts_ms, r.sender, r.receiver, r.body) for r in back] == [tuple(m) for m in messages]


def test_user_export_round_trip(spark):
    users = spark.createDataFrame(
        [("ann", "Ann", "Reed"), ("bob", "Bob", "Stone"), ("cy", "Cy", "O'Neil")],
        "user_key string, first_name string, last_name string",
    )
    back = decode_users(export_users_delimited(users).withColumnRenamed("line", "payload")).collect()
    assert sorted((r.user_key, r.first_name, r.last_name) for r in back) == sorted(
        tuple(r) for r in users.collect()
    )


def test_step_records_must_be_one_whole_object(spark):
    long_id = "9" * 42
    good = {'{"order":1,"processId":7},': "7", '{"order":1,"processId":%s}' % long_id: long_id, '{"processId":"7.0"} ,': "7.0"}
    one = '{"order":1,"processId":7}'
    bad = [one + " junk", one + "}", one + '{"order":2}', one + ",,", one + ',{"order":2}', one + "],[1", "[" + one + "]",
           '{"order":1,"processId":7.0}', '{"order":1,"processId":{"a":1}}', '{"order":1,"processId":true}']
    rows = {r.payload: r for r in decode_steps(_one(spark, [*good, *bad])).collect()}
    assert {p: rows[p].process_id for p in good} == good
    assert [p for p in bad if rows[p].ok] == []
