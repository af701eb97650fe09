"""Decoders for the four payload formats, and the delimited export.

Each decoder is a narrow projection: it adds typed columns, an ``ok`` flag
and an ``error`` reason (null when ``ok``) to every input row and never
drops one, so accepted plus rejected rows always equal the input. Because a
decoder looks at one row only, it can run before the copies of a record are
removed, which lets callers shuffle just the decoded columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit.functions.text import parse_int, parse_long, split_fields

MESSAGE_FIELDS = ["ts_ms", "sender", "receiver", "body"]
TRADE_FIELDS = ["trade_time", "buyer", "seller", "stock", "number"]

# Field counts the producers' classes need.
_MESSAGE_MIN_FIELDS = 4
_USER_MIN_FIELDS = 2
_TRADE_MIN_FIELDS = 5

# Trading day inside a trade file name such as branch_24-10-2023.csv.
_FILE_DAY = r"([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv\z"


def _when_ok(ok: Column, value: Column) -> Column:
    return F.when(ok, value)


def _staged(log: DataFrame, *stages: dict[str, Column]) -> DataFrame:
    """Adds columns in successive projections. Expressions used in several
    conditional branches are computed once in an earlier stage, instead of
    once per branch."""
    for stage in stages:
        log = log.withColumns(stage)
    return log


def _settled(staged: DataFrame, log: DataFrame, *names: str) -> DataFrame:
    """The log's columns and the decoded ones. Spark moves no filter through a generator,
    so what follows reads the decoded values instead of repeating the expressions behind
    them in every condition."""
    return staged.select(*log.columns, F.inline(F.array(F.struct(*names))))


def decode_messages(log: DataFrame, payload: str = "payload") -> DataFrame:
    """``ts_ms#sender#receiver#body`` into typed columns.

    The body ends at the next ``#``; the time must be a signed 64-bit
    decimal integer (no spaces, decimals or overflow)."""
    text = F.col(payload)
    fields = F.col("_fields")
    error = (
        F.when(text.isNull(), F.lit("null payload"))
        .when(F.size(fields) < _MESSAGE_MIN_FIELDS, F.lit("fewer than 4 fields"))
        .when(F.col("_ts").isNull(), F.lit("time is not a 64-bit integer"))
    )
    ok = F.col("error").isNull()
    decoded = _staged(
        log,
        {"_fields": split_fields(text, "#")},
        {"_ts": parse_long(F.get(fields, 0))},
        {"error": error},
        {
            "ok": ok,
            "ts_ms": _when_ok(ok, F.col("_ts")),
            "sender": _when_ok(ok, F.get(fields, 1)),
            "receiver": _when_ok(ok, F.get(fields, 2)),
            "body": _when_ok(ok, F.get(fields, 3)),
        },
    )
    return _settled(decoded, log, "ok", "ts_ms", "sender", "receiver", "body", "error")


def decode_users(log: DataFrame, payload: str = "payload") -> DataFrame:
    """``first#last`` user changes. A null payload is a delete (a
    tombstone) and decodes; a payload needs two ``#`` fields."""
    text = F.col(payload)
    fields = F.col("_fields")
    is_delete = text.isNull()
    named = F.col("ok") & ~F.col("is_delete")
    decoded = _staged(
        log,
        {"_fields": split_fields(text, "#")},
        {
            "is_delete": is_delete,
            "error": F.when(
                ~is_delete & (F.size(fields) < _USER_MIN_FIELDS), F.lit("fewer than 2 fields")
            ),
        },
        {"ok": F.col("error").isNull()},
        {
            "first_name": _when_ok(named, F.get(fields, 0)),
            "last_name": _when_ok(named, F.get(fields, 1)),
        },
    )
    return _settled(decoded, log, "ok", "is_delete", "first_name", "last_name", "error")


def trade_day(source_file: Column) -> Column:
    """The dd-MM-yyyy trading day in a trade file's name."""
    return F.try_to_date(F.regexp_extract(source_file, _FILE_DAY, 1), "dd-MM-yyyy")


def decode_trades(log: DataFrame, payload: str = "payload") -> DataFrame:
    """``time,buyer,seller,stock,number`` trade lines. The time field is not
    checked, the number must be a signed 32-bit decimal integer, and nothing
    is trimmed or unquoted, so header lines fail."""
    text = F.col(payload)
    fields = F.col("_fields")
    error = (
        F.when(text.isNull(), F.lit("null payload"))
        .when(F.size(fields) < _TRADE_MIN_FIELDS, F.lit("fewer than 5 fields"))
        .when(F.col("_number").isNull(), F.lit("number is not a 32-bit integer"))
    )
    ok = F.col("error").isNull()
    decoded = _staged(
        log,
        {"_fields": split_fields(text, ",")},
        {"_number": parse_int(F.get(fields, 4))},
        {"error": error},
        {
            "ok": ok,
            "trade_time": _when_ok(ok, F.get(fields, 0)),
            "buyer": _when_ok(ok, F.get(fields, 1)),
            "seller": _when_ok(ok, F.get(fields, 2)),
            "stock": _when_ok(ok, F.get(fields, 3)),
            "number": _when_ok(ok, F.col("_number")),
            "trade_day": trade_day(F.col("source_file")),
        },
    )
    cols = ["ok", "trade_time", "buyer", "seller", "stock", "number", "trade_day", "error"]
    return _settled(decoded, log, *cols)


_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INTEGER = r"\A-?[0-9]+\z"


def _field_kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _whole_json(text: Column) -> Column:
    """``text`` as a variant if all of it is one JSON value, else null. The parser
    stops after the first value, so the text is parsed in a list that ends with its
    own checksum: only then has everything before that been read as one value."""
    mark = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    complete = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(complete, F.try_parse_json(text))


def decode_steps(log: DataFrame, payload: str = "payload") -> DataFrame:
    """``{"order": N, "processId": P}`` step events, one JSON object per
    record, usually followed by a comma.

    Trailing white space and one trailing comma are removed first. Unknown
    fields are ignored. ``processId`` may be a string or an integer and is
    kept as text; ``order`` may be an integer or a string holding one, and
    must fit 32 bits. A missing or null field gives null and still decodes."""
    text = F.regexp_replace(F.regexp_replace(F.col(payload), r"\s+\z", ""), r",\z", "")
    doc = F.col("_doc")
    pid_kind, ord_kind = F.col("_pid_kind"), F.col("_ord_kind")
    pid_missing = pid_kind.isNull() | (pid_kind == "VOID")
    pid_ok = pid_missing | (pid_kind == "STRING") | F.coalesce(F.col("_pid").rlike(_INTEGER), F.lit(False))
    ord_missing = ord_kind.isNull() | (ord_kind == "VOID")
    ord_value = F.when(ord_kind.isin(*_INT_KINDS), F.try_variant_get(doc, "$.order", "int")).when(
        ord_kind == "STRING", parse_int(F.variant_get(doc, "$.order", "string"))
    )
    error = (
        F.when(F.col(payload).isNull(), F.lit("null payload"))
        .when(doc.isNull(), F.lit("not JSON"))
        .when(~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~pid_ok, F.lit("processId is not a string or integer"))
        .when(~(ord_missing | F.col("_ord").isNotNull()), F.lit("order is not a 32-bit integer"))
    )
    ok = F.col("error").isNull()
    decoded = _staged(
        log,
        {"_doc": _whole_json(text)},
        {"_pid_kind": _field_kind(doc, "$.processId"), "_ord_kind": _field_kind(doc, "$.order")},
        {
            "_ord": ord_value,
            # The number as it was written, which tells 7 from 7.0.
            "_pid": F.when(pid_kind == "STRING", F.variant_get(doc, "$.processId", "string")).when(
                ~pid_missing, F.get_json_object(text, "$.processId")
            ),
        },
        {"error": error},
        {"ok": ok, "process_id": _when_ok(ok, F.col("_pid")), "ord": _when_ok(ok, F.col("_ord"))},
    )
    return _settled(decoded, log, "ok", "process_id", "ord", "error")


def message_line(ts_ms: Column, sender: Column, receiver: Column, body: Column) -> Column:
    """The ``#``-delimited wire text of a message, unescaped."""
    sep = F.lit("#")
    return F.concat(ts_ms.cast("string"), sep, sender, sep, receiver, sep, body)


def export_delimited(messages: DataFrame) -> DataFrame:
    """Decoded messages back to wire text, one ``line`` per message."""
    return messages.select(
        "log_partition",
        "log_offset",
        message_line(F.col("ts_ms"), F.col("sender"), F.col("receiver"), F.col("body")).alias(
            "line"
        ),
    )



def user_line(first_name: Column, last_name: Column) -> Column:
    """The ``#``-delimited wire text of a user, unescaped."""
    return F.concat(first_name, F.lit("#"), last_name)


def export_users_delimited(users: DataFrame) -> DataFrame:
    """A user table back to keyed wire records: ``user_key`` and ``first#last``."""
    return users.select(
        "user_key", user_line(F.col("first_name"), F.col("last_name")).alias("line")
    )
