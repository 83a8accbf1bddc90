"""Schema checks, evolution, envelopes, produce requests and post filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators import envelope as EV
from logweave.operators import posts as P
from logweave.operators import produce as PR
from logweave.operators import schemas as S

V1 = {"type": "record", "name": "Customer", "fields": [
    {"name": "first_name", "type": "string"}, {"name": "age", "type": "int"},
    {"name": "height", "type": "float"},
    {"name": "automated_email", "type": "boolean", "default": True}]}
V2 = {"type": "record", "name": "Customer", "fields": [
    {"name": "first_name", "type": "string"}, {"name": "age", "type": "int"},
    {"name": "height", "type": "float"},
    {"name": "phone_number", "type": ["null", "string"], "default": None},
    {"name": "email", "type": "string", "default": "missing@example.com"}]}


def _errors(spark, schema, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    parsed = F.try_parse_json("payload")
    return [r[0] for r in df.select(S.record_errors(schema, parsed)).collect()]


def test_required_fields_and_types(spark):
    payloads = ['{"first_name": "Ada", "age": 30, "height": 170}', '{"age": 30, "height": 1.7}',
                '{"first_name": 5, "age": 30, "height": 1.7}', '{"first_name": null, "age": "30", "height": 1.7}']
    assert _errors(spark, V1, payloads) == [[], ["first_name"], ["first_name"], ["age", "first_name"]]


def test_defaults_fill_absent_fields_only(spark):
    assert _errors(spark, V1, ['{"first_name": "a", "age": 3, "height": 1.5}',
                               '{"first_name": "a", "age": 3, "height": 1.5, "automated_email": null}',
                               '{"first_name": "a", "age": "three", "height": 2}']) == [
        [], ["automated_email"], ["age"]]


def test_evolution_in_both_directions(spark):
    old = spark.createDataFrame([('{"first_name": "a", "age": 3, "height": 1.5}',)], "payload string")
    as_v2 = old.select(*S.read_as(F.try_parse_json("payload"), V1, V2)).first()
    assert (as_v2.phone_number, as_v2.email, as_v2.height) == (None, "missing@example.com", 1.5)
    new = spark.createDataFrame([('{"first_name": "b", "age": 4, "height": 2.5, "email": "x@y"}',)],
                                "payload string")
    as_v1 = new.select(*S.read_as(F.try_parse_json("payload"), V2, V1)).first()
    assert as_v1.asDict() == {"first_name": "b", "age": 4, "height": 2.5, "automated_email": True}


def test_candidate_schema_compatibility(spark):
    payloads = spark.createDataFrame([('{"first_name": "Ada", "age": 30, "height": 1.7}',)], "payload string")

    def readable(schema):
        return payloads.where(S.is_valid(F.col("payload"), F.try_parse_json("payload"), schema)).count()

    assert readable(S.extend(V1, {"name": "city", "type": "string", "default": ""})) == 1
    assert readable(S.extend(V1, {"name": "city", "type": "string"})) == 0


def test_produce_request_values_are_decoded(spark):
    bodies = [(1, "application/vnd.broker.binary.v2+json", '{"records": [{"key": "a2V5", "value": "dmFsdWU="}]}'),
              (2, "application/vnd.broker.avro.v2+json", '{"records": [{"value": {"name": "n", "age": {"int": 25}}}]}'),
              (3, "application/vnd.broker.json.v2+json", '{"records": [{"value": "text", "partition": 1}]}'),
              # A truncated body, made up for the test.
              (4, "application/vnd.broker.json.v2+json", '{"records": [{"val')]
    df = spark.createDataFrame(bodies, "request_id long, content_type string, body string")
    parsed = PR.parse_requests(df)
    rows = {r.request_id: r for r in PR.record_rows(parsed).collect()}
    assert (rows[1].key, rows[1].value_text) == ("key", "value")
    assert rows[2].value_text == '{"age":25,"name":"n"}'
    assert (rows[3].value_text, rows[3].partition) == ('"text"', 1)
    assert [r.reason for r in parsed.orderBy("request_id").collect()] == [None, None, None, "unreadable_json"]


def test_follower_threshold_and_keywords(spark):
    posts = ['{"id": 1, "user": {"followers_count": 10001}, "text": "Java rocks"}',
             '{"id": 2, "user": {"followers_count": 10000}, "text": "javascript only"}',
             '{"id": 3, "text": "I like SCALA and programming, scala!"}',
             '{"id": 4, "user": {"followers_count": "20000"}, "text": "x"}',
             '{"id": 5, "user": ']
    df = spark.createDataFrame([(p,) for p in posts], "value string")
    kept = [r.value for r in P.followers_over(df).collect()]
    assert kept == [posts[0], posts[3]]
    terms = df.select(P.matching_terms(F.get_json_object("value", "$.text")).alias("t")).collect()
    assert [r.t for r in terms][:4] == [["java"], [], ["programming", "scala"], []]


def test_envelope_round_trip(spark):
    df = spark.createDataFrame([("héllo  ",), ("",), ('quote " and \\ slash',)], "value string")
    wrapped = df.select("value", EV.wrap(F.col("value")).alias("json"))
    back = wrapped.select("value", EV.unwrap(F.col("json")).alias("back")).collect()
    assert all(r.value == r.back for r in back)
    bare = spark.createDataFrame([('"just text"',)], "json string")
    assert bare.select(EV.unwrap(F.col("json"))).first()[0] == "just text"


def test_avro_jobs_need_the_connector(spark, small):
    import pytest

    from logweave.plans import customers
    from logweave.sources.avro import avro_available
    if not avro_available(spark):
        with pytest.raises(RuntimeError):
            customers.write_customer_avro(spark, small)
        return
    written = customers.write_customer_avro(spark, small)
    expected = customers.apply_customer_defaults(spark, small)
    assert sorted(map(tuple, written.select(*expected.columns).collect())) == sorted(
        map(tuple, expected.collect()))


def test_registry_framing_round_trip(spark):
    df = spark.createDataFrame([(2, '{"a": 1}'), (70000, "")], "schema_id long, payload string")
    framed = df.select(S.frame_payload(F.col("schema_id"), F.col("payload")).alias("b"))
    assert framed.first().b[:5] == bytes([0, 0, 0, 0, 2])
    sid, text = S.unframe_payload(F.col("b"))
    assert sorted(map(tuple, framed.select(sid, text).collect())) == [(2, '{"a": 1}'), (70000, "")]


def test_long_avro_strings_are_untagged(spark):
    text = 'quoted \\" text, ' * 60_000
    row = spark.createDataFrame([('{"name": {"string": "' + text + '"}, "age": {"int": 25}}',)], "value string")
    assert row.select(PR.untag_avro_unions(F.col("value"))).first()[0] == '{"name": "' + text + '", "age": 25}'
