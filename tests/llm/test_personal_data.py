"""Personal data (all made up for the tests): base spans against a plain Python search."""

import re

from pyspark.sql import functions as F

from canvass.llm.personal_data import KINDS, personal_data, redact, spans_as_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def plain_spans(text):
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind in KINDS for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0])
    )


TEXTS = [
    None,
    "",
    "no data, 2024 only",
    "😀 a@b.c_x@d.e and x.y@mail-1.example.com, not a@b or @c.d",
    "1.2.3.4 and 1.2.3.4.5.6.7.8, 256.1.1.1, 001.002.003.004, 99999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111",
    "+1 (212) 555-0100, +49 30 1234567, +1 2, +1234567890123456",
    "1 " * 20_000,
    "a" * 50_000 + "@",
    "né +1 (212) 555-0100 4111111111111111 a@b.co",
]


def test_base_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*TEXTS, TEXTS[-1]])], "doc_id long, text string, base string")
    got = personal_data(docs).select("doc_id", spans_as_text(F.col("base")).alias("base"), "added").collect()
    assert {r.doc_id: r.base for r in got} == {i: plain_spans(t) for i, t in enumerate([*TEXTS, TEXTS[-1]])}


def test_disguised_data_is_added_and_clean_text_left_alone(spark):
    rows = [(i, f"word {i} write to person.{i}@mail{i % 7}.example.com or tel +1 (212) 555-{1000 + i} now, by 2024-10-{10 + i % 19} 12:30, part 1.{i % 9}.{i % 5}.x") for i in range(400)]
    rows += [(1000, "write to person.7 (at) mail.example (dot) com today"), (1001, "plain words, by 2024-10-17 11:30, page 12")]
    found = {r.doc_id: r.added for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in found[1000]] == ["email"] and not found[1001]


def test_many_disguised_addresses_are_all_added(spark):
    rows = [(i, f"write to person.{i}@mail{i % 7}.example.com now, by 2024-10-{10 + i % 19} 12:30") for i in range(400)]
    rows += [(1000 + i, f"write to other.{i} (at) mail{i % 7}.example (dot) com now") for i in range(200)]
    found = {r.doc_id: r.added for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.kind for s in found[1000 + i]] == ["email"] for i in range(200))


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "mail a@b.co or +1 212 555 0100.")], "doc_id long, text string")
    both = docs.join(personal_data(docs), "doc_id")
    assert both.select(redact(F.col("text"), F.col("base")).alias("t")).first().t == "mail [email] or [phone]."
