"""Secrets: certain kinds against regular expressions, weak kinds by example.

Every credential here is made up for the test.
"""

from __future__ import annotations

from factorfold.llm.secret_scan import secret_spans


def _kinds(spark, text: str) -> list[str]:
    row = secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    return [s.split(":")[0] for s in row.spans.split(",") if s]


def test_weak_parts_count_only_near_what_completes_them(spark):
    opaque, gap = "Ab3" * 12, " ." * 150
    assert _kinds(spark, "user: bob99 and password: hunter22") == ["account", "assign"]
    assert _kinds(spark, f"user: bob99 {gap} password: hunter22") == ["assign"]
    assert _kinds(spark, f"password: hunter22 {gap} user: bob99") == ["assign"]
    assert _kinds(spark, opaque) == []
    assert _kinds(spark, f"login: alice {opaque}") == ["account", "opaque"]
    assert _kinds(spark, "https://example.com/x user: bob99") == []
    assert _kinds(spark, f"https://example.com/x user: bob99 key {opaque}") == [
        "endpoint", "account", "opaque"]


def test_parts_inside_an_address_complete_it(spark):
    assert sorted(_kinds(spark, "https://host/x?client_id=abc&secret=xyz12345")) == [
        "account", "assign", "endpoint"]
    assert _kinds(spark, "postgres://admin:S3cretPass@db.example.com/app") == ["endpoint"]
    assert _kinds(spark, "redis://:S3cretPass@cache.example.com") == ["endpoint"]
    assert _kinds(spark, "https://example.com:8080/x?to=bob@example.com") == []
    assert _kinds(spark, "ftp://bob@example.com/" + "x/" * 300 + "?secret=xyz12345") == [
        "endpoint", "assign"]
