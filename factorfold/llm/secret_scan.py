"""Secrets in texts, with the weak parts of a credential linked to one another.

Three kinds of match count wherever they stand: a value assigned to a name such
as "password", an access identifier with its fixed start, and a long run of
hexadecimal digits.  Three others are too common to report alone: user or
client identifiers, opaque mixed strings and endpoint addresses.  They count
only where the parts that complete a credential lie within `scope` characters,
which an interval join over (text, stretch of text) decides.

Every step is a built-in DataFrame function.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorfold.session import materialize

NAMED = r"""(?i:({}))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.{}=-]+)"""
#: Kinds in the order in which spans of one start are listed: the pattern, and strings of which
#: every text that matches it holds one, so that other texts are passed over cheaply.
KINDS = {
    "assign": (NAMED.format("password|passwd|secret|token|api_?key", ""), ":="),
    "access": (r"AKIA[A-Z0-9]{16,}", ["AKIA"]),
    "hex": (r"[0-9a-f]{24,}", ""),
    "account": (NAMED.format("client_?id|access_?key_?id|username|user|login|account", "@"), ":="),
    "opaque": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}", ""),
    "endpoint": (r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]+",
                 ["://"]),
}
BASE = ("assign", "access", "hex")
#: The part of a credential that a kind is, and the parts a weak kind needs nearby.
PART = {"assign": "secret", "hex": "secret", "opaque": "secret",
        "access": "identity", "account": "identity"}
NEEDS = {"account": ["secret"], "opaque": ["identity"], "endpoint": ["identity", "secret"]}
#: An address up to the "@" after its user or its password.  A password may stand without a user.
USER = r"^\w+://[^/?#@]+@"
PASSWORD = r"^\w+://[^/?#@:]*:[^/?#]+@"
#: Least length of the value assigned to a name.
NAMED_KINDS = {"assign": 6, "account": 3}
SCOPE = 200
CHUNK = 1024


def _holds(kind: str, match: Column) -> Column:
    """What a match must keep to besides its pattern: a least length of value, or a mixture."""
    value = F.length(F.regexp_extract(match, KINDS[kind][0], 2)) if kind in NAMED_KINDS else None
    if kind == "opaque":
        return match.rlike("[A-Z]") & match.rlike("[0-9]")
    return match.isNotNull() if value is None else value >= NAMED_KINDS[kind]


def _matches(docs: DataFrame) -> DataFrame:
    """All matches with their places; a text without any has one row whose kind is null.

    A match starts where the text between matches, which `split` returns, and
    the matches before it end.
    """
    text = F.coalesce("text", F.lit(""))

    def matched(pattern: str, signs: str | list[str]) -> Column:
        every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        signed = [text.contains(sign) for sign in signs]
        return F.when(reduce(or_, signed), every) if signed else every

    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"),
                        *[matched(*rule).alias(kind) for kind, rule in KINDS.items()])

    def spans(no: int, kind: str) -> Column:
        between = F.split("text", KINDS[kind][0], -1)
        return F.when(F.size(kind) > 0, F.transform(
            F.arrays_zip(F.col(kind).alias("match"), between.alias("before")),
            lambda x, i: F.struct(
                F.lit(no).alias("no"), i.alias("place"), F.length(x["before"]).alias("gap"),
                F.coalesce(F.length(x["match"]), F.lit(0)).alias("size"),
                _holds(kind, x["match"]).alias("holds"),
                *[(F.length(F.regexp_extract(x["match"], rule, 0)) if kind == "endpoint"
                   else F.lit(0)).alias(name)
                  for name, rule in (("user", USER), ("password", PASSWORD))])))

    every = F.concat(*[F.coalesce(spans(no, kind), F.array())
                       for no, kind in enumerate(KINDS)])
    rows = found.select("row", "doc_id", F.xxhash64("text").alias("digest"),
                        F.explode_outer(every).alias("m")).select("row", "doc_id", "digest", "m.*")
    so_far = Window.partitionBy("row", "no").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
            .withColumn("no", F.when(F.col("holds"), F.col("no")))
            .select("row", "doc_id", "digest", "no", "start", "end", "user", "password"))


def _completed(matches: DataFrame, scope: int) -> DataFrame:
    """The weak matches (row, no, start) that have every part they need within `scope`.

    A part that ends before the match, or starts after it, is met in the
    stretch of text where that end or start lies.  A stretch holds few matches,
    since every match has a least length, so no row meets more than a few.  Parts inside
    an endpoint address complete it too, as do the user and password in front of its "@".
    """
    order = list(KINDS)
    part = F.create_map(*[x for k, v in PART.items() for x in (F.lit(order.index(k)), F.lit(v))])
    needs = F.create_map(*[x for k, v in NEEDS.items()
                           for x in (F.lit(order.index(k)), F.array(*map(F.lit, v)))])
    cell = lambda at: F.floor(at / scope)
    edge = lambda side, at, c: F.struct(F.lit(side).alias("side"), at.alias("at"), c.alias("cell"))
    start, end = F.col("start"), F.col("end")
    logins = matches.filter("user > 0 or password > 0").select("row", "start", F.inline(F.array(
        F.struct(F.lit("identity").alias("part"), F.greatest("user", "password").alias("size")),
        F.struct(F.lit("secret").alias("part"), F.col("password").alias("size"))))).filter(
        "size > 0").select("row", "part", "start", (start + F.col("size")).alias("end"))
    parts = matches.select("row", part[F.col("no")].alias("part"), "start", "end").filter(
        "part is not null").union(logins).select("row", "part", F.inline(F.array(
            edge("before", end, cell(end)), edge("after", start, cell(start)))))
    weak = matches.withColumn("needs", needs[F.col("no")]).filter("needs is not null")
    inside = F.when(F.col("no") == order.index("endpoint"), end - start).otherwise(F.lit(0))
    cells = lambda side, at, first, last: F.transform(
        F.sequence(first, last), lambda c: edge(side, at, c))
    wanted = weak.select("row", "no", "start", F.size("needs").alias("n"),
                         F.explode("needs").alias("part"), "end", inside.alias("inside")).select(
        "row", "no", "n", "part", "inside", F.col("start").alias("key"), F.inline(F.concat(
            cells("before", start, cell(start) - 1, cell(start + F.col("inside"))),
            cells("after", end, cell(end - F.col("inside")), cell(end) + 1))))
    gap = F.when(F.col("w.side") == "before", F.col("w.at") - F.col("p.at")).otherwise(
        F.col("p.at") - F.col("w.at"))
    near = [F.col(f"w.{c}") == F.col(f"p.{c}") for c in ("row", "part", "side", "cell")]
    met = wanted.alias("w").join(parts.alias("p"), [*near, gap.between(-F.col("w.inside"), scope)], "left_semi")
    return (met.groupBy("row", "no", "key", "n").agg(F.countDistinct("part").alias("met"))
            .filter("met = n").select("row", "no", F.col("key").alias("start")))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every text of `docs` (doc_id, text), by code point, end exclusive.

    Returns row (a number of the input row), doc_id, digest (of the text), no
    (the kind's place in KINDS), start, end.  A text without secrets, an empty or
    a null one has one row with no span.
    """
    matches = materialize(_matches(docs.select("doc_id", "text")))
    strong = F.col("no") < len(BASE)
    linked = matches.join(_completed(matches, scope), ["row", "no", "start"], "left_semi")
    matches, linked = (rows.select(
        "row", "doc_id", "digest", "no", "start", "end") for rows in (matches, linked))
    whole = Window.partitionBy("row")
    found = matches.filter(strong | F.col("no").isNull()).unionByName(linked)
    return (found.union(matches.filter(~strong).select(
        "row", "doc_id", "digest", F.lit(None).cast("int"), "start", "end"))
        .withColumn("any", F.count("no").over(whole))
        .withColumn("nth", F.row_number().over(whole.orderBy("no", "start")))
        .filter("no is not null or any = 0 and nth = 1")
        .select("row", "doc_id", "digest", "no",
                *[F.when(F.col("no").isNotNull(), F.col(c)).alias(c) for c in ("start", "end")]))


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """For every row of `docs`, how many secrets of each base kind it has, and all spans.

    `spans` lists kind:start:end in order of start, then kind; base_sha256 is the
    SHA-256 of the same list with only the base kinds.  A text's list is as long
    as its secrets are many.
    """
    names = F.array(*map(F.lit, KINDS))
    item = F.when(F.col("no").isNotNull(), F.struct("start", "no", "end"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", names[s["no"]], s["start"], s["end"])), ",")
    grouped = find_secrets(docs, scope).groupBy("row", "doc_id").agg(
        *[F.count_if(F.col("no") == i).alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.array_sort(F.collect_list(item)).alias("spans"))
    base = F.filter("spans", lambda s: s["no"] < len(BASE))
    return grouped.select("doc_id", *[f"n_{kind}" for kind in BASE],
                          F.sha2(listed(base), 256).alias("base_sha256"),
                          listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", scope: int = SCOPE) -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; all other columns are kept.

    Overlapping secrets share one mask.  Null texts stay null.
    """
    before = Window.partitionBy("row").orderBy("start", "no").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = (find_secrets(docs, scope).filter("no is not null")
             .withColumn("clear", F.coalesce(F.max("end").over(before), F.lit(0)))
             .groupBy("row", "doc_id", "digest")
             .agg(F.array_sort(F.collect_list(F.struct("start", "clear", "end"))).alias("spans"))
             .groupBy(F.col("doc_id").alias("id"), "digest")
             .agg(F.any_value("spans").alias("spans")))
    text = F.col("doc.text")

    def cut(start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        part = F.slice("chunks", first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(part, ""), (start % CHUNK + 1).cast("int"),
                           (end - start).cast("int"))

    pieces = F.transform("spans", lambda s: F.when(
        s["start"] >= s["clear"], F.concat(cut(s["clear"], s["start"]), F.lit(mask)))
        .otherwise(F.lit("")))
    tail = cut(F.array_max(F.transform("spans", lambda s: s["end"])), F.length(text).cast("long"))
    masked = F.when(F.col("spans").isNull(), text).otherwise(
        F.concat(F.array_join(pieces, ""), tail))
    # the columns of `docs` stay in a struct, so that none can clash with a name used here
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("digest"))
    return (rows.join(spans, same, "left")
            .withColumn("chunks", F.when(F.col("spans").isNotNull(), F.regexp_extract_all(
                text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))))
            .select(*[masked.alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
                      for c in docs.columns]))
