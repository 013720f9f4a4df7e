"""Secret scan: certain credentials by pattern, uncertain ones only beside their missing part.

A password assignment or a cloud access id is worth reporting wherever it stands. A long
random string, a login name or a service address is not, unless the parts of a usable
credential stand together. Every part is a span of code points; parts of one document are
joined to the nearest complementary part before and after them, and the uncertain ones
stay only when that gap is at most `reach`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import text_key

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:(password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)"
LOGIN = rf"(?i:\b(user(?:name)?|login|account(?:_?id)?|client_?id|access_?key_?id)){_VALUE}[A-Za-z0-9@._+-]{{3,}}"
ENDPOINT = r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]{4,}"""
STRING = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}"

#: Kind, pattern, a cheap test that the text can hold a match, and the role in a credential.
#: The first three are reported always. Runs are maximal, so the minimum lengths of access
#: ids and hex strings can stand in the pattern.
KINDS = (
    ("assign", ASSIGN, r"[:=]", "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", "AKIA", "identifier"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", "[0-9a-f]{24}", "secret"),
    ("login", LOGIN, r"[:=]", "identifier"),
    ("endpoint", ENDPOINT, "://", "endpoint"),
    ("string", STRING, "[0-9]", "secret"),
)
CERTAIN = 3
MIN_VALUE = 6


def _matches(text: Column, order: int, pattern: str, hint: str) -> Column:
    """Matches of one pattern with the length of the text between each and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    rows = F.transform(
        F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between")),
        lambda x, i: F.struct(
            F.lit(order).alias("kind"), i.alias("i"), F.length(x["between"]).alias("gap"), x["found"].alias("value")
        ),
    )
    possible = F.contains(text, F.lit(hint)) if hint[0] not in "[" else text.rlike(hint)
    return F.when(possible & text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,value:string>>"))


def find_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every part found in each document: id, key, kind (position in `KINDS`), begin, until.

    A document without parts keeps one row with NULL in the last three. Rows that repeat
    both id and text count once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text_key(text).alias("key"), text.alias("text"))
    parts = F.concat(*(_matches(F.col("text"), k, p, hint) for k, (_, p, hint, _) in enumerate(KINDS)))
    rows = (
        base.select("id", "key", F.explode_outer(parts).alias("part"))
        .select("id", "key", "part.*")
        .dropDuplicates(["id", "key", "kind", "i"])
    )
    order = Window.partitionBy("id", "key", "kind").orderBy("i")
    before = F.coalesce(F.sum(F.length("value")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("begin", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0)) + before)
    value = F.col("value")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
    holds = (
        F.when(F.col("kind") == 0, F.length(F.regexp_extract(value, ASSIGN, 2)) >= MIN_VALUE)
        .when(F.col("kind") == 5, mixed)
        .otherwise(F.lit(True))
    )
    kept = F.when(F.col("kind").isNotNull() & holds, F.col("kind"))
    return rows.select("id", "key", kept.alias("kind"), "begin", (F.col("begin") + F.length("value")).alias("until"))


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Mark the parts to report: the certain ones, and others with a complement within `reach`.

    Intervals are joined through the nearest part of each role on either side, so a
    document with many parts costs one ordered pass and never all pairs.
    """
    role = F.element_at(F.array(*(F.lit(r) for *_, r in KINDS)), F.col("kind") + 1)
    certain = F.col("kind") < CERTAIN
    parts = parts.withColumn("role", role)
    same = Window.partitionBy("id", "key")
    ahead = same.orderBy("begin", "until", "kind").rowsBetween(Window.unboundedPreceding, -1)
    behind = same.orderBy(F.desc("begin"), F.desc("until"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(test: Column) -> Column:
        last, following = F.max(F.when(test, F.col("until"))).over(ahead), F.min(F.when(test, F.col("begin"))).over(behind)
        return F.coalesce(F.col("begin") - last <= reach, F.lit(False)) | F.coalesce(following - F.col("until") <= reach, F.lit(False))

    def overlaps(test: Column) -> Column:
        last, following = F.max(F.when(test, F.col("until"))).over(ahead), F.min(F.when(test, F.col("begin"))).over(behind)
        return F.coalesce(last > F.col("begin"), F.lit(False)) | F.coalesce(following < F.col("until"), F.lit(False))

    is_secret, is_other = F.col("role") == "secret", F.col("role") != "secret"
    complement = F.when(is_secret, near(is_other)).otherwise(near(is_secret))
    return parts.withColumn("reported", F.when(F.col("kind").isNotNull(), certain | (complement & ~overlaps(certain))))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """One row per document: counts of certain credentials, their digest, and all spans.

    NULL and empty texts hold nothing. Rows that repeat both id and text give one row; a
    NULL id is an id like any other. Other columns of `docs` are ignored.
    """
    parts = link_parts(find_parts(docs, id_col, text_col), reach)
    names = F.array(*(F.lit(k) for k, *_ in KINDS))

    def joined(test: Column) -> Column:
        spans = F.array_sort(F.collect_list(F.when(test, F.struct("begin", "kind", "until"))))
        named = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["begin"], s["until"]))
        return F.array_join(named, ",")

    certain = F.col("kind") < CERTAIN
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{KINDS[k][0]}") for k in range(CERTAIN)]
    return (
        parts.groupBy("id", "key")
        .agg(*counts, F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("reported")).alias("spans"))
        .drop("key")
        .withColumnRenamed("id", id_col)
    )
