"""Credentials in documents, told apart by who owns them.

Patterns find assignments, access keys, long hexadecimal numbers and other
long mixed tokens. A pattern alone can't tell a live credential from an example
that everybody copies. So each candidate's hash is counted over the corpus by
distinct repositories and owners: what several owners have is an example, what
one owner has looks live. Mixed tokens are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
#: Least length of an assigned value.
ASSIGNED = 8

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _found(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` in ``text`` with their places in code points.

    The text between matches and the matches themselves, laid end to end, give
    the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far, x):
        begin = so_far["at"] + F.length(x["between"])
        end = begin + F.length(x["match"])
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("value")))).alias("spans"))

    spans = F.aggregate(F.filter(F.arrays_zip(between.alias("between"), matches.alias("match")), lambda x: x["match"].isNotNull()), start, step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPANS))


def candidates(docs: DataFrame, id_col: str, text_col: str, owner: Column, repository: Column) -> DataFrame:
    """Each row's candidate spans: ``row, doc_id, owner, repository, base, others``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), owner.alias("owner"), repository.alias("repository"),
                       *[_found(text, p, k).alias(KINDS[k]) for k, p in enumerate((ASSIGN, ACCESS, HEX, TOKEN))])
    long_enough = F.filter(F.transform("assign", lambda x: x.withField("value", F.regexp_extract(x["value"], ASSIGN, 2))), lambda x: F.length(x["value"]) >= ASSIGNED)
    rows = rows.withColumn("base", F.array_sort(F.concat(long_enough, "access", "hex")))
    mixed = lambda x: F.regexp_like(x["value"], F.lit("[0-9]")) & F.regexp_like(x["value"], F.lit("[A-Za-z]"))
    free = lambda x: ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return rows.select("row", "doc_id", "owner", "repository", "base", F.filter("token", lambda x: mixed(x) & free(x)).alias("others"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, id_col: str = "doc_id", text_col: str = "text", most_owners: int = 1) -> DataFrame:
    """One row per document with its credential spans.

    ``owner`` and ``repository`` are columns of ``docs`` that say whose a document
    is. Returns ``doc_id`` and ``spans``, an array of ``start`` and ``end`` (code
    points, end exclusive), ``kind`` (see ``KINDS``), ``value``, ``owners``,
    ``repositories`` and ``live`` (at most ``most_owners`` owners have the value).
    Spans of kind ``token`` are listed only if they are live.

    Null and empty texts have no spans. A null owner or repository is one of its
    own. Each row is looked at by itself, so repeated ids and rows stay.
    """
    found = stored(candidates(docs, id_col, text_col, owner, repository), "secret-candidates")
    each = found.select("row", "owner", "repository", F.explode(F.concat("base", "others")).alias("span")).withColumn("hash", F.sha1(F.col("span.value").cast("binary")))
    # Copies are counted once for each repository before anything meets by hash.
    places = each.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    owned = (places.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.join(owned, "hash").withColumn("live", F.col("owners") <= most_owners)
              .filter(F.col("live") | (F.col("span.kind") != KINDS.index("token")))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "span.value", "owners", "repositories", "live"))).alias("spans")))
    named = F.transform(F.coalesce("spans", F.array()), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1).alias("kind"), x["value"].alias("value"),
        x["owners"].alias("owners"), x["repositories"].alias("repositories"), x["live"].alias("live")))
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", named.alias("spans"))
