"""Find credentials in text and tell live-looking ones from copied examples.

A credential that many owners have is an example from some documentation; one
that a single owner has looks live, unless it stands in many repositories: then it
may as well be that owner's own example.  Candidates are therefore counted over the
whole corpus by the repositories and owners in which their value occurs.
Everything here is DataFrame functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import saved

#: Kind, pattern, the group that holds the credential, and the fewest characters of that group.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Formats with a prefix of their own; kept unless they are copied widely.
ADDED_KINDS = [
    ("issued", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
    ("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
]
#: From this many owners on, a credential is a copied example.
EXAMPLE_OWNERS = 3
#: From this many repositories of a single owner on, a credential no longer looks live.
MANY_REPOSITORIES = 10

#: Matches whose lengths are summed up together.
RUN = 128

_SPANS = "array<struct<start:int,kind_rank:int,end:int,kind:string,value:bigint>>"


def spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, end (in characters, end exclusive) and hashed value of each match of one kind.

    The text between matches and the matches themselves alternate, so running lengths give
    the places.  Lengths are summed up within runs of RUN matches, then over the runs: growing
    one array for all matches would take time by the square of their number.
    """
    pieces = F.transform(F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("match"),
        F.length(p["value"]).alias("size"), F.xxhash64(p["value"]).alias("value")))
    none = F.array().cast(_SPANS)

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["match"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("kind_rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["value"].alias("value"))
        found = F.when(piece["size"] >= least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], found).alias("spans"))

    def in_runs(every: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(every), F.lit(RUN)), lambda first: F.slice(every, first, F.lit(RUN)))
        return F.transform(runs, lambda run: F.aggregate(run, F.struct(F.lit(0).alias("at"), none.alias("spans")), add))

    def joined(runs: Column) -> Column:
        begins = F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")), lambda s, run: F.struct(
            (s["at"] + run["at"]).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")), lambda s: s["all"])
        return F.flatten(F.zip_with(runs, begins, lambda run, begin: F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + begin).alias("start"), s["kind_rank"].alias("kind_rank"), (s["end"] + begin).alias("end"),
            s["kind"].alias("kind"), s["value"].alias("value")))))

    # Each step takes its array as a variable, so that it is computed once.
    placed = F.transform(F.transform(F.array(pieces), in_runs), joined)[0]
    return F.when(text.rlike(pattern), placed).otherwise(none)


def ownership(candidates: DataFrame) -> DataFrame:
    """For each ``value``: in how many repositories and with how many owners it occurs."""
    places = candidates.select("value", "owner", "repository").distinct()
    return (places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 repository_column: str = "doc_id", owner_column: str = "source") -> DataFrame:
    """``id`` and ``secrets`` of each row: an array of spans sorted by start, then kind.

    Each span has ``start``, ``end``, ``kind``, ``repositories``, ``owners`` and
    ``status``: ``example`` from EXAMPLE_OWNERS owners on, ``repeated`` with a single owner
    and MANY_REPOSITORIES repositories or more, ``live`` with a single owner and fewer,
    else ``shared``.  Spans of ADDED_KINDS are dropped when they are examples.  A
    repository belongs to its owner, so equal names under two owners are two
    repositories; null names count as one.  Null and empty texts have no secrets, and
    repeated rows come out as often as they went in.
    """
    text = F.coalesce(docs[f"`{text_column}`"], F.lit(""))
    every = [spans_of(text, rank, *kind) for rank, kind in enumerate(KINDS + ADDED_KINDS)]
    scanned = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), docs[f"`{id_column}`"].alias("id"),
        docs[f"`{repository_column}`"].alias("repository"), docs[f"`{owner_column}`"].alias("owner"),
        F.concat(*every).alias("spans")), "secrets")
    candidates = scanned.select("row", "repository", "owner", F.explode("spans").alias("span")).select(
        "row", "repository", "owner", "span", F.col("span.value").alias("value"))
    status = (F.when(F.col("owners") >= EXAMPLE_OWNERS, "example")
              .when(F.col("owners") > 1, "shared")
              .when(F.col("repositories") >= MANY_REPOSITORIES, "repeated").otherwise("live"))
    judged = candidates.join(ownership(candidates), "value").withColumn("status", status).filter(
        (F.col("span.kind_rank") < len(KINDS)) | (F.col("status") != "example"))
    # Spans of one text meet again here; their number is bounded by its length.
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "span.start", "span.kind_rank", "span.end", "span.kind", "repositories", "owners", "status"))).alias("found"))
    return scanned.select("row", "id").join(by_row, "row", "left").select(
        "id", F.coalesce("found", F.array()).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with its source as the owner."""
    secrets = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("secrets", lambda s: s["kind_rank"] < len(KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(field: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")

    return secrets.select(
        F.col("id").alias("doc_id"), *[count("kind", kind).alias(f"n_{kind}") for kind, *_ in KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        count("status", "live").alias("n_live"), count("status", "example").alias("n_example"),
        count("status", "repeated").alias("n_repeated"))
