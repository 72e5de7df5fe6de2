"""Credentials in texts, told apart by how widely each one is spread.

Patterns find candidates; a corpus-wide count then tells for every candidate
hash how many owners and repositories hold it. A value that several owners or
many repositories share is an example copied around. One that stays with its
owner is taken for live if it is an access key or has many different
characters. The count also finds credentials that stand bare in a text: long
tokens that look random, and values that another text assigns. Everything here
is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlass.llm.stored import stored
from windlass.sources.tables import read_table

KEYWORDS = r"[PpSsTtAa](?i:assword|asswd|ecret|oken|pi_?key)"
#: Kind, pattern, group that holds the value, least length of that value. A
#: match whose value is shorter still uses up its characters.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]+)", 1, 24),
    ("bare", r"([A-Za-z0-9+/_=-]{12,}+)", 1, 12),
)
ACCESS, BARE = ([name for name, *_ in KINDS].index(x) for x in ("access", "bare"))
#: True of every text with a finding of the kind, and quicker to test.
HINTS = (KEYWORDS + r"""["']?\x20*[:=]""", r"AKIA[A-Z0-9]{16}", r"[0-9a-f]{24}", r"[A-Za-z0-9+/_=-]{12}")

#: A value that this many owners or repositories hold is a copied example.
COPIED_OWNERS, COPIED_REPOSITORIES = 3, 10
#: A live value has at least this many different characters, unless it is an access key.
LIVE_CHARACTERS = 8
#: Names with dots, as in ``request.headers``, are code.
CODE = r"^[A-Za-z_]+([.][A-Za-z_]+)+$"
#: A bare token that no text assigns must have this length and mix capitals, small letters and digits.
BARE_CHARACTERS = 20
MASK = "[credential]"

_FINDING = "array<struct<kind:int,nth:int,gap:int,size:int,value:string>>"


def _matches(text: Column, kind: int) -> Column:
    """All matches of a kind in text order: the gap before each, its size and value.

    Splitting at the pattern gives the gaps, whose lengths place the matches.
    """
    _, pattern, group, _ = KINDS[kind]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    rows = F.transform(
        F.filter(parts, lambda x: x["match"].isNotNull()),
        lambda x, i: F.struct(F.lit(kind), i, F.length(x["gap"]), F.length(x["match"]), x["value"]),
    ).cast(_FINDING)
    return F.when(text.rlike(HINTS[kind]), rows).otherwise(F.array().cast(_FINDING))


def _mark() -> Column:
    return F.xxhash64("doc_id", "text")


def findings(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Scan ``docs`` (doc_id, text) once: (one row per document, one per finding).

    A finding has row, kind, start and end (code points, end exclusive), value
    (which ends there too), owners and repositories (how many hold the value),
    and verdict: ``copied``, ``live`` or ``weak``. Equal values count as one
    whatever their kind. Bare tokens are findings only if live and apart from
    all others. Null owners or repositories count as one of their own each.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _mark().alias("mark"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            F.concat(*(_matches(text, k) for k in range(len(KINDS)))).alias("found"),
        ),
        "secrets",
    )
    in_text = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(n) for *_, n in KINDS)), F.col("kind") + 1)
    bare = F.col("kind") == BARE
    spans = (
        scanned.select("row", "owner", "repository", F.inline("found"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_text))
        .withColumn("start", F.col("end") - F.col("size"))
        .where((F.length("value") >= least) & (~bare | (F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))))
    )
    by_start = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(~bare, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(~bare, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    varied = (F.size(F.array_distinct(F.split("value", ""))) >= LIVE_CHARACTERS) & ~F.col("value").rlike(CODE)
    spans = stored(
        spans.withColumn("apart", apart).where(~bare | F.col("apart"))
        .select("row", "owner", "repository", "kind", "start", "end", "value", F.sha2("value", 256).alias("hash"), varied.alias("varied")),
        "secrets",
    )
    spread = stored(
        spans.groupBy("hash", "owner", "repository").agg(F.max(~bare).alias("named"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"), F.max("named").alias("named"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.max("named").alias("named")),
        "secrets",
    )
    random = (F.length("value") >= BARE_CHARACTERS) & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[a-z]")
    verdict = (
        F.when((F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES), "copied")
        .when((F.col("varied") & (~bare | F.col("named") | random)) | (F.col("kind") == ACCESS), "live")
        .otherwise("weak")
    )
    judged = spans.join(spread, "hash").select(
        "row", "kind", "start", "end", "value", "owners", "repositories", verdict.alias("verdict")
    )
    return scanned.select("row", "doc_id", "mark"), judged.where(~bare | (F.col("verdict") == "live"))


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document with its credentials.

    n_assign, n_access and n_hex count the findings of these kinds, and
    base_sha256 is the digest of their list ``kind:start:end`` by start, then
    kind. spans lists all findings so, bare ones included. n_live and n_copied
    count verdicts, live_spans lists the live ones. A null text counts as empty;
    repeated rows each come back.
    """
    rows, found = findings(docs, owner, repository)
    names = F.array(*(F.lit(k) for k, *_ in KINDS))

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(
            F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ","
        ), F.lit(""))

    span = F.struct("start", "kind", "end")
    by_row = found.groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, (name, *_) in enumerate(KINDS)),
        F.count_if(F.col("verdict") == "live").alias("n_live"),
        F.count_if(F.col("verdict") == "copied").alias("n_copied"),
        F.sort_array(F.collect_list(span)).alias("all"),
        F.sort_array(F.collect_list(F.when(F.col("verdict") == "live", span))).alias("live"),
    )
    counts = [f"n_{name}" for name, *_ in KINDS]
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts[:BARE]),
        F.sha2(listed(F.filter("all", lambda x: x["kind"] != BARE)), 256).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*counts[BARE:], "n_live", "n_copied")),
        listed(F.col("live")).alias("live_spans"),
    )


def masked(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with the value of every live finding replaced by a mask, just where it was found.

    Only texts with a candidate are shuffled; all others pass through.
    """
    rows, found = findings(docs, owner, repository)
    value = F.struct((F.col("end") - F.length("value")).cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    live = stored(
        rows.join(found.where("verdict = 'live'"), "row")
        .groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set(value)).alias("spans"))
        .toDF("live_doc", "live_mark", "live_spans"),
        "secrets",
    )
    suspect = F.coalesce(F.col("text").rlike("|".join(HINTS)), F.lit(False))
    some = docs.where(suspect)
    joined = some.join(live, some["doc_id"].eqNullSafe(live["live_doc"]) & (_mark() == live["live_mark"]), "left")
    text, start = some["text"], F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def mask(done: Column, span: Column) -> Column:
        # A span inside the one before it is already masked.
        apart = span["start"] >= done["at"]
        kept = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(
            F.when(apart, F.concat(done["text"], kept, F.lit(MASK))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate(live["live_spans"], start, mask, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    columns = (F.coalesce(clean, text).alias("text") if c == "text" else some[f"`{c}`"] for c in docs.columns)
    return docs.where(~suspect).unionByName(joined.select(*columns))


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents; a source is an owner, a document one of its repositories."""
    return scan(read_table(spark, root, "documents"))
