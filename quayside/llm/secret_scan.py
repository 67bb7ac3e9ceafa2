"""Credentials in texts, told from copied examples by who owns them.

Fixed patterns find assignments such as ``password = ...``, access key ids and
long hexadecimal keys.  Wider patterns propose further credentials.  Over the
whole corpus, each candidate's hash is counted by the distinct repositories and
owners it appears in: a value that several owners share is an example that was
copied, a random-looking value of a single owner is likely a live credential.
Proposals of that sort are added to what the fixed patterns found.

Only DataFrame functions are used, and candidates leave the texts as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import free_name, join_spread, materialize, read_table

KINDS = ("assign", "access", "hex")
# Owners from which on a value counts as a copied example.
COPIED_OWNERS = 2
# Distinct characters that a random-looking value has at least.
LIVE_CHARACTERS = 8

_NAMES = "(?:password|passwd|secret|token|api_?key)"
_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The last two keep to the lengths that count: their runs are taken whole, so no shorter match hides a longer one.
FIXED = (rf"(?i:{_NAMES}){_ASSIGNED}", "AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}")
LEAST_VALUE = 6
PROPOSED = (
    rf"(?i:pwd|passphrase|credentials?|auth|bearer|(?:private|access|signing|encryption|account)[_-]?key){_ASSIGNED}",
    "(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_live_|AIza|ASIA)([A-Za-z0-9_-]{16,})",
    "(?<![0-9A-Za-z])([0-9A-F]{24,})(?![0-9A-Za-z])",
)


def _cut(text: Column, kind: int, fixed: bool) -> Column:
    """Array of (kind, fixed, before, length, value): each match, with the characters since the one before."""
    pattern = F.lit((FIXED if fixed else PROPOSED)[kind])
    groups = 0 if fixed and kind else 1
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(groups)).alias("value"))
    found = F.filter(parts, lambda x: x["match"].isNotNull())
    return F.transform(found, lambda x: F.struct(
        F.lit(kind).alias("kind"), F.lit(fixed).alias("fixed"), F.length(x["before"]).alias("before"), F.length(x["match"]).alias("length"),
        F.when(F.length(x["value"]) >= LEAST_VALUE, F.unhex(F.sha2(x["value"], 256))).alias("secret"),
        _looks_random(x["value"]).alias("random")))


def _looks_random(value: Column) -> Column:
    varied = F.size(F.array_distinct(F.split(value, ""))) >= LIVE_CHARACTERS
    return varied & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, plus ``found``: all matches of all patterns."""
    text = F.coalesce(text_col, F.lit(""))
    cut = [_cut(text, kind, fixed) for fixed in (True, False) for kind in range(len(KINDS))]
    return docs.withColumn("found", F.concat(*cut)).drop(text_col)


def located(scanned: DataFrame, row_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per candidate with its ``start`` and ``end`` in code points, end exclusive."""
    rows = scanned.select(F.col(row_col).alias("row"), F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
                          F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), F.posexplode("found").alias("place", "match"))
    upto = Window.partitionBy("row", "match.kind", "match.fixed").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.before") + F.col("match.length")).over(upto)
    return rows.withColumn("end", end).where("match.secret is not null").select(
        "row", "repository", "owner", "match.kind", "match.fixed", "match.secret", "match.random",
        (F.col("end") - F.col("match.length")).alias("start"), "end")


def ownership(found: DataFrame) -> DataFrame:
    """(secret, repositories, owners): how many distinct ones hold each value, over the whole corpus."""
    return found.groupBy("secret").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    parts = F.transform(F.sort_array(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string")))
    return F.array_join(parts, ",")


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "repository", owner_col: str = "owner") -> DataFrame:
    """``docs`` without the text, plus ``secrets``: an array of the credentials found in each row.

    Each has kind (its place in KINDS), start, end, whether a fixed pattern found
    it, the numbers of repositories and owners that hold its value, and ``live``:
    a random-looking value of a single owner.  What fixed patterns find is always
    listed, proposals only if live.  Spans of different patterns may overlap.  A
    null text has none; rows without a repository or owner share an unnamed one.
    """
    row, secrets = free_name(docs, "row"), free_name(docs, "secrets")
    scanned = materialize(scan(docs.withColumn(row, F.monotonically_increasing_id()), text_col), "secret-scan")
    found = materialize(located(scanned.where(F.size("found") > 0), row, repository_col, owner_col), "secrets")
    owned = join_spread(found, ownership(found), "secret", "row")
    live = F.col("random") & (F.col("owners") < COPIED_OWNERS)
    listed = owned.withColumn("live", live).where("fixed or live").groupBy(F.col("row").alias(row)).agg(
        F.collect_list(F.struct("start", "kind", "end", "fixed", "repositories", "owners", "live")).alias(secrets))
    none = F.expr("array()").cast(listed.schema[secrets].dataType)
    return scanned.drop("found").join(listed, row, "left").withColumn(secrets, F.coalesce(secrets, none)).drop(row)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; a document's source is its owner, and each document a repository.

    The counts and ``base_sha256`` cover the fixed patterns, ``spans`` all
    credentials as kind:start:end.  ``n_live`` counts those of a single source,
    ``n_copied`` those that several sources share.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", F.col("doc_id").alias("repository"))
    found = find_secrets(docs, repository_col="repository", owner_col="source")
    fixed = F.filter("secrets", lambda x: x["fixed"])
    counts = [F.size(F.filter(fixed, lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"),
                        F.size(F.filter("secrets", lambda x: x["owners"] >= COPIED_OWNERS)).cast("long").alias("n_copied"))
