"""Finding credentials in texts, and linking the parts of those given in pieces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.frames import quoted, saved, table

# In the order used for spans that start together.
KINDS = ["assign", "access", "hex", "secret", "identifier", "endpoint"]
# Parts of one credential lie at most this many characters apart.
SCOPE = 200

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind: pattern, the group whose length counts, and its least length.
STRONG = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))" + _ASSIGNED, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Labels start a word, also after an underscore (DB_USER) or as a capital within it (dbUser).
_LABEL = r"(?:(?<![\p{L}\p{N}])|(?<=\p{Ll})(?=\p{Lu}))"
# The value of a key or password: a whole PEM block too, but no service address.
_HELD = (r"""["']?\x20*[:=]\x20*["']?(?![A-Za-z:]+://)"""
         r"(-----BEGIN\x20[^-]+-----[\s\S]+?-----END\x20[^-]+-----|[A-Za-z0-9+/_.=-]+)")
WEAK = {
    "secret": (_LABEL + r"(?i:(secret_?access_?key|secret_?key|private_?key|passphrase|pwd|pass))" + _HELD, 2, 1),
    "identifier": (_LABEL + r"(?i:(user|user_?name|user_?id|login|client_?id|access_?key_?id))" + _ASSIGNED, 2, 3),
    "endpoint": (r"(?i:\b(https?|ftp|sftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp))://([A-Za-z0-9._~:/?#@%+=&-]+)", 2, 4),
}
# What the parts of a credential are: a secret needs something that says where or for whom it holds.
ROLES = {"assign": "secret", "hex": "secret", "secret": "secret", "access": "identifier",
         "identifier": "identifier", "endpoint": "endpoint"}


def _matches(text: Column, pattern: str, group: int, kind: str) -> Column:
    """All leftmost matches that don't overlap, as kind, start, end and the length of a group."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text between matches gives their places.
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    pieces = F.zip_with(between, F.arrays_zip(whole.alias("whole"), value.alias("value")), lambda gap, m: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(m["whole"]).alias("length"), F.char_length(m["value"]).alias("value")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:int>>)")

    def shifted(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + by).alias("start"),
                                                     (s["end"] + by).alias("end"), s["value"].alias("value")))

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + p["length"]).alias("end"), p["value"].alias("value"))
        return F.struct((start + p["length"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def join(done: Column, block: Column) -> Column:
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], shifted(block["spans"], done["at"])).alias("spans"))

    def blocks(all_pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_pieces))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_pieces), size), lambda i: F.slice(all_pieces, i, size))

    # Each step copies the spans so far. Placing blocks first keeps that small for texts with very many matches.
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.flatten(F.transform(F.array(pieces), lambda p: F.aggregate(
        F.transform(blocks(p), lambda block: F.aggregate(block, start, add)), start, join, lambda done: done["spans"])))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def find_credentials(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``credential_spans`` (kind, start, end), ordered by start and kind, to each row.

    Long assigned values, access key ids and long hexadecimal strings count by
    themselves. A short assigned value, the value of a label such as "pwd" or
    "private_key", a user or client id, or a service address counts only near
    complementary parts: a secret needs an identifier
    or an endpoint within SCOPE characters, an identifier needs a secret, and an
    endpoint needs both. A null or empty text has no spans. ``keep`` names the
    columns to carry along (default: all).
    """
    kept = [c for c in (keep or docs.columns) if c != "credential_spans"]
    text = F.coalesce(F.col(quoted(text_column)), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row "), *[F.col(quoted(c)).alias(f"kept {i}") for i, c in enumerate(kept)],
                       *[_matches(text, pattern, group, kind).alias(kind) for kind, (pattern, group, _) in (STRONG | WEAK).items()])
    strong = F.concat(*[F.filter(kind, _at_least(least)) for kind, (_, _, least) in STRONG.items()])
    short = F.transform(F.filter("assign", lambda s: s["value"] < STRONG["assign"][2]), lambda s: s.withField("kind", F.lit("secret")))
    weak = F.concat(short, *[F.filter(kind, _at_least(least)) for kind, (_, _, least) in WEAK.items()])
    rows = saved(rows.select("row ", *[f"`kept {i}`" for i in range(len(kept))], strong.alias("strong"), weak.alias("weak")), "credentials")
    linked = _linked(rows).groupBy("row ").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    order = F.expr("(a, b) -> cast(CASE WHEN a.start != b.start THEN a.start - b.start ELSE "
                   + " - ".join(f"array_position(array({', '.join(map(repr, KINDS))}), {x}.kind)" for x in "ab") + " END as int)")
    plain = F.transform("strong", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = rows.join(linked, "row ", "left").withColumn("found", F.when(F.col("linked").isNull(), plain).otherwise(F.concat(plain, "linked")))
    return joined.select(*[F.col(f"`kept {i}`").alias(c) for i, c in enumerate(kept)],
                         F.call_function("array_sort", F.col("found"), order).alias("credential_spans"))


def _at_least(length: int):
    return lambda span: span["value"] >= length


def _linked(rows: DataFrame) -> DataFrame:
    """Weak parts with complementary parts in scope: an interval join within each text."""
    role = reduce(lambda made, kind: made.when(F.col("kind") == kind, ROLES[kind]), list(ROLES)[1:],
                  F.when(F.col("kind") == "assign", ROLES["assign"]))
    parts = rows.filter(F.size("weak") > 0).select("row ", F.inline(F.concat("strong", "weak"))).withColumn("role", role)
    weak = (parts.filter(F.col("kind").isin("secret", "identifier", "endpoint"))
            .withColumn("cell", F.explode(F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE)))))
    near = parts.select("row ", F.col("start").alias("other_start"), F.col("end").alias("other_end"), F.col("role").alias("other"),
                        F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))).alias("cell"))
    met = (weak.join(near, ["row ", "cell"])
           .filter((F.col("role") != F.col("other")) & (F.col("other_start") <= F.col("end") + SCOPE) & (F.col("other_end") >= F.col("start") - SCOPE))
           .groupBy("row ", "kind", "start", "end", "role").agg(F.collect_set("other").alias("others")))
    return met.filter(((F.col("role") == "secret")
                       | (F.col("role") == "identifier") & F.array_contains("others", "secret")
                       | (F.size("others") == 2)))


def credential_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in all ``documents``: counts, all spans, and a digest of the self-evident ones."""
    found = find_credentials(table(spark, source_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *[F.size(F.filter("credential_spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in STRONG],
                        F.sha2(_listed(F.filter("credential_spans", lambda s: s["kind"].isin(list(STRONG)))), 256).alias("base_sha256"),
                        _listed(F.col("credential_spans")).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
