"""Finding benchmark passages in training documents by winnowed word fingerprints."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.frames import quoted, saved, table

# A shared passage of this many words is always found.
SPAN = 10
# Words in a fingerprint. Of every SPAN - GRAM + 1 neighbouring fingerprints the least one is kept.
GRAM = 5
# Bits of the filter that documents are tested with before any row is exchanged.
FILTER_BITS = 1 << 16


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _kept(hashes: Column, at: Column, window: int) -> Column:
    """Whether a hash is the least of some window of neighbours."""
    if window == 1:
        return F.lit(True)
    starts = F.sequence(F.greatest(at - (window - 1), F.lit(0)), F.least(at, F.size(hashes) - window))
    return F.array_max(F.transform(starts, lambda s: F.array_min(F.slice(hashes, s + 1, window)))) == hashes[at]


def _fingerprints(rows: DataFrame, span: int, test=None) -> DataFrame:
    """Replace ``found`` by itself plus the kept fingerprints for spans of one length.

    Each carries its words and those next to it that a span around it can hold.
    """
    gram = min(GRAM, span) if span == SPAN else span
    around = span - gram
    words, hashes = F.col("words"), F.col("hashes")
    hashed = rows.withColumn("hashes", F.when(F.size(words) >= span, F.transform(
        _positions(F.size(words) - (gram - 1)), lambda p: F.xxhash64(F.slice(words, p + 1, gram))))
        .otherwise(F.array().cast("array<bigint>")))
    picked = hashed.withColumn("at", F.filter(_positions(F.size(hashes)), lambda p: (
        _kept(hashes, p, around + 1) if test is None else test(hashes[p]) & _kept(hashes, p, around + 1))))
    made = F.transform("at", lambda p: F.struct(
        F.lit(span).alias("span"), hashes[p].alias("hash"), p.alias("at"), F.slice(words, p + 1, gram).alias("gram"),
        F.reverse(F.slice(words, F.greatest(p - around, F.lit(0)) + 1, F.least(p, F.lit(around)))).alias("before"),
        F.slice(words, p + 1 + gram, around).alias("after")))
    return picked.withColumn("found", F.concat("found", made) if "found" in rows.columns else made).drop("hashes", "at")


def _same(a: str, b: str) -> Column:
    """How many leading words two lists have in common."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(equal, False).cast("int")
    return F.when(first == 0, F.size(equal)).otherwise(first - 1)


def _filter(prints: DataFrame):
    """A test of fixed size that every hash of ``prints`` passes and most others fail."""
    bit = F.pmod("hash", F.lit(FILTER_BITS)).cast("int")
    rows = (prints.select(F.shiftright(bit, 6).alias("part"), F.expr(f"shiftleft(1L, cast(pmod(hash, {FILTER_BITS}) as int) & 63)").alias("bits"))
            .groupBy("part").agg(F.bit_or("bits").alias("bits")).collect())
    parts = dict.fromkeys(range(FILTER_BITS // 64), 0) | {r["part"]: r["bits"] for r in rows}
    bits = F.split(F.lit(",".join(map(str, parts.values()))), ",").cast("array<bigint>")

    def test(value: Column) -> Column:
        place = F.pmod(value, F.lit(FILTER_BITS)).cast("int")
        return F.getbit(bits[F.shiftright(place, 6)], place.bitwiseAND(63)) == 1
    return test


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to each document.

    ``hits`` are the word ranges (start, end) that lie in a passage of ten
    consecutive words of a benchmark item; an item of fewer words counts as a
    whole. ``items`` lists the ids of the items found, sorted as text. A null or
    empty text has no words and no hits, and so has an item; a null item id is
    left out of ``items``. Repeated rows are kept, and repeated items count once.
    ``keep`` names the columns to carry along (default: the id); they give way
    to new columns of the same name.

    Winnowing keeps the least hash of each window of word groups on both sides,
    so every shared passage has a common fingerprint. Those found by an exact
    join are extended word by word.
    """
    items = (benchmark.select(F.col(quoted(item_column)).cast("string").alias("id"), words_of(F.col(quoted(item_text))).alias("words"))
             .filter(F.size("words") > 0).groupBy("words").agg(F.array_sort(F.collect_set("id")).alias("ids"))
             .withColumn("passage", F.md5(F.array_join("words", " "))))
    items = saved(items, "items")
    spans = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(SPAN))).distinct().collect())
    prints = None
    for span in spans:
        own = items.filter(F.size("words") >= SPAN if span == SPAN else F.size("words") == span)
        found = _fingerprints(own, span).select("passage", F.inline("found"))
        prints = found if prints is None else prints.unionByName(found)
    new = ["n_words", "hits", "items"]
    kept = [c for c in (keep or [id_column]) if c not in new]
    rows = docs.select(F.monotonically_increasing_id().alias("row "), *[F.col(quoted(c)).alias(f"kept {i}") for i, c in enumerate(kept)],
                       words_of(F.col(quoted(text_column))).alias("words"))
    if prints is None:
        return rows.select(*_named(kept), F.size("words").cast("long").alias("n_words"),
                           F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                           F.expr("cast(array() as array<string>)").alias("items"))
    prints = saved(prints.drop("at").distinct(), "fingerprints")
    test = _filter(prints)
    for span in spans:
        rows = _fingerprints(rows, span, test)
    rows = saved(rows.withColumn("n_words", F.size("words").cast("long")).drop("words"), "documents")

    other = prints.select("span", "hash", "passage", *[F.col(c).alias(f"item_{c}") for c in ("gram", "before", "after")])
    matched = (rows.select("row ", F.inline("found")).join(other, ["span", "hash"]).filter("gram = item_gram")
               .withColumn("left", _same("before", "item_before")).withColumn("right", _same("after", "item_after"))
               .filter(F.col("left") + F.size("gram") + F.col("right") >= F.col("span"))
               .select("row ", "passage", (F.col("at") - F.col("left")).alias("start"),
                       (F.col("at") + F.size("gram") + F.col("right")).alias("end")))
    matched = saved(matched.distinct(), "matches")
    ranges = matched.groupBy("row ").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"))
    named = (matched.select("row ", "passage").distinct().join(items.select("passage", "ids"), "passage")
             .groupBy("row ").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("items")))
    return rows.join(ranges.join(named, "row "), "row ", "left").select(
        *_named(kept), "n_words", F.coalesce("hits", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("hits"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def _named(kept: list[str]) -> list[Column]:
    return [F.col(f"`kept {i}`").alias(c) for i, c in enumerate(kept)]


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of all ``documents`` that lie in passages of ``benchmark``, and the items they come from."""
    found = find_contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1))))).cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
