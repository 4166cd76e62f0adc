"""Text jobs over ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations``: deduplication, redaction, contamination checks, quality
statistics, web hosts, transcripts and link rank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import gram_hashes
from quarry.functions.urls import url_host
from quarry.operators.similarity import minhash_pairs
from quarry.operators.sizing import spread
from quarry.sources import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "documents").where(F.col("text").isNotNull()))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text: lowest doc_id, number of copies, length.

    Texts are grouped by their SHA-256 digest and length, so the shuffle
    moves 40 bytes per document instead of the text.
    """
    keyed = docs.select("doc_id", F.sha2(F.col("text"), 256).alias("digest"),
                        F.length("text").cast("bigint").alias("n_chars"))
    return (keyed.groupBy("digest", "n_chars")
            .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
            .select("doc_id", "copies", "n_chars"))


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    """Keep one document per distinct text: the lowest doc_id, with its copy count."""
    return exact_copies(_docs(spark, root))


DEDUP_EXACT_SQL = """
SELECT min(doc_id) AS doc_id, COUNT(*) AS copies, CAST(length(text) AS BIGINT) AS n_chars
FROM documents WHERE text IS NOT NULL GROUP BY text
"""


def dedup_near(spark: SparkSession, root: str, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """Pairs of distinct documents whose word ``n``-gram sets have Jaccard >= threshold.

    Exact copies are collapsed to their lowest doc_id first; candidate pairs
    come from MinHash banding and every reported pair is checked exactly.
    """
    docs = _docs(spark, root)
    kept = exact_copies(docs).select("doc_id")
    # the sets feed the signatures and both sides of the exact check: hash once
    shingles = (docs.join(kept, "doc_id", "left_semi")
                .select("doc_id", gram_hashes(F.col("text"), n).alias("s"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    return (minhash_pairs(shingles, "doc_id", "s", threshold)
            .select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), "jaccard"))


# Each replacement of the redaction, in the order applied: (count column, pattern, mask).
REDACTIONS = [
    ("secrets", r"[A-Za-z0-9]{32,}", "[SECRET]"),
    # starts only where a run of such characters does, or where the last match ended: a long run
    # without an address is read once instead of from each of its characters
    ("emails", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]"),
    ("ips", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])", "[IP]"),
    ("phones", r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}", "[PHONE]"),
    ("numbers", r"(?<![0-9])[0-9]{13,19}(?![0-9])", "[NUMBER]"),
]


def redact_columns(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Apply :data:`REDACTIONS` in order to ``text_col``, adding one count column each.

    Each step counts and replaces on the previous step's output; a null text
    stays null with zero counts.
    """
    for name, pattern, mask in REDACTIONS:
        df = (df.withColumn(name, F.coalesce(F.regexp_count(F.col(text_col), F.lit(pattern)),
                                             F.lit(0)).cast("int"))
              .withColumn(text_col, F.regexp_replace(F.col(text_col), pattern, mask)))
    return df


def redact_text(spark: SparkSession, root: str) -> DataFrame:
    """Mask secrets, e-mail addresses, IPs, phone numbers and long digit runs."""
    docs = spread(read_table(spark, root, "documents").select("doc_id", "text"))
    return redact_columns(docs).select("doc_id", "text", *[n for n, _, _ in REDACTIONS])


def benchmark_overlap(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Documents sharing word ``n``-grams with benchmark items (contamination check).

    Grams are compared by their 64-bit hashes. The benchmark's gram table is
    broadcast when its row count is under the size guard, so the (much
    larger) document grams are matched map-side and never shuffled; past the
    guard the join is a shuffle join.
    """
    items = (read_table(spark, root, "benchmark").where(F.col("text").isNotNull())
             .select("item_id", F.explode(gram_hashes(F.col("text"), n)).alias("gram")))
    item_sizes = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_grams"))
    doc_grams = _docs(spark, root).select(
        "doc_id", F.explode(gram_hashes(F.col("text"), n)).alias("gram"))
    shared = (doc_grams.join(items, "gram")
              .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared")))
    return (shared.join(item_sizes, "item_id")
            .select("doc_id", "item_id", "shared", "item_grams",
                    (F.col("shared") / F.col("item_grams")).alias("overlap")))


BENCHMARK_OVERLAP_SQL = r"""
WITH w AS (SELECT 'd' AS side, doc_id AS id,
                  list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS w
           FROM documents WHERE text IS NOT NULL
           UNION ALL
           SELECT 'b', item_id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'),
                                               lambda x: lower(x))
           FROM benchmark WHERE text IS NOT NULL),
g AS (SELECT DISTINCT side, id, array_to_string(list_slice(w, i, i + 7), ' ') AS gram
      FROM (SELECT side, id, w, unnest(range(1, len(w) - 6)) AS i FROM w WHERE len(w) >= 8)),
items AS (SELECT id AS item_id, gram FROM g WHERE side = 'b'),
sizes AS (SELECT item_id, COUNT(*) AS item_grams FROM items GROUP BY 1),
shared AS (SELECT d.id AS doc_id, i.item_id, COUNT(*) AS shared
           FROM g d JOIN items i ON d.gram = i.gram WHERE d.side = 'd' GROUP BY 1, 2)
SELECT doc_id, item_id, shared, item_grams, shared / item_grams AS overlap
FROM shared JOIN sizes USING (item_id)
"""


def quality_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Length, word count and repeated-line share of documents by quality and toxicity."""
    labels = read_table(spark, root, "labels").select("doc_id", "quality", "toxic")
    docs = _docs(spark, root).select("doc_id", "text")
    lines = F.split(F.col("text"), "\n", -1)
    stats = docs.select(
        "doc_id", F.length("text").alias("chars"),
        F.regexp_count(F.col("text"), F.lit(r"[^ \t\n\u000b\f\r]+")).alias("words"),
        ((F.size(lines) - F.size(F.array_distinct(lines))) / F.size(lines)).alias("rep"))
    return (stats.join(labels, "doc_id", "left")
            .groupBy("quality", "toxic")
            .agg(F.count(F.lit(1)).alias("docs"), F.avg("chars").alias("avg_chars"),
                 F.avg("words").alias("avg_words"), F.avg("rep").alias("repeated_line_share")))


QUALITY_BY_LABEL_SQL = r"""
WITH d AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents
           WHERE text IS NOT NULL)
SELECT l.quality, l.toxic, COUNT(*) AS docs, avg(length(text)) AS avg_chars,
  avg(len(regexp_extract_all(text, '[^ \t\n\x0b\f\r]+'))) AS avg_words,
  avg((len(lines) - len(list_distinct(lines))) / len(lines)) AS repeated_line_share
FROM d LEFT JOIN labels l USING (doc_id) GROUP BY 1, 2
"""


def pages_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Page count and HTML size (UTF-8 bytes) per lower-cased web host."""
    pages = read_table(spark, root, "pages").select(
        url_host(F.col("url")).alias("host"),
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint").alias("bytes"))
    return pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"),
                                     F.sum("bytes").cast("bigint").alias("html_bytes"),
                                     F.max("bytes").alias("max_html_bytes"))


def assemble_conversations(spark: SparkSession, root: str) -> DataFrame:
    """One transcript per conversation: 'role: text' lines in turn order."""
    conv = read_table(spark, root, "conversations").distinct()
    turns = conv.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("t0"), "turn", F.col("role").isNull().alias("r0"), "role",
        F.col("text").isNull().alias("x0"), "text"))).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit(": "),
                                                    F.coalesce(t["text"], F.lit(""))))
    return turns.select("conv_id", F.size("turns").cast("bigint").alias("turns"),
                        F.col("turns")[0]["role"].alias("first_role"),
                        F.array_join(lines, "\n").alias("transcript"))


ASSEMBLE_CONVERSATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM conversations)
SELECT conv_id, COUNT(*) AS turns,
  first(role ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS first_role,
  string_agg(coalesce(role, '') || ': ' || coalesce(text, ''), chr(10)
             ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS transcript
FROM c GROUP BY conv_id
"""
