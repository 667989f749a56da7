"""Quality rules in native column functions: text statistics with fixed limits,
and how much more likely a text's n-grams are in trusted text than in the corpus.

Both the trusted texts and the whole corpus are counted as multinomials over
hashed n-grams. A document's score is the mean log ratio of the two over its
n-grams, so that it does not depend on length, and a fixed threshold decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegralType

BUCKETS = 4096
# Mean log ratio (natural logarithm) from which a document is kept. Ordinary text
# is a little above 0; text that trusted documents don't hold lies well below.
MIN_SCORE = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Bitmaps of trusted ids that are sent to every task, at most; 4 KB each.
MAX_BITMAPS = 16_384

_SPACE = "[\\x20\\x09-\\x0D]"
_WORD_CHARACTER = "[^\\x20\\x09-\\x0D]"
_SYMBOLS = "#*$%&|<>"
# Runs of ASCII punctuation, and what lies between them and white space.
_PIECE = "[^\\s\\p{Punct}]+|\\p{Punct}+"


def _characters_of(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters the text has."""
    left = text
    for c in characters:
        left = F.replace(left, F.lit(c), F.lit(""))
    return F.octet_length(text) - F.octet_length(left)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words lie between ASCII white space. n_dup_lines counts the lines with a word
    that equal an earlier line; n_repeat_words counts the words that lie in a run
    of three words found at least twice in the text. A null text counts as empty.
    Columns of the same names are replaced.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(_WORD_CHARACTER))
    # A run's hash and its place share one number, so that equal runs are
    # neighbours once sorted; the place takes as many bits as the text needs.
    runs = F.expr("""transform(_words, (x, i) ->
        shiftleft(xxhash64(x, get(_words, i + 1), get(_words, i + 2)), _bits) | cast(i as bigint))""")
    repeated = F.expr("""filter(_runs, (x, i) -> shiftright(x, _bits) = shiftright(get(_runs, i + 1), _bits)
        or i > 0 and shiftright(x, _bits) = shiftright(get(_runs, i - 1), _bits))""")
    places = F.expr("sort_array(transform(_repeated, x -> x & (shiftleft(1L, _bits) - 1)))")
    covered = F.expr("""aggregate(transform(_places, (p, i) -> if(i = 0, 3L, least(3L, p - get(_places, i - 1)))),
        0L, (total, x) -> total + x)""")
    kept = [c for c in docs.columns if c not in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return (docs.select(*kept, F.coalesce("text", F.lit("")).alias("_text"))
            .withColumns({"_words": F.array_remove(F.split("_text", f"{_SPACE}+"), ""), "_lines": lines})
            .withColumn("_bits", F.length(F.bin(F.size("_words"))))
            .withColumn("_runs", F.sort_array(F.slice(runs, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))))
            .withColumn("_repeated", repeated)
            .withColumn("_places", places)
            .select(*kept,
                    F.size("_words").cast("long").alias("n_words"),
                    F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                    _characters_of(F.col("_text"), _SYMBOLS).cast("long").alias("n_symbols"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    covered.alias("n_repeat_words")))


def with_ngram_buckets(docs: DataFrame) -> DataFrame:
    """Add ``_buckets``: the hashed words and symbol runs of the text, and pairs of them."""
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_PIECE), F.lit(0))
    pairs = F.expr(f"""flatten(transform(_pieces, (x, i) -> array(
        cast(xxhash64(x) & {BUCKETS - 1} as int), cast(xxhash64(x, get(_pieces, i + 1)) & {BUCKETS - 1} as int))))""")
    return docs.withColumn("_pieces", pieces).withColumn("_buckets", pairs).drop("_pieces")


def mark_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add ``_trusted``: 1 for the documents that ``trusted(doc_id)`` names, else null.

    Whole-number ids become bitmaps, a bit for each id, which every task can hold, so
    that no text is shuffled. Other ids, and numbers too scattered for that, are joined.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    if all(isinstance(x.schema["doc_id"].dataType, IntegralType) for x in (docs, ids)):
        bitmaps = ids.groupBy(F.expr("bitmap_bucket_number(doc_id)").alias("_bucket")).agg(
            F.expr("bitmap_construct_agg(bitmap_bit_position(doc_id))").alias("_bits"))
        if bitmaps.count() <= MAX_BITMAPS:
            byte = "conv(hex(substring(_bits, int(bitmap_bit_position(doc_id) div 8) + 1, 1)), 16, 10)"
            bit = F.expr(f"if(getbit(bigint({byte}), int(bitmap_bit_position(doc_id) % 8)) = 1, 1, null)")
            return (docs.withColumn("_bucket", F.expr("bitmap_bucket_number(doc_id)")).join(F.broadcast(bitmaps), "_bucket", "left")
                    .withColumn("_trusted", bit).drop("_bucket", "_bits"))
    return docs.join(ids.withColumn("_trusted", F.lit(1)), "doc_id", "left")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log of its share in the documents that ``trusted(doc_id)`` names
    over its share in all of ``docs``, each count raised by one. If none is trusted, all
    ratios are 0.
    """
    marked = mark_trusted(docs.select("doc_id", "text"), trusted)
    # An outer explode, because a plain one adds a filter on the array below it,
    # in which the pieces of the text would be extracted anew for every n-gram.
    counts = (with_ngram_buckets(marked).select("_trusted", F.explode_outer("_buckets").alias("bucket"))
              .groupBy("bucket").agg(F.count("_trusted"), F.count(F.lit(1))).where("bucket is not null").collect())
    target, corpus = [1] * BUCKETS, [1] * BUCKETS
    for bucket, in_trusted, in_all in counts:
        target[bucket] += in_trusted
        corpus[bucket] += in_all
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(corpus) / sum(target))
    return [math.log(t / c) + shift for t, c in zip(target, corpus)]


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Judge all documents: their columns, the text statistics, base_failed,
    ``score`` (the mean log ratio) and kept.

    base_failed marks texts of fewer than 50 words and those with more than half
    of their words in repeated runs. The others are kept if their score is at
    least ``min_score``. Null and empty texts fail; repeated rows are judged alike.
    """
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in log_ratios(docs, trusted))), ",").cast("array<double>")
    scored = with_ngram_buckets(add_text_statistics(docs)).withColumn("_ratios", ratios)
    total = F.expr("aggregate(_buckets, 0D, (total, b) -> total + _ratios[b])")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (scored.withColumn("score", total / F.greatest(F.size("_buckets"), F.lit(1)))
            .drop("_buckets", "_ratios")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the rules to all documents; those labelled good are the trusted ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return apply_quality_rules(docs, labels.where("quality = 1")).drop("text")
