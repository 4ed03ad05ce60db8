"""Removal of lines that many documents share, such as menus, notices and licence headers.

Texts stay where they are: only the hash of each line travels, with its document and position.
The hashes are dealt to tasks in ranges, in the order of hash, document and position, so a line
that stands everywhere fills several ranges instead of one task. Each task streams through its
range and counts the first occurrence of a line in a document; the sums per line tell which ones
are common. Their occurrences come back as a bitmap per document, with a bit for every line to
keep. Bitmaps are compressed: they hold only those words of 64 lines in which a line goes.

Everything is built from Spark's own functions. A line is known by a 64-bit hash of its key: the
line without outer white space (space and the ASCII controls 9 to 13), with A-Z in lower case.

Defined results: a NULL or empty text is one empty line; a line without characters always stays,
unless ``min_chars`` is 0; rows that agree in ``doc_id`` and ``text`` count as one document and
get equal results, and NULL is a ``doc_id`` like any other; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_DOCUMENTS = 10
MIN_CHARS = 1
WORD_LINES = 64
_BLANKS = " \t\n\x0b\f\r"
_DOCUMENT = ["doc_id", "text_hash"]


def lower_ascii(text: Column) -> Column:
    """A text that is equal for two texts if and only if they agree but for the case of A-Z.

    The UTF-8 bytes are read as Latin-1 letters and put in lower case. That also changes the first
    byte of a two-byte character, but not the number of bytes after it, so none becomes another."""
    return F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))


def occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line_hash, doc_id, text_hash, line) of every line that could go."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = texts.select(*_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    key = F.btrim("content", F.lit(_BLANKS))
    return lines.where(F.length(key) >= min_chars).select(F.xxhash64(lower_ascii(key)).alias("line_hash"), *_DOCUMENT, "line")


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False) -> DataFrame:
    """(doc_id, text_hash, words) of each document that loses a line: ``words`` is a sorted array of
    (word, bits), where bit ``i`` of ``bits`` says whether line ``64 * word + i`` stays.

    A line goes if at least ``min_documents`` documents hold it. With ``keep_first`` its first
    occurrence, by ``doc_id`` and position, stays."""
    lines = occurrences(docs, min_chars)
    order = ["line_hash", *_DOCUMENT]
    in_document = Window.partitionBy(*order).orderBy("line")
    firsts = lines.repartitionByRange(*order).sortWithinPartitions(*order, "line").withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    first = [F.min(F.struct(*_DOCUMENT, "line")).alias("first")] if keep_first else []
    common = firsts.groupBy("line_hash").agg(F.count("*").alias("documents"), *first).where(F.col("documents") >= min_documents)
    if keep_first:
        found = lines.join(common, "line_hash").where(~F.struct(*_DOCUMENT, "line").eqNullSafe(F.col("first")))
    else:
        found = lines.join(common, "line_hash", "left_semi")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line") % WORD_LINES)
    words = found.repartition(*_DOCUMENT).groupBy(*_DOCUMENT, F.floor(F.col("line") / WORD_LINES).cast("int").alias("word"))
    words = words.agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))


def _all_words(words: Column) -> Column:
    """The bits of every word up to the last one that is held."""
    before = F.transform(words, lambda w, i: F.when(i == 0, w["word"]).otherwise(w["word"] - F.get(words, i - 1)["word"] - 1))
    return F.flatten(F.zip_with(words, before, lambda w, gap: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap), F.array(w["bits"]))))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """All columns of ``docs``, with the lines that stay in ``text``, and ``n_lines`` and
    ``n_dropped`` in place of any columns of these names."""
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    gone = bitmaps.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), _all_words(F.col("words")).alias("bits"))
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.col("text").isNull().alias("no_text"), F.xxhash64("text").alias("own_hash"))
    rows = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.col("own_hash") == F.col("of_text")), "left")
    lines = F.split("text", "\n")

    def stays(_: Column, at: Column) -> Column:
        word = F.coalesce(F.get("bits", F.floor(at / WORD_LINES).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, at % WORD_LINES) == 1

    cut = rows.withColumn("left", F.when(F.col("bits").isNotNull(), F.filter(lines, stays)))
    n_lines = F.size(lines).cast("long")
    text = F.when(F.col("left").isNotNull(), F.array_join("left", "\n")).when(~F.col("no_text"), F.col("text"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cut.select(*columns, n_lines.alias("n_lines"), F.coalesce(n_lines - F.size("left"), F.lit(0)).cast("long").alias("n_dropped"))


def without_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_documents, min_chars, keep_first))


def common_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove common lines from the documents table; what stays is returned as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return without_common_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)
