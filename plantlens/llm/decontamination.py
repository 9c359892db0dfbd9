"""Find benchmark passages in documents with a prefix-filtered join.

Every benchmark item is cut into windows of ``WINDOW`` words. A document holds
a window only if it holds all of its words, so one word is enough to find it:
the rarest. Words are ordered by how often the benchmark uses them, then by
length, for longer words are rarer. Document words are joined with the
windows' rarest words; the place of the word in the window gives where the
window would have to start, which drops starts before or ends after the text,
and the words there are compared with the whole window.

The windows of a usual benchmark are broadcast, so documents stay where they
are. Those of a very large one are joined by a shuffle on the word, for which
each document word takes along the words around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.llm.native_words import lower_ascii, words_of
from plantlens.llm.tables import written

WINDOW = 13

#: Up to this many windows are broadcast; more are joined by a shuffle. Both ways give the same result.
BROADCAST_WINDOWS = 200_000


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: window, its words joined by blanks as passage, length, key and place of the key, items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(lower_ascii("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - size, F.lit(0))
    cuts = F.transform(F.sequence(F.lit(0), last), lambda at: F.slice("words", at + 1, size))
    windows = items.select("item_id", F.explode(F.array_distinct(cuts)).alias("words"))
    counts = items.select(F.explode("words").alias("word")).groupBy("word").count()
    placed = windows.select("words").distinct().select("words", F.posexplode("words").alias("place", "word"))
    rarest = F.min(F.struct("count", -F.length("word"), F.col("word").alias("key"), "place")).alias("rarest")
    keys = placed.join(counts, "word").groupBy("words").agg(rarest)
    keys = keys.select("words", F.col("rarest.key").alias("key"), F.col("rarest.place").alias("place"))
    items_of = windows.groupBy("words").agg(F.array_distinct(F.collect_list("item_id")).alias("items"))
    return items_of.join(keys, "words").select(
        F.concat_ws(" ", "words").alias("passage"), F.size("words").alias("length"), "key", "place", "items"
    ).withColumn("window", F.xxhash64("passage"))


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted (start, end) spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(total: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], total["reach"]), F.lit(0))
        return F.struct((total["n"] + more).alias("n"), F.greatest(total["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda total: total["n"])


def _occurrences(texts: DataFrame, windows: DataFrame, few: bool) -> DataFrame:
    """Where windows occur in texts: doc_id, print, window, start and end."""
    parts = windows.select("window", "passage", "length", F.lower("key").alias("key"), "place")
    posts = texts.select("doc_id", "print", "words", F.posexplode_outer("words").alias("at", "word")).withColumn("key", F.lower("word"))
    skipped = F.lit(0)
    if few:
        parts = F.broadcast(parts)
    else:
        # A window with this word can't reach further than its length to either side.
        skipped = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0))
        posts = posts.where("key is not null").withColumn("words", F.slice("words", skipped + 1, F.col("at") + WINDOW - skipped))
    start = F.col("at") - F.col("place")
    own = start - skipped
    here = lower_ascii(F.concat_ws(" ", F.slice("words", F.greatest(own + 1, F.lit(1)), F.col("length"))))
    fits = (own >= 0) & (own + F.col("length") <= F.size("words")) & (here == F.col("passage"))
    return posts.join(parts, "key").where(fits).select("doc_id", "print", "window", start.alias("start"), (start + F.col("length")).alias("end"))


def _with(rows: DataFrame, more: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``more`` for the same text, null where it has none."""
    more = more.withColumnsRenamed({"doc_id": "other_id", "print": "other_print"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("print") == F.col("other_print"))
    return rows.join(more, same, "left").drop("other_id", "other_print")


def contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """How much of every text is made of benchmark passages.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Words have A-Z in lower case. An
    item shorter than a window is one window of its own length; one without
    words is in no document. One row per input row: doc_id, n_words, n_hit
    (words inside any occurrence of a window), items (their item_ids as sorted
    strings), contaminated (n_hit is over 0 and at least ``percent`` % of
    n_words). A null text has no words. Items without item_id count as hits
    but aren't listed.
    """
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    # Texts are told apart by their hash, for rows may repeat a doc_id.
    texts = docs.select("doc_id", F.xxhash64("text").alias("print"), words_of("text").alias("words"))
    found = _occurrences(texts, windows, windows.count() <= BROADCAST_WINDOWS)
    found = written(found, "benchmark-hits")

    row = ["doc_id", "print"]
    spans = found.groupBy(*row).agg(_covered(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("n_hit"))
    items = found.select(*row, "window").distinct().join(windows.select("window", F.explode("items").alias("item")), "window")
    items = items.groupBy(*row).agg(F.array_sort(F.collect_set("item")).alias("items"))
    sizes = texts.select(*row, F.size("words").cast("long").alias("n_words"))
    result = _with(_with(sizes, spans), items)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return result.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )
